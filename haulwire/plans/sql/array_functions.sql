SELECT pk_order_no, list_reverse(v) AS flipped,
       [pair[2]::INT FOR pair IN list_sort([[v[i + 1], i] FOR i IN range(len(v))])] AS sort_positions,
       coalesce(v[nonzero[1] + 1:nonzero[-1] + 1], []) AS trimmed, nonzero AS nonzero_positions,
       if(len(v) = 0, v, [v[1], v[1]] || v || [v[-1], v[-1]]) AS padded,
       [v[i + 1] - v[i] FOR i IN range(1, len(v))] AS neighbour_steps,
       sqrt(coalesce(list_sum([x * x FOR x IN v]), 0)) AS norm,
       coalesce(list_sum([v[i] * i FOR i IN range(1, len(v) + 1)]), 0) AS ramp_dot,
       coalesce(list_min(v) > 0, true) AS all_positive
FROM (
    SELECT pk_order_no, [x FOR x IN piece_weights IF isfinite(x)] AS v,
           [i::INT FOR i IN range(len(v)) IF v[i + 1] <> 0] AS nonzero
    FROM shipment_header
    WHERE piece_weights IS NOT NULL
)
