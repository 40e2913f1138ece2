WITH frames AS (
    SELECT pk_order_no, CASE WHEN count(amount) OVER w = 5 THEN list(amount) OVER w END AS x
    FROM {{account_series}}
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place ROWS 4 PRECEDING)
)
SELECT pk_order_no, x AS frame_values, (x[1] + 2 * x[2] + 3 * x[3] + 2 * x[4] + x[5]) / 9 AS triangular_mean,
       (0.08 * x[1] + 0.54 * x[2] + x[3] + 0.54 * x[4] + 0.08 * x[5]) / 2.24 AS hamming_mean,
       0.5 * x[5] + 0.3 * x[4] + 0.2 * x[3] AS convolved,
       list_max([abs(x[i + 1] - x[i]) FOR i IN range(1, 5)]) AS largest_step
FROM frames
