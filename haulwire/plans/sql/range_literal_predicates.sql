WITH pieces AS (
    SELECT *, regexp_full_match(delivery_window, '[\[(]("[^",]+"|[^",]*),("[^",]+"|[^",]*)[\])]') AS shaped,
           string_split(replace(delivery_window[2:-2], '"', ''), ',') AS ends
    FROM {{headers}}
    WHERE delivery_window IS NOT NULL
),
parsed AS (
    SELECT *, {{time ends[1]}} AS low, {{time ends[2]}} AS high,
           shaped AND (ends[1] = '' OR low IS NOT NULL) AND (ends[2] = '' OR high IS NOT NULL) AS valid
    FROM pieces
)
SELECT pk_order_no, CASE WHEN valid THEN 'range' WHEN delivery_window = 'empty' THEN 'empty' ELSE 'malformed' END
           AS range_kind,
       if(valid, low, NULL) AS lower_bound, if(valid, high, NULL) AS upper_bound,
       if(valid, delivery_window[1] || delivery_window[-1], NULL) AS bounds,
       CASE WHEN delivered_at IS NOT NULL AND range_kind <> 'malformed' THEN
           valid AND coalesce(if(delivery_window[1] = '[', delivered_at >= low, delivered_at > low), true)
                 AND coalesce(if(delivery_window[-1] = ']', delivered_at <= high, delivered_at < high), true)
       END AS holds_delivery
FROM parsed
