WITH used AS (FROM {{headers}} WHERE origin_station IS NOT NULL AND ordered_at IS NOT NULL),
days AS (
    SELECT origin_station,
           unnest(generate_series(min(ordered_at::DATE), max(ordered_at::DATE), INTERVAL 1 DAY))::DATE AS d
    FROM used
    GROUP BY origin_station
),
labelled AS (
    SELECT *, unnest(['day', 'week', 'month']) AS freq, unnest([d, d + 7 - isodow(d)::INT, last_day(d)]) AS bucket_label
    FROM days
)
SELECT freq, l.origin_station, bucket_label, count(pk_order_no) AS order_count, coalesce(sum(charges), 0) AS total,
       first(charges ORDER BY ordered_at, pk_order_no) FILTER (charges IS NOT NULL) AS open_value,
       max(charges) AS high_value, min(charges) AS low_value,
       last(charges ORDER BY ordered_at, pk_order_no) FILTER (charges IS NOT NULL) AS close_value
FROM labelled l LEFT JOIN used u ON u.origin_station = l.origin_station AND ordered_at::DATE = d
GROUP BY ALL
