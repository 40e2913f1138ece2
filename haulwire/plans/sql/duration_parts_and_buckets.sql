WITH spans AS (
    SELECT pk_order_no, epoch_us(delivered_at) - epoch_us(ordered_at) AS us, make_timestamp(us) AS clock
    FROM shipment_header
    WHERE us IS NOT NULL
)
SELECT pk_order_no, us / 1e6 AS total_seconds, (clock::DATE - DATE '1970-01-01')::INT AS whole_days,
       hour(clock)::INT AS hour_part, minute(clock)::INT AS minute_part, second(clock)::INT AS second_part, bucket_no,
       count(*) OVER (PARTITION BY bucket_no) AS bucket_orders
FROM (SELECT *, (us - min(us) OVER ()) // 43200000000 AS bucket_no FROM spans)
