WITH latest AS (
    SELECT fk_order_no AS pk_order_no, status_code, arg_max(event_time, sequence_no) AS event_time
    FROM {{milestone_records}}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
trips AS (
    SELECT origin_station, dest_station, d.event_time AS delivery, epoch(d.event_time - p.event_time) / 3600 AS hours,
           {{usable_time eta_date_time}} AS eta
    FROM shipment_header JOIN latest p USING (pk_order_no) JOIN latest d USING (pk_order_no)
    WHERE p.status_code = 'PUP' AND d.status_code = 'DEL' AND d.event_time >= p.event_time
      AND origin_station IS NOT NULL AND dest_station IS NOT NULL
)
SELECT origin_station, dest_station, date_trunc('month', delivery)::DATE AS delivery_month, count(*) AS shipments,
       median(hours) AS median_hours, count(*) FILTER (hours > 72) AS over_three_days, count(eta) AS promised,
       avg((delivery <= eta)::INT) AS on_time_share
FROM trips
GROUP BY ALL
