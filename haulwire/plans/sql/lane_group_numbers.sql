WITH lanes AS (
    SELECT origin_station, dest_station, row_number() OVER (ORDER BY origin_station, dest_station) - 1 AS lane_no,
           count(*) AS lane_orders
    FROM shipment_header
    WHERE origin_station IS NOT NULL AND dest_station IS NOT NULL
    GROUP BY origin_station, dest_station
)
SELECT pk_order_no, origin_station, dest_station, coalesce(lane_no, -1) AS lane_no, lane_orders
FROM shipment_header LEFT JOIN lanes USING (origin_station, dest_station)
