WITH a AS (SELECT bill_to_nbr, origin_station, count(*) AS v FROM shipment_header GROUP BY ALL),
b AS (SELECT origin_station, dest_station, sum(pieces) AS v FROM shipment_header GROUP BY ALL)
SELECT bill_to_nbr, dest_station, sum(a.v * b.v)::BIGINT AS cell_value
FROM a JOIN b USING (origin_station)
WHERE bill_to_nbr IS NOT NULL AND dest_station IS NOT NULL
GROUP BY ALL
HAVING cell_value <> 0
