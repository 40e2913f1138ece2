WITH used AS (
    SELECT unnest([origin_station, 'All']) AS station, unnest([false, true]) AS is_total, service_level, charges
    FROM shipment_header
    WHERE origin_station IS NOT NULL AND charges IS NOT NULL
      AND service_level IN ('ECONOMY', 'STANDARD', 'EXPRESS', 'OVERNIGHT')
    UNION ALL SELECT 'All', true, NULL, NULL
)
SELECT station AS origin_station, is_total, avg(charges) FILTER (service_level = 'ECONOMY') AS economy,
       avg(charges) FILTER (service_level = 'STANDARD') AS standard,
       avg(charges) FILTER (service_level = 'EXPRESS') AS express,
       avg(charges) FILTER (service_level = 'OVERNIGHT') AS overnight, avg(charges) AS all_levels
FROM used
GROUP BY ALL
