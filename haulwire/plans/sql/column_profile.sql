WITH numbers AS (
    SELECT unnest(['pieces', 'weight_kg', 'volume_m3', 'charges']) AS column_name,
           unnest([pieces::DOUBLE, {{finite weight_kg}}, {{finite volume_m3}}, charges::DOUBLE]) AS v
    FROM (SELECT 1) LEFT JOIN shipment_header ON true
),
texts AS (
    SELECT unnest(['housebill', 'bill_to_nbr', 'service_level', 'origin_station']) AS column_name,
           unnest([housebill, bill_to_nbr, service_level, origin_station]) AS v
    FROM (SELECT 1) LEFT JOIN shipment_header ON true
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sample_std, min(v) AS smallest,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS largest
FROM numbers
GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, sum(copies)::BIGINT AS n, count(v) AS distinct_count, first(v ORDER BY copies DESC, v) AS top_value,
       nullif(max(copies), 0) AS top_count
FROM (SELECT column_name, v, count(v) AS copies FROM texts GROUP BY ALL)
GROUP BY ALL
