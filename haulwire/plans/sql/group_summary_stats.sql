SELECT bill_to_nbr, service_level, count(*) AS row_count, count(w) AS n, coalesce(sum(w), 0) AS total,
       CASE WHEN n >= 2 THEN sum(w) END AS total_min2, avg(w) AS mean, min(w) AS smallest, max(w) AS largest,
       max(w) - min(w) AS spread, var_samp(w) AS sample_var, stddev_samp(w) AS sample_std,
       stddev_samp(w) / sqrt(n) AS sem, count(*) FILTER (w <> 0) AS nonzero, count(DISTINCT dest_station) AS dest_count,
       coalesce(bool_or(hazardous), false) AS any_hazardous, coalesce(bool_and(insured), true) AS all_insured
FROM (SELECT *, {{finite weight_kg}} AS w FROM shipment_header)
WHERE bill_to_nbr IS NOT NULL AND service_level IS NOT NULL
GROUP BY bill_to_nbr, service_level
