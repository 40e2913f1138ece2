WITH names AS (SELECT unnest(['pieces', 'weight_kg', 'volume_m3', 'charges']) AS name),
cells AS (
    SELECT pk_order_no, unnest(['pieces', 'weight_kg', 'volume_m3', 'charges']) AS name,
           unnest([pieces::DOUBLE, weight_kg, volume_m3, charges::DOUBLE]) AS v
    FROM shipment_header
),
pairs AS (
    SELECT a.name AS x_name, b.name AS y_name, a.v AS x, b.v AS y,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM cells a JOIN cells b USING (pk_order_no)
    WHERE isfinite(a.v) AND isfinite(b.v)
    WINDOW by_x AS (PARTITION BY a.name, b.name ORDER BY a.v), by_y AS (PARTITION BY a.name, b.name ORDER BY b.v)
)
SELECT x_name, y_name, count(x) AS n, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM names a(x_name) CROSS JOIN names b(y_name) LEFT JOIN pairs USING (x_name, y_name)
GROUP BY ALL
