WITH sums AS (
    SELECT bill_to_nbr, count(d) AS n, sum(d ** 2) AS s2, sum(d ** 3) AS s3, sum(d ** 4) AS s4,
           min(charges) = max(charges) AS constant, avg(abs(d)) AS mean_abs_dev,
           sum(charges::DECIMAL(24, 2) * pieces)::DOUBLE / nullif(sum(pieces) FILTER (charges IS NOT NULL), 0)
               AS weighted_mean
    FROM (SELECT *, charges::DOUBLE - avg(charges) OVER (PARTITION BY bill_to_nbr) AS d FROM shipment_header)
    WHERE bill_to_nbr IS NOT NULL
    GROUP BY ALL
)
SELECT bill_to_nbr, n,
       CASE WHEN n < 3 THEN NULL WHEN constant THEN 0 ELSE {{skew}} END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN constant THEN 0 ELSE {{kurtosis}} END AS kurt,
       mean_abs_dev, weighted_mean
FROM sums
