WITH numbers AS (
    SELECT service_level, charges::DOUBLE AS x FROM shipment_header WHERE service_level IS NOT NULL AND x IS NOT NULL
),
figures AS (
    SELECT service_level, count(*) AS n, min(x) AS low, max(x) - min(x) AS span, stddev_pop(x) AS deviation,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM numbers
    GROUP BY ALL
),
grids AS (
    SELECT *, unnest(['square_root', 'sturges', 'rice', 'scott', 'freedman_diaconis']) AS rule,
           greatest(ceil(round(unnest([sqrt(n), log2(n) + 1, 2 * cbrt(n),
                                       span / nullif(deviation * cbrt(24 * sqrt(pi()) / n), 0),
                                       span / nullif(2 * iqr / cbrt(n), 0)]), 9)), 1)::BIGINT AS bins
    FROM figures
),
placed AS (
    SELECT *, least(coalesce(floor((x - low) / nullif(span, 0) * bins), 0), bins - 1)::BIGINT AS bin_no
    FROM numbers JOIN grids USING (service_level)
)
SELECT service_level, rule, bins, bin_no, low + span * bin_no / bins AS lower_edge,
       low + span * (bin_no + 1) / bins AS upper_edge, count(x) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM grids)
LEFT JOIN (SELECT service_level, rule, bin_no, x FROM placed) USING (service_level, rule, bin_no)
GROUP BY ALL
