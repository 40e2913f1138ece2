WITH steps AS (
    SELECT *, lag(amount) OVER w + 0 * amount AS x, amount + 0 * lag(amount) OVER w AS y,
           epoch(ordered_at - lag(ordered_at) OVER w) AS gap
    FROM {{account_series}}
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
)
SELECT bill_to_nbr, count(*) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS autocorrelation,
       count(*) FILTER (charges IS NULL OR y < x) = 0 AS charges_monotonic,
       count(DISTINCT ordered_at) = count(*) AS times_unique,
       CASE WHEN count(*) >= 3 AND count(DISTINCT gap) = 1 THEN nullif(min(gap), 0) END AS regular_gap_seconds
FROM steps
GROUP BY ALL
