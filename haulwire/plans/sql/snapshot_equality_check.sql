WITH dated AS (SELECT *, min(snapshot_date) OVER () AS first, max(snapshot_date) OVER () AS last FROM warehouse_snapshots),
a AS (SELECT * EXCLUDE (snapshot_date) FROM dated WHERE snapshot_date = first),
b AS (SELECT * EXCLUDE (snapshot_date) FROM dated WHERE snapshot_date = last)
SELECT subject, count(early) = 0 AS equal, count(*) FILTER (early) AS only_in_first,
       count(*) FILTER (NOT early) AS only_in_last
FROM (
    SELECT subject, true AS early FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL
    SELECT subject, false FROM (FROM b EXCEPT ALL FROM a)
    UNION ALL
    SELECT subject, NULL FROM a
)
GROUP BY ALL
