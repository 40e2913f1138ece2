WITH days AS (
    SELECT subject, snapshot_date AS later, lag(snapshot_date) OVER (PARTITION BY subject ORDER BY later) AS earlier
    FROM (SELECT DISTINCT subject, snapshot_date FROM warehouse_snapshots)
),
sides AS (
    SELECT subject, later AS snapshot_date, w.snapshot_date = later AS is_later, w.* EXCLUDE (subject, snapshot_date)
    FROM days JOIN warehouse_snapshots w USING (subject)
    WHERE earlier IS NOT NULL AND w.snapshot_date IN (earlier, later)
),
earlier AS (SELECT * EXCLUDE (is_later) FROM sides WHERE NOT is_later),
later AS (SELECT * EXCLUDE (is_later) FROM sides WHERE is_later)
SELECT 'OLD' AS record_type, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'NEW', * FROM (FROM later EXCEPT FROM earlier)
