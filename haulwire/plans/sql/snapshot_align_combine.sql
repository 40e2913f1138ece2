WITH sides AS (
    SELECT snapshot_date, subject, id, max(total_charges) AS v FROM warehouse_snapshots WHERE id IS NOT NULL GROUP BY ALL
),
a AS (FROM sides WHERE snapshot_date = (SELECT min(snapshot_date) FROM warehouse_snapshots)),
b AS (FROM sides WHERE snapshot_date = (SELECT max(snapshot_date) FROM warehouse_snapshots))
SELECT subject, id, a.v AS a_value, b.v AS b_value, coalesce(a.v, b.v) AS patched,
       CASE WHEN a.snapshot_date IS NOT NULL THEN coalesce(b.v, a.v) END AS updated,
       coalesce(b.v - a.v, b.v, -a.v) AS difference, greatest(a.v, b.v) AS larger
FROM a FULL JOIN b USING (subject, id)
