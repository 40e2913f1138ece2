WITH dated AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM warehouse_snapshots
),
texts AS (
    SELECT * EXCLUDE (snapshot_date) REPLACE (
        strftime(timezone('UTC', event_date), '%Y-%m-%d %H:%M:%S.%f') AS event_date,
        weight_kg::VARCHAR AS weight_kg, total_charges::VARCHAR AS total_charges)
    FROM dated
    QUALIFY count(*) OVER (PARTITION BY subject, id, age) = 1
),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (subject, id, age)))))
SELECT subject, id, column_name, o.cell AS old_value, n.cell AS new_value
FROM cells o JOIN cells n USING (subject, id, column_name)
WHERE o.age = 2 AND n.age = 1 AND o.cell IS DISTINCT FROM n.cell
