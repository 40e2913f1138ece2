WITH days AS (
    SELECT *, row_number() OVER series AS day_no, lead(snapshot_date) OVER series AS next_date
    FROM (SELECT DISTINCT subject, snapshot_date FROM warehouse_snapshots)
    WINDOW series AS (PARTITION BY subject ORDER BY snapshot_date)
),
sightings AS (
    SELECT *, day_no - row_number() OVER (
               PARTITION BY subject, id, file_nbr, bill_to_nbr, source_system, event_date, order_status, house_bill_nbr,
                            weight_kg, total_charges, remarks
               ORDER BY day_no) AS run
    FROM (SELECT DISTINCT * FROM warehouse_snapshots) JOIN days USING (subject, snapshot_date)
)
SELECT subject, min(snapshot_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_until, id, file_nbr,
       bill_to_nbr, source_system, event_date, order_status, house_bill_nbr, weight_kg, total_charges, remarks
FROM sightings
GROUP BY subject, id, file_nbr, bill_to_nbr, source_system, event_date, order_status, house_bill_nbr, weight_kg,
         total_charges, remarks, run
