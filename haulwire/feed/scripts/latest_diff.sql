-- The OLD and NEW records between the two latest warehouse snapshots of :subject.
WITH snapshots AS (
    SELECT * FROM warehouse_snapshots WHERE subject = :subject
),
later AS (
    SELECT max(snapshot_date) AS day FROM snapshots
),
earlier AS (
    SELECT max(snapshot_date) AS day FROM snapshots WHERE snapshot_date < (SELECT day FROM later)
),
one_sided AS (
    SELECT subject, id, file_nbr, bill_to_nbr, source_system, event_date, order_status, house_bill_nbr, weight_kg,
           total_charges, remarks, min(snapshot_date) AS found_on
    FROM snapshots
    WHERE snapshot_date >= (SELECT day FROM earlier)
    GROUP BY ALL
    HAVING min(snapshot_date) = max(snapshot_date)
)
SELECT (SELECT day FROM later) AS snapshot_date,
       IF(found_on = (SELECT day FROM later), 'NEW', 'OLD') AS record_type,
       * EXCEPT (found_on)
FROM one_sided;
