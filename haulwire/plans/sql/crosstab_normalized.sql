WITH used AS (FROM diff_feed WHERE source_system IS NOT NULL AND order_status IS NOT NULL),
cells AS (
    SELECT source_system, order_status, count(input_seq) AS row_count
    FROM (SELECT DISTINCT source_system FROM used) CROSS JOIN (SELECT DISTINCT order_status FROM used)
    LEFT JOIN used USING (source_system, order_status)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER () AS share_of_all,
       row_count / sum(row_count) OVER (PARTITION BY source_system) AS share_of_system,
       row_count / sum(row_count) OVER (PARTITION BY order_status) AS share_of_status,
       sum(row_count) OVER (PARTITION BY source_system) / sum(row_count) OVER () AS system_margin,
       sum(row_count) OVER (PARTITION BY order_status) / sum(row_count) OVER () AS status_margin
FROM cells
