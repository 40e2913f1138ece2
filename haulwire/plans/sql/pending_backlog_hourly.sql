WITH changes AS (
    SELECT DISTINCT sequence_no, id, date_trunc('hour', timezone('UTC', created_at)) AS hour,
           (event_name <> 'REMOVE' AND delivery_status IS NOT DISTINCT FROM 'Pending')::INT AS pending
    FROM event_status_changes
),
moves AS (
    SELECT hour, pending - lag(pending, 1, 0) OVER (PARTITION BY id ORDER BY sequence_no) AS move FROM changes
),
hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM changes
),
counted AS (
    SELECT hour, count(*) FILTER (move = 1) AS opened, count(*) FILTER (move = -1) AS closed
    FROM hours LEFT JOIN moves USING (hour)
    GROUP BY hour
)
SELECT *, (sum(opened - closed) OVER (ORDER BY hour))::BIGINT AS backlog FROM counted
