WITH ranged AS (
    SELECT unnest(['first', 'last', 'none']) AS keep, input_seq, id, record_type, event_date,
           min(input_seq) OVER w AS low, max(input_seq) OVER w AS high
    FROM diff_feed
    WINDOW w AS (PARTITION BY id, record_type, event_date)
)
SELECT * EXCLUDE (low, high)
FROM ranged
WHERE CASE keep WHEN 'first' THEN input_seq = low WHEN 'last' THEN input_seq = high ELSE low = high END
