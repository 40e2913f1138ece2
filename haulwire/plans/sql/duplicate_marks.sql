SELECT input_seq, lag(input_seq) OVER w IS NOT NULL AS repeats_earlier, lead(input_seq) OVER w IS NOT NULL AS repeats_later,
       repeats_earlier OR repeats_later AS is_repeated
FROM diff_feed
WINDOW w AS (PARTITION BY id, record_type, event_date ORDER BY input_seq)
