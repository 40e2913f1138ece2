WITH codes AS (
    SELECT file_nbr, row_number() OVER (ORDER BY min(input_seq)) AS seen, row_number() OVER (ORDER BY file_nbr) AS sorted,
           count(*) AS occurrences
    FROM diff_feed
    WHERE file_nbr IS NOT NULL
    GROUP BY file_nbr
)
SELECT input_seq, file_nbr, coalesce(seen, 0) - 1 AS appearance_code, coalesce(sorted, 0) - 1 AS sorted_code, occurrences
FROM diff_feed LEFT JOIN codes USING (file_nbr)
