WITH tokens AS (
    SELECT pk_order_no,
           [if(token = 'NULL', NULL, regexp_replace(token[2:-2], '(?s)\\(.)', '\1', 'g'))
            FOR token IN regexp_extract_all(extra_refs, '(?s)"([^"\\]|\\.)*"|NULL')] AS words
    FROM shipment_header
    WHERE regexp_full_match(regexp_replace(extra_refs, '(?s)"([^"\\]|\\.)*"', '""', 'g'),
                            '"" *=> *(""|NULL)( *, *"" *=> *(""|NULL))*')
)
SELECT pk_order_no, words[i] AS ref_key, last(words[i + 1] ORDER BY i) AS ref_value
FROM (SELECT *, unnest(range(1, len(words), 2)) AS i FROM tokens)
GROUP BY ALL
