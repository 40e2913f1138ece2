SELECT pk_order_no, len(regexp_extract_all(t, '[^\s\v\x85\pZ]+'))::INT AS word_count,
       len(string_split(t, chr(10)))::INT AS line_count, string_split(t, ' ')[1] AS head,
       string_split(t, ' ')[-1] AS tail_word, regexp_matches(t, '[pP][oO]-') AS mentions_po,
       starts_with(t, 'call') AS starts_call, (strpos(t, 'dock') - 1)::INT AS first_dock,
       CASE WHEN NOT contains(t, 'dock') THEN -1 ELSE length(regexp_extract(t, '(?s)^(.*)dock', 1)) END::INT AS last_dock,
       len(regexp_extract_all(t, '\d+'))::INT AS number_count,
       regexp_replace(regexp_replace(t, '\d+', '#'), '\d+', '#') AS masked,
       t[1] || t[3] || t[5] || t[7] || t[9] AS every_other, pk_order_no || ': ' || coalesce(head, 'NA') AS labelled
FROM (SELECT pk_order_no, instructions AS t FROM shipment_header)
