SELECT pk_order_no, (place - 1)::INT AS match_no, split_part(found, '-', 1) AS ref_kind,
       regexp_extract(found, '\d+') AS ref_number, string_split(found, '/')[2] AS ref_suffix
FROM shipment_header,
     unnest(regexp_extract_all(instructions, '(PO|SO|REF)-\d+(/[A-Z])?')) WITH ORDINALITY AS matches(found, place)
