SELECT pk_order_no,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d|\d{8}') THEN try_strptime(t, ['%Y-%m-%d', '%Y%m%d'])
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_strptime(t[:19], '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(coalesce(TRY_CAST(t[20:22] AS INT) * 60 + TRY_CAST(t[20] || t[24:] AS INT), 0))
            WHEN regexp_full_match(t, '\d{4}-W\d\d-\d') AND strftime(try_strptime(t, '%G-W%V-%u'), '%G-W%V-%u') = t
                THEN try_strptime(t, '%G-W%V-%u')
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?')
                THEN try_strptime(t, ['%m/%d/%Y', '%d/%m/%Y', '%m/%d/%Y %H:%M', '%d/%m/%Y %H:%M'])
            WHEN regexp_full_match(t, '\d\d? [A-Za-z]+ \d{4}|[A-Za-z]+ \d\d?, \d{4}')
                THEN try_strptime(t, ['%d %B %Y', '%d %b %Y', '%B %d, %Y', '%b %d, %Y'])
       END AS ready_at
FROM (SELECT pk_order_no, trim(ready_text, ' ') AS t FROM shipment_header)
