SELECT pk_order_no,
       lpad(right(bill_to_nbr, 3), length(bill_to_nbr)::INT, '*') AS masked_account,
       regexp_full_match(housebill, '[A-Z]+[0-9]+') AS is_housebill,
       nullif(regexp_extract(housebill, '([A-Z]+)([0-9]+)', 1), '') AS prefix,
       nullif(regexp_extract(housebill, '([A-Z]+)([0-9]+)', 2), '') AS serial,
       replace(replace(accessorials, '|', '/'), '_', ' ') AS services,
       printf('%03d PCS', pieces) AS piece_line,
       hex(housebill) AS barcode_bytes
FROM shipment_header
