SELECT pk_order_no, charges::DOUBLE / nullif(pieces, 0) AS per_piece, insured AND hazardous AS both_flags,
       insured OR hazardous AS either_flag, insured <> hazardous AS one_flag
FROM (SELECT *, max(ordered_at) OVER () AS latest FROM {{headers}})
WHERE charges BETWEEN 50 AND 2000 AND coalesce(service_level IN ('EXPRESS', 'STANDARD'), true)
  AND (ordered_at::TIME >= TIME '20:00:00' OR ordered_at::TIME <= TIME '12:00:00')
  AND ordered_at > latest - INTERVAL 180 DAY
