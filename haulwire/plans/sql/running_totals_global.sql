SELECT pk_order_no, row_number() OVER w - 1 AS row_no,
       CASE WHEN charges IS NOT NULL THEN sum(charges) OVER w END AS running_total,
       CASE WHEN charges IS NOT NULL THEN min(charges) OVER w END AS running_min,
       CASE WHEN charges IS NOT NULL THEN max(charges) OVER w END AS running_max,
       CASE WHEN count(charges) OVER w >= 2 THEN avg(charges) OVER w END AS expanding_mean,
       stddev_samp(charges) OVER w AS expanding_std
FROM shipment_header
WINDOW w AS (ORDER BY ordered_at NULLS LAST, pk_order_no)
