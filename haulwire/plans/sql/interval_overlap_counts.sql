WITH trips AS (FROM shipment_header WHERE delivered_at > ordered_at)
SELECT a.pk_order_no, bill_to_nbr,
       count(*) FILTER (a.ordered_at < b.delivered_at AND b.ordered_at < a.delivered_at) - 1 AS overlapping,
       count(*) FILTER (a.ordered_at <= b.delivered_at AND b.ordered_at <= a.delivered_at) - 1 AS overlapping_closed
FROM trips a JOIN trips b USING (bill_to_nbr)
GROUP BY ALL
