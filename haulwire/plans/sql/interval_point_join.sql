SELECT arrived_at, count(pk_order_no) AS in_transit, coalesce(sum(charges), 0) AS charges_in_transit,
       first(pk_order_no ORDER BY ordered_at, pk_order_no) AS oldest_order
FROM (SELECT DISTINCT arrived_at FROM diff_feed)
LEFT JOIN shipment_header ON ordered_at < arrived_at AND arrived_at <= delivered_at
GROUP BY ALL
