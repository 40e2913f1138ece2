WITH records AS (SELECT input_seq, bill_to_nbr, {{time event_date}} AS t FROM diff_feed)
SELECT input_seq,
       first(pk_order_no ORDER BY ordered_at DESC, pk_order_no DESC) FILTER (ordered_at <= t) AS backward_order,
       first(pk_order_no ORDER BY ordered_at DESC, pk_order_no DESC) FILTER (ordered_at < t) AS strict_backward_order,
       first(pk_order_no ORDER BY ordered_at, pk_order_no) FILTER (ordered_at >= t) AS forward_order,
       if(first(ordered_at <= t ORDER BY abs(epoch_us(ordered_at) - epoch_us(t)), ordered_at),
          backward_order, forward_order) AS nearest_order
FROM records r
LEFT JOIN {{headers}} h ON h.bill_to_nbr IS NOT DISTINCT FROM r.bill_to_nbr
    AND ordered_at BETWEEN t - INTERVAL 7 DAY AND t + INTERVAL 7 DAY
WHERE t IS NOT NULL
GROUP BY input_seq
