WITH sides(relation, is_left, key) AS (
    SELECT 'header_address', true, [pk_order_no] FROM shipment_header
    UNION ALL SELECT 'header_address', false, [fk_order_no] FROM shipment_addresses
    UNION ALL SELECT 'header_entitlement', true, [housebill] FROM shipment_header
    UNION ALL SELECT 'header_entitlement', false, [house_bill_number] FROM entitlements
    UNION ALL SELECT 'feed_token', true, [bill_to_nbr, source_system] FROM diff_feed
    UNION ALL SELECT 'feed_token', false, [cust_nbr, source_system] FROM api_token
    UNION ALL SELECT 'subscription_topic', true, [event_type] FROM subscriptions
    UNION ALL SELECT 'subscription_topic', false, [event_type] FROM event_topics
    UNION ALL SELECT unnest(['header_address', 'header_entitlement', 'feed_token', 'subscription_topic']), NULL, NULL
),
keys AS (SELECT relation, key, count(*) FILTER (is_left) AS l, count(*) FILTER (NOT is_left) AS r FROM sides GROUP BY ALL)
SELECT relation, count(*) FILTER (l > 1) AS left_repeated, count(*) FILTER (r > 1) AS right_repeated,
       if(max(l) > 1, 'm', '1') || ':' || if(max(r) > 1, 'm', '1') AS merge_kind, sum(l * r)::BIGINT AS inner_rows
FROM keys
GROUP BY ALL
