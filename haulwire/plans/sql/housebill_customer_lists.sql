SELECT house_bill_number, string_agg(customer, ',' ORDER BY customer) AS customer_list, count(*) AS row_count,
       list_sort(list_distinct(list(nullif(customer, '')))) AS distinct_customers
FROM (SELECT house_bill_number, coalesce(customer_id, '') AS customer FROM entitlements)
GROUP BY ALL
