SELECT bill_to_nbr,
       first(weight_kg ORDER BY place) FILTER (present) AS first_weight,
       last(weight_kg ORDER BY place) FILTER (present) AS last_weight,
       first(pk_order_no ORDER BY place) FILTER (present) AS first_weighed_order,
       first(pk_order_no ORDER BY weight_kg DESC, place) FILTER (present) AS heaviest_order,
       first(pk_order_no ORDER BY weight_kg, place) FILTER (present) AS lightest_order,
       list(pk_order_no ORDER BY place)[3] AS third_order, list(pk_order_no ORDER BY place)[-2] AS second_last_order
FROM (SELECT *, NOT isnan(weight_kg) AS present FROM {{account_series}})
GROUP BY ALL
