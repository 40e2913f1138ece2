WITH lines AS (
    SELECT l_orderkey, l_linenumber, coalesce(product(1 - {{finite l_discount}}), 1) AS line_product
    FROM lineitem
    WHERE l_linenumber IS NOT NULL
    GROUP BY ALL
)
SELECT *, product(line_product) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber) AS running_product,
       product(line_product) OVER (PARTITION BY l_orderkey) AS order_product
FROM lines
