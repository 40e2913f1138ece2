WITH sorted AS (
    SELECT list((charges * 100)::BIGINT ORDER BY charges) AS v, count(*) - 1 AS last_place
    FROM shipment_header
    WHERE charges IS NOT NULL
),
edges AS (
    SELECT v[1] AS least, v[-1] AS greatest,
           list_distinct([10 * v[h // 10 + 1] + h % 10 * (v[(h + 9) // 10 + 1] - v[h // 10 + 1])
                          FOR h IN [last_place * q FOR q IN range(11)]]) AS deciles
    FROM sorted
)
SELECT pk_order_no,
       CASE WHEN charges BETWEEN 0 AND 1000 THEN len([e FOR e IN [50, 100, 250, 500] IF e < charges]) END::INT AS band,
       CASE WHEN charges IS NULL THEN NULL WHEN least = greatest THEN 4
            ELSE len([k FOR k IN range(1, 10) IF k * (greatest - least) < 10 * (charges * 100 - least)])
       END::INT AS width_bin,
       CASE WHEN charges IS NOT NULL AND len(deciles) > 1
            THEN len([e FOR e IN deciles IF e > least * 10 AND e < charges * 1000]) END::INT AS decile_bin
FROM shipment_header, edges
