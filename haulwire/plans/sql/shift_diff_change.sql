WITH steps AS (
    SELECT *, charges - lag(charges) OVER w AS difference, last_value(charges IGNORE NULLS) OVER w AS filled
    FROM {{account_series}}
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
)
SELECT pk_order_no, lag(charges) OVER w AS previous_value, lead(charges, 2, 0) OVER w AS second_next,
       if(place = 1, last_value(charges) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), previous_value)
           AS rolled,
       difference, difference - lag(difference) OVER w AS second_difference,
       CASE WHEN lag(filled) OVER w = 0 THEN nullif(sign(filled), 0) * 'inf'::DOUBLE
            ELSE (filled - lag(filled) OVER w)::DOUBLE / nullif(lag(filled) OVER w, 0) END AS pct_change
FROM steps
WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
