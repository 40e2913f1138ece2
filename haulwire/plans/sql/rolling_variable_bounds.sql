WITH series AS (
    SELECT *, [ordered_at - to_days(back::INT) FOR back IN range(1, 8)
               IF isodow(ordered_at - to_days(back::INT)) <= 5][3] AS bound
    FROM {{account_series}}
),
pairs AS (
    SELECT a.pk_order_no, b.charges, b.ordered_at > a.bound AS business,
           b.place > a.place - greatest(a.pieces, 1) AS custom
    FROM series a JOIN series b USING (bill_to_nbr)
    WHERE b.place <= a.place
)
SELECT pk_order_no, count(*) FILTER (business) AS business_rows, sum(charges) FILTER (business) AS business_total,
       count(*) FILTER (custom) AS custom_rows, sum(charges) FILTER (custom) AS custom_total
FROM pairs
GROUP BY ALL
