WITH RECURSIVE series AS (SELECT *, greatest(pieces, 0) AS size FROM {{account_series}}),
packed AS (
    SELECT pk_order_no, bill_to_nbr, place, 1::BIGINT AS load_no, size::BIGINT AS filled FROM series WHERE place = 1
    UNION ALL
    SELECT s.pk_order_no, s.bill_to_nbr, s.place, load_no + (filled + size > 20)::INT,
           if(filled + size > 20, size, filled + size)
    FROM packed p JOIN series s ON s.bill_to_nbr = p.bill_to_nbr AND s.place = p.place + 1
),
means AS (
    SELECT bill_to_nbr, count(amount) AS n, list(amount ORDER BY amount NULLS LAST) AS sorted FROM series GROUP BY ALL
)
SELECT pk_order_no, bill_to_nbr, load_no, list_avg(sorted[n // 10 + 1:n - n // 10]) AS trimmed_mean
FROM packed JOIN means USING (bill_to_nbr)
