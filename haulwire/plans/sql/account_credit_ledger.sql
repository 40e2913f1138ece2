WITH RECURSIVE orders AS MATERIALIZED (
    SELECT pk_order_no, bill_to_nbr, place, ordered_at::DATE AS day, coalesce(charges, 0) AS spent
    FROM {{account_series}}
),
walked AS (
    SELECT *, 1000::DECIMAL(18, 2) AS available FROM orders WHERE place = 1
    UNION ALL
    SELECT o.*, least(least(greatest(w.available - w.spent, 0), 1000) + 25 * (o.day - w.day), 1000)
    FROM walked w JOIN orders o ON o.bill_to_nbr = w.bill_to_nbr AND o.place = w.place + 1
),
short AS (
    SELECT *, place - row_number() OVER (PARTITION BY bill_to_nbr ORDER BY place) AS run
    FROM walked
    WHERE spent > available
),
longest AS (
    SELECT bill_to_nbr, count(*) AS longest_run, arg_min(pk_order_no, place) AS run_start
    FROM short
    GROUP BY bill_to_nbr, run
    QUALIFY row_number() OVER (PARTITION BY bill_to_nbr ORDER BY longest_run DESC, run) = 1
)
SELECT pk_order_no, bill_to_nbr, available, least(greatest(available - spent, 0), 1000) AS credit_left,
       greatest(spent - available, 0) AS shortfall, sum(shortfall) OVER (PARTITION BY bill_to_nbr) AS total_shortfall,
       coalesce(longest_run, 0) AS longest_run, run_start
FROM walked LEFT JOIN longest USING (bill_to_nbr)
