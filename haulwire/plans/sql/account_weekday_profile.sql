WITH accounts AS (
    SELECT bill_to_nbr, list(isodow(ordered_at)) AS weekdays FROM {{account_series}} GROUP BY ALL
)
SELECT bill_to_nbr, [len([d FOR d IN weekdays IF d = wanted]) FOR wanted IN range(1, 8)] AS orders_by_weekday
FROM accounts
