isodow($1) <= 5
AND NOT list_has_any(['01-01', '07-04', '11-11', '12-25'],
                     [strftime($1, '%m-%d'), strftime($1 + (isodow($1) = 5)::INT - (isodow($1) = 1)::INT, '%m-%d')])
AND NOT (isodow($1) = 1 AND day($1) BETWEEN 15 AND 21 AND (month($1) = 2 OR (month($1) = 1 AND year($1) >= 1986)))
AND NOT (isodow($1) = 1 AND month($1) = 5 AND month($1 + 7) = 6)
AND (month($1), isodow($1), (day($1) + 6) // 7) NOT IN ((9, 1, 1), (10, 1, 2), (11, 4, 4))
