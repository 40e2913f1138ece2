WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY bill_to_nbr) - place AS later FROM {{account_series}}
)
SELECT pk_order_no, bill_to_nbr, place - 1 AS row_no,
       [name FOR name IN [if(later % 2 = 0, 'alternate_from_end', NULL), if(place <= 2, 'first_two', NULL),
                          if(place > 1 AND later > 0, 'inner', NULL), if(later < 2, 'last_two', NULL),
                          if(place = 3 OR later = 2, 'third_or_third_last', NULL)]
        IF name IS NOT NULL] AS selections
FROM placed
