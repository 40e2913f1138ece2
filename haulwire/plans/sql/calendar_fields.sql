SELECT pk_order_no, t::DATE AS order_day, (isodow(t) - 1)::INT AS weekday_no, dayname(t) AS day_name,
       dayofyear(t)::INT AS day_of_year, isoyear(t)::INT AS iso_year, week(t)::INT AS iso_week,
       day(last_day(t))::INT AS days_in_month, t::DATE = last_day(t) AS is_month_end,
       year(t) % 4 = 0 AND (year(t) % 100 <> 0 OR year(t) % 400 = 0) AS is_leap_year,
       date_trunc('quarter', t)::TIMESTAMP AS quarter_start,
       quarter_start + INTERVAL 3 MONTH - INTERVAL 1 MICROSECOND AS quarter_end,
       if(month(t) <= 3, year(t) || 'Q4', (year(t) + 1) || 'Q' || (quarter(t) - 1)) AS fiscal_quarter,
       date_trunc('hour', t) AS floor_hour, if(t = floor_hour, t, floor_hour + INTERVAL 1 HOUR) AS ceil_hour,
       CASE WHEN t - floor_hour < ceil_hour - t OR (t - floor_hour = ceil_hour - t AND hour(t) % 2 = 0)
            THEN floor_hour ELSE ceil_hour END AS round_hour,
       epoch(t) / 86400 + 2440587.5 AS julian_day, strftime(t, '%Y-%m-%dT%H:%M:%S') AS iso_text
FROM (SELECT pk_order_no, ordered_at AS t FROM {{headers}})
