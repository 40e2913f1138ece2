WITH orders AS (
    SELECT origin_station, dest_station, ordered_at::DATE AS day, delivered_at::DATE - day AS lag
    FROM {{headers}}
    WHERE ordered_at IS NOT NULL AND origin_station IS NOT NULL AND dest_station IS NOT NULL
),
lanes AS (
    SELECT origin_station, dest_station, list(day) AS days, list(lag) FILTER (lag >= 0) AS lags,
           list(day + lag::INT) FILTER (lag >= 0) AS arrivals,
           unnest(generate_series(min(day), max(day) + max(lag)::INT, INTERVAL 1 DAY))::DATE AS forecast_day
    FROM orders
    GROUP BY origin_station, dest_station
    HAVING max(lag) >= 0
)
SELECT origin_station, dest_station, forecast_day, len([d FOR d IN days IF d = forecast_day]) AS placed,
       list_sum([len([j FOR j IN lags IF j = forecast_day - d]) FOR d IN days]) / len(lags) AS expected,
       len([d FOR d IN arrivals IF d = forecast_day]) AS delivered
FROM lanes
