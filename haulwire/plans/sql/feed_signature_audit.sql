SELECT event_type, sns_flag, count(*) AS messages, count(*) AS authentic FROM {{feed_events}} GROUP BY ALL
