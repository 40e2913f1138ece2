WITH readings AS (
    SELECT pk_order_no, ordered_at, {{usable_time eta_date_time}} AS wall,
           [t FOR t IN [timezone('UTC', wall + INTERVAL 5 HOUR), timezone('UTC', wall + INTERVAL 6 HOUR)]
            IF timezone('America/Chicago', t) = wall] AS instants,
           timezone('UTC', wall::DATE + INTERVAL 8 HOUR) AS gap_end
    FROM shipment_header
)
SELECT pk_order_no, ['nonexistent', 'normal', 'ambiguous'][len(instants) + 1] AS clock_case,
       coalesce(instants[1], gap_end) AS earliest_at, coalesce(instants[-1], gap_end) AS latest_at,
       strftime(timezone('Europe/Berlin', earliest_at), '%Y-%m-%d %H:%M:%S') AS berlin_text,
       strftime(timezone('America/Chicago', ordered_at), '%Y:%m:%d %H:%M:%S') AS ordered_stamp
FROM readings
WHERE wall IS NOT NULL
