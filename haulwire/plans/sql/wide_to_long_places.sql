WITH bodies AS (
    SELECT DISTINCT sequence_no, id, {{json_object payload}} AS body, unnest(['origin', 'dest', 'event']) AS place
    FROM event_status_changes
)
SELECT sequence_no, place, id,
       {{json_string json_extract(body, place || 'City')}} AS city,
       {{json_string json_extract(body, place || 'State')}} AS state_cd,
       {{json_string json_extract(body, place || 'Zip')}} AS zip,
       {{json_string json_extract(body, place || 'CountryCode')}} AS country_cd
FROM bodies
WHERE coalesce(city, state_cd, zip, country_cd) IS NOT NULL
