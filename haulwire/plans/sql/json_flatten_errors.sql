WITH bodies AS (
    SELECT DISTINCT sequence_no, {{json_object payload}} AS body FROM event_status_changes WHERE delivery_status = 'Error'
)
SELECT sequence_no, (place - 1)::INT AS detail_no, body ->> 'FK_OrderNo' AS order_no,
       body ->> '$.errorMessage.code' AS error_code,
       TRY_CAST(body ->> '$.errorMessage.retryable' AS BOOLEAN) AS retryable, detail ->> 'path' AS detail_path,
       detail ->> '$.rule.kind' AS rule_kind, TRY_CAST(detail ->> '$.rule.limit' AS BIGINT) AS rule_limit
FROM bodies, unnest(json_extract(body, '$.errorMessage.details[*]')) WITH ORDINALITY AS details(detail, place)
