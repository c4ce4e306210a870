WITH responses AS (
    SELECT 'html' AS source, * FROM page_responses UNION ALL SELECT 'api', * FROM api_responses
)
SELECT
    source,
    object_key,
    url,
    http_status AS last_status,
    fetched_at AS failed_at,
    max(fetched_at) FILTER (http_status = 200) OVER (PARTITION BY source, object_key) AS last_good_at
FROM responses
QUALIFY row_number() OVER (PARTITION BY source, object_key ORDER BY fetched_at DESC, response_id DESC) = 1
    AND (http_status IS NULL OR http_status IN (408, 425, 429, 500, 502, 503, 504))
