WITH responses AS (
    SELECT DISTINCT
        *, string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '@')[-1] AS host_and_port
    FROM page_responses
)
SELECT
    nullif(lower(trim(regexp_replace(host_and_port, ':[0-9]*$', ''), '[]')), '') AS host,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_responses,
    count(*) FILTER (http_status = 200) AS n_good,
    count(*) FILTER (http_status IS NULL) AS n_no_answer,
    coalesce(sum(strlen(body)) FILTER (http_status = 200), 0)::BIGINT AS good_bytes
FROM responses
GROUP BY ALL
