WITH responses AS (
    SELECT 'html' AS source, url, fetched_at, response_id, http_status FROM page_responses
    UNION
    SELECT 'api', url, fetched_at, response_id, http_status FROM api_responses
),
ordered AS (
    SELECT *, row_number() OVER arrival AS place, count(*) FILTER (http_status = 200) OVER arrival AS good_so_far
    FROM responses
    WINDOW arrival AS (PARTITION BY source, url ORDER BY fetched_at, response_id)
),
with_runs AS (
    SELECT *, count(*) FILTER (http_status IS DISTINCT FROM 200) OVER (PARTITION BY source, url, good_so_far) AS run
    FROM ordered
)
SELECT
    source,
    url,
    count(*) AS n_responses,
    count(*) FILTER (http_status = 200) AS n_good,
    count(*) FILTER (http_status IS NULL) AS n_no_answer,
    arg_max_null(http_status, place) AS last_status,
    max(fetched_at) FILTER (http_status = 200) AS last_good_at,
    max(run) AS longest_failure_run
FROM with_runs
GROUP BY ALL
