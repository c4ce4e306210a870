-- Projects, spend and the last update per firm and start year.
SELECT
    firm_id,
    year(started_on) AS start_year,
    count(*) AS n_projects,
    sum(spend) AS total_spend,
    max(updated_at) AS last_update
FROM research
GROUP BY ALL
