SELECT
    industry_id,
    stage,
    count(*) AS n_projects,
    count(spend) AS n_priced,
    sum(spend)::DECIMAL(28, 2) AS total_spend,
    avg(spend) AS mean_spend,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    min(started_on) AS first_start
FROM research
GROUP BY ALL
HAVING count(*) >= 3
