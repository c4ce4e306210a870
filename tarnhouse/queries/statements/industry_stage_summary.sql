-- Counts and spend per industry and stage, for groups of at least three projects.
SELECT
    industry_id,
    stage,
    count(*) AS n_projects,
    count(spend) AS n_priced,
    sum(spend) AS total_spend,
    try_divide(double(sum(spend)), count(spend)) AS mean_spend,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    min(started_on) AS first_start
FROM research
GROUP BY industry_id, stage
HAVING count(*) >= 3
