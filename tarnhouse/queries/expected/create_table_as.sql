SELECT
    firm_id,
    year(started_on)::INTEGER AS start_year,
    count(*) AS n_projects,
    sum(spend)::DECIMAL(28, 2) AS total_spend,
    max(updated_at) AS last_update
FROM research
GROUP BY ALL
