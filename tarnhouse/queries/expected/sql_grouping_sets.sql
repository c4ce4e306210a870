SELECT
    grouping(area, start_year, stage)::INTEGER AS rolled_up,
    area,
    start_year,
    stage,
    count(*) AS n_projects,
    sum(spend)::DECIMAL(28, 2) AS total_spend
FROM (SELECT *, year(started_on)::INTEGER AS start_year FROM research) LEFT JOIN firms USING (firm_id)
GROUP BY CUBE (area, start_year, stage)
HAVING count(*) > 0
