-- Projects and spend for every combination of area, start year and stage, with all subtotals.
-- The cube copies each input row eight times, so it is given the finest totals rather than the projects.
WITH per_firm AS (
    SELECT firm_id, year(started_on) AS start_year, stage, count(*) AS n, sum(spend) AS spend
    FROM research
    GROUP BY ALL
),
finest AS (
    SELECT area, start_year, stage, sum(n) AS n, sum(spend) AS spend
    FROM per_firm LEFT JOIN firms USING (firm_id)
    GROUP BY ALL
)
SELECT
    int(grouping_id()) AS rolled_up,
    area,
    start_year,
    stage,
    sum(n) AS n_projects,
    CAST(sum(spend) AS decimal(28,2)) AS total_spend
FROM finest
GROUP BY CUBE (area, start_year, stage)
