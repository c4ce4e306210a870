-- Research outlay as firms report it beside the spend recorded on their projects, per year.
WITH reported AS (
    SELECT Year AS year, count(*) AS n_records, count(Value) AS n_valued, sum(Value) AS outlay
    FROM annual_enterprise_2021
    WHERE Variable = 'Research outlay' AND Year IS NOT NULL
    GROUP BY Year
),
recorded AS (
    SELECT year(started_on) AS year, count(*) AS n_projects, sum(double(spend)) AS spend
    FROM research
    WHERE started_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    year,
    coalesce(n_records, 0) AS n_records,
    coalesce(n_valued, 0) AS n_valued,
    outlay,
    coalesce(n_projects, 0) AS n_projects,
    spend
FROM reported FULL JOIN recorded USING (year)
