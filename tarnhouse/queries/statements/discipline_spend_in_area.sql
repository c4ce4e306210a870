-- Projects and spend per discipline, for the firms of :area and projects started on or after :since.
SELECT lower(trim(discipline)) AS discipline, count(*) AS n_projects, sum(spend) AS total_spend
FROM research
WHERE started_on >= :since AND firm_id IN (SELECT firm_id FROM firms WHERE area = :area)
GROUP BY ALL
