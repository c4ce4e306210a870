-- Distinct firms, codes and projects per discipline. More rows than projects means some were entered twice.
SELECT
    lower(trim(discipline)) AS discipline,
    count(*) AS n_rows,
    count(DISTINCT firm_id) AS n_firms,
    count(DISTINCT project_code) AS n_codes,
    count(DISTINCT struct(firm_id, project_code, title, started_on)) AS n_projects
FROM research
GROUP BY ALL
