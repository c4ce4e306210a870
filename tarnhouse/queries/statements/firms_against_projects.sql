-- The firm register beside the projects, keeping firms without projects and projects without a known firm.
WITH projects AS (
    SELECT firm_id, count(*) AS n_projects, sum(spend) AS total_spend FROM research GROUP BY firm_id
)
SELECT
    coalesce(f.firm_id, p.firm_id) AS firm_id,
    CASE WHEN f.firm_id IS NULL THEN 'research_only' WHEN p.n_projects IS NULL THEN 'firm_only' ELSE 'both' END AS side,
    f.firm_name,
    coalesce(p.n_projects, 0) AS n_projects,
    p.total_spend
FROM firms f FULL JOIN projects p ON p.firm_id = f.firm_id
