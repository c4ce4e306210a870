SELECT
    coalesce(f.firm_id, r.firm_id) AS firm_id,
    CASE WHEN f.firm_id IS NULL THEN 'research_only' WHEN r.research_id IS NULL THEN 'firm_only' ELSE 'both' END
        AS side,
    firm_name,
    count(research_id) AS n_projects,
    sum(spend)::DECIMAL(28, 2) AS total_spend
FROM firms f FULL JOIN research r ON f.firm_id = r.firm_id
GROUP BY 1, 2, 3
