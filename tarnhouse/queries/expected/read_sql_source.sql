SELECT research_id, r.firm_id, firm_name, project_code, started_on, spend, updated_at
FROM research r LEFT JOIN firms f ON f.firm_id = r.firm_id
WHERE stage = 'active'
