SELECT
    research_id, r.firm_id, firm_name, area, industry_code, industry_name, spend,
    r.industry_id = f.industry_id AS in_home_industry
FROM research r
JOIN firms f ON f.firm_id = r.firm_id
JOIN industries i ON i.industry_id = r.industry_id
