-- Every project of a known firm and industry, with the details of both.
-- Spark broadcasts a side only if it finds it small, and otherwise splits the partition of a busy firm.
SELECT
    r.research_id,
    r.firm_id,
    f.firm_name,
    f.area,
    i.industry_code,
    i.industry_name,
    r.spend,
    r.industry_id = f.industry_id AS in_home_industry
FROM research r
JOIN industries i ON i.industry_id = r.industry_id
JOIN firms f ON f.firm_id = r.firm_id
