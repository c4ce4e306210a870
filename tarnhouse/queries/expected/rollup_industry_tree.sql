WITH RECURSIVE reach(member, above) AS (
    SELECT industry_id, industry_id FROM industries
    UNION
    SELECT member, parent.industry_id
    FROM reach
    JOIN industries child ON child.industry_id = above
    JOIN industries parent ON parent.industry_id = child.parent_id
)
SELECT
    i.industry_id,
    (SELECT count(*) - 1 FROM reach WHERE member = i.industry_id)::INTEGER AS n_ancestors,
    (count(DISTINCT member) - 1)::INTEGER AS n_descendants,
    count(research_id) AS n_projects,
    sum(spend)::DECIMAL(28, 2) AS total_spend
FROM industries i
JOIN reach ON above = i.industry_id
LEFT JOIN research r ON r.industry_id = member
GROUP BY i.industry_id
