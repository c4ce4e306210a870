SELECT
    r.research_id,
    r.firm_id,
    count(other.research_id) AS n_started,
    coalesce(sum(other.spend), 0)::DECIMAL(28, 2) AS spend_started
FROM research r
LEFT JOIN research other
    ON other.firm_id = r.firm_id
    AND other.research_id <> r.research_id
    AND other.started_on BETWEEN r.started_on AND r.ended_on
WHERE r.firm_id IS NOT NULL AND r.ended_on >= r.started_on
GROUP BY ALL
