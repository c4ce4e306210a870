WITH RECURSIVE owned(firm_id, top_id, hops) AS (
    SELECT firm_id, firm_id, 0 FROM firms WHERE owner_id IS NULL OR owner_id NOT IN (SELECT firm_id FROM firms)
    UNION ALL
    SELECT firms.firm_id, top_id, hops + 1 FROM owned JOIN firms ON firms.owner_id = owned.firm_id
),
totals AS (
    SELECT top_id, count(DISTINCT firm_id) AS group_size, coalesce(sum(spend), 0)::DECIMAL(28, 2) AS group_spend
    FROM owned LEFT JOIN research USING (firm_id)
    GROUP BY top_id
)
SELECT firm_id, top_id, hops, group_size, group_spend, top_id IS NULL AS in_cycle
FROM firms LEFT JOIN owned USING (firm_id) LEFT JOIN totals USING (top_id)
