SELECT
    research_id,
    firm_id,
    spend,
    row_number() OVER in_order AS row_no,
    rank() OVER by_spend AS spend_rank,
    dense_rank() OVER by_spend AS dense_no,
    (ntile(4) OVER in_order)::INTEGER AS quartile
FROM research
WHERE firm_id IS NOT NULL AND spend IS NOT NULL
WINDOW
    in_order AS (PARTITION BY firm_id ORDER BY spend DESC, research_id),
    by_spend AS (PARTITION BY firm_id ORDER BY spend DESC)
