SELECT
    (row_number() OVER (ORDER BY spend DESC NULLS LAST, research_id))::INTEGER AS place,
    research_id, firm_id, title, spend
FROM research
QUALIFY place BETWEEN 101 AND 200
