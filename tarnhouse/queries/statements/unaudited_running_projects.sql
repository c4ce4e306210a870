-- Unaudited projects under way that are large or cite a grant, banded by spend.
SELECT
    research_id,
    coalesce(title, '(untitled)') AS title,
    spend,
    CASE
        WHEN spend IS NULL THEN 'unknown'
        WHEN spend < 50000 THEN 'small'
        WHEN spend < 500000 THEN 'medium'
        ELSE 'large'
    END AS spend_band
FROM research
WHERE stage IN ('active', 'paused')
    AND started_on BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
    AND is_audited IS NOT TRUE
    AND (staff >= 10 OR notes LIKE '%GR-%')
