SELECT
    research_id,
    coalesce(title, '(untitled)') AS title,
    spend,
    CASE
        WHEN spend >= 500000 THEN 'large'
        WHEN spend >= 50000 THEN 'medium'
        WHEN spend < 50000 THEN 'small'
        ELSE 'unknown'
    END AS spend_band
FROM research
WHERE stage IN ('active', 'paused')
    AND year(started_on) BETWEEN 2021 AND 2023
    AND NOT coalesce(is_audited, false)
    AND (staff >= 10 OR contains(notes, 'GR-'))
