-- Firms with an active project and no audited project started since 2023.
-- Both lists are reduced to one row per firm first, so a busy firm weighs no more than any other in the joins.
WITH active AS (
    SELECT DISTINCT firm_id FROM research WHERE stage = 'active'
),
audited AS (
    SELECT DISTINCT firm_id FROM research WHERE is_audited AND started_on >= DATE '2023-01-01'
)
SELECT firm_id, firm_name, area
FROM firms f
WHERE EXISTS (SELECT * FROM active WHERE active.firm_id = f.firm_id)
    AND NOT EXISTS (SELECT * FROM audited WHERE audited.firm_id = f.firm_id)
