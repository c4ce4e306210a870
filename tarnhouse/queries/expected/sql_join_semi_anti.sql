SELECT firm_id, firm_name, area
FROM firms f
WHERE EXISTS (FROM research r WHERE r.firm_id = f.firm_id AND stage = 'active')
    AND NOT EXISTS (FROM research r WHERE r.firm_id = f.firm_id AND is_audited AND started_on >= DATE '2023-01-01')
