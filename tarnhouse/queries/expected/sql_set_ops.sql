WITH a AS (SELECT firm_id, industry_id FROM research WHERE year(started_on) = 2022),
b AS (SELECT firm_id, industry_id FROM research WHERE year(started_on) = 2023),
results AS (
    SELECT 'union' AS operation, * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'union_all', * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
)
SELECT operation, firm_id, industry_id, count(*) AS n_copies FROM results GROUP BY ALL
