-- The firm and industry pairs of 2022 and of 2023 under each set operation, with and without repeats.
-- All six follow from two counts per pair. That takes one scan, and never spells out the copies of a busy pair
-- in one task as INTERSECT ALL and EXCEPT ALL would.
WITH pairs AS (
    SELECT firm_id, industry_id, count_if(year(started_on) = 2022) AS a, count_if(year(started_on) = 2023) AS b
    FROM research
    WHERE started_on BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    GROUP BY firm_id, industry_id
)
SELECT operation, firm_id, industry_id, n_copies
FROM pairs
LATERAL VIEW stack(
    6,
    'union', 1L,
    'union_all', a + b,
    'intersect', bigint(a > 0 AND b > 0),
    'intersect_all', least(a, b),
    'except', bigint(b = 0),
    'except_all', a - b
) AS operation, n_copies
WHERE n_copies > 0
