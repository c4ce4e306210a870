WITH projects AS (SELECT * REPLACE (lower(trim(discipline, ' ')) AS discipline) FROM research WHERE staff > 0),
models AS (
    SELECT
        discipline,
        count(*) AS n_train,
        count(DISTINCT staff) AS n_sizes,
        regr_slope(ln(spend), ln(staff)) AS slope,
        regr_intercept(ln(spend), ln(staff)) AS intercept
    FROM projects
    WHERE spend > 0
    GROUP BY discipline
)
SELECT
    research_id,
    p.discipline,
    coalesce(n_train, 0) AS n_train,
    CASE WHEN n_sizes > 1 THEN exp(intercept + slope * ln(staff)) END AS predicted_spend
FROM projects p LEFT JOIN models m ON p.discipline IS NOT DISTINCT FROM m.discipline
WHERE spend IS NULL
