SELECT research_id, industry_id, spend, avg(spend) OVER industry AS industry_mean
FROM research
WINDOW industry AS (PARTITION BY industry_id)
QUALIFY industry_id IS NOT NULL
    AND spend::DECIMAL(38, 2) * count(spend) OVER industry > 2 * sum(spend) OVER industry
    AND spend::DECIMAL(38, 2) * count(spend) OVER () > sum(spend) OVER ()
