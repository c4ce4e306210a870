-- Projects that cost over twice the mean of their industry and more than the mean of all.
-- Comparing spend times count with the total keeps the means exact. The hint gives the totals a shuffle of
-- their own, after which Spark either broadcasts them or splits the partition of a busy industry.
WITH industry AS (
    SELECT /*+ REBALANCE */ industry_id, count(spend) AS n, sum(spend) AS total FROM research GROUP BY industry_id
)
SELECT research_id, industry_id, spend, double(total) / n AS industry_mean
FROM research JOIN industry USING (industry_id)
WHERE spend * n > 2 * total
    AND spend * (SELECT count(spend) FROM research) > (SELECT sum(spend) FROM research)
