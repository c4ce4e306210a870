-- Each firm's projects over time, without any task sorting a whole firm.
-- Windows over projects see one day and range of ids, and learn about the rest of the firm from one row for each.
-- Spend over 90 days is the difference of two running sums, since Spark sums a sliding frame anew for every day.
WITH projects AS (
    SELECT
        research_id, firm_id, started_on, spend,
        research_id DIV (SELECT max(abs(research_id DIV 256)) + 1 FROM research) AS id_range
    FROM research
    WHERE firm_id IS NOT NULL AND started_on IS NOT NULL
),
blocks AS (
    SELECT firm_id, started_on, id_range, sum(coalesce(spend, 0)) AS total, max_by(spend, research_id) AS last_spend
    FROM projects
    GROUP BY ALL
),
surroundings AS (
    SELECT
        firm_id, started_on, id_range,
        lag(last_spend) OVER by_block AS spend_before,
        lead(started_on) OVER by_block AS start_after,
        (sum(total) OVER by_block) - total AS total_before,
        (sum(total) OVER by_day) - coalesce(sum(total) OVER long_ago, 0) AS total_90d
    FROM blocks
    WINDOW
        by_block AS (PARTITION BY firm_id ORDER BY started_on, id_range),
        by_day AS (PARTITION BY firm_id ORDER BY started_on),
        long_ago AS (PARTITION BY firm_id ORDER BY started_on RANGE BETWEEN UNBOUNDED PRECEDING AND 90 PRECEDING)
)
SELECT
    research_id,
    firm_id,
    started_on,
    IF(row_number() OVER in_block = 1, spend_before, lag(spend) OVER in_block) AS prev_spend,
    coalesce(lead(started_on) OVER in_block, start_after) AS next_start,
    CAST(total_before + coalesce(sum(spend) OVER in_block, 0) AS decimal(28,2)) AS running_spend,
    CAST(total_90d AS decimal(28,2)) AS spend_90d
FROM projects JOIN surroundings USING (firm_id, started_on, id_range)
WINDOW in_block AS (PARTITION BY firm_id, started_on, id_range ORDER BY research_id)
