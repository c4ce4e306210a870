SELECT
    research_id,
    firm_id,
    started_on,
    lag(spend) OVER in_order AS prev_spend,
    lead(started_on) OVER in_order AS next_start,
    (sum(coalesce(spend, 0)) OVER in_order)::DECIMAL(28, 2) AS running_spend,
    (sum(coalesce(spend, 0)) OVER last_90_days)::DECIMAL(28, 2) AS spend_90d
FROM research
WHERE firm_id IS NOT NULL AND started_on IS NOT NULL
WINDOW
    in_order AS (PARTITION BY firm_id ORDER BY started_on, research_id),
    last_90_days AS (PARTITION BY firm_id ORDER BY started_on RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
