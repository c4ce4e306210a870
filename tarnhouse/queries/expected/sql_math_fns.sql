-- Division goes through whole cents because DuckDB divides decimals as doubles.
SELECT
    research_id,
    (sign(cents) * sign(staff)
        * ((2 * abs(cents) + abs(staff)) // (2 * abs(nullif(staff, 0)::BIGINT))) * 0.01)::DECIMAL(18, 2)
        AS spend_per_head,
    ((cents - (cents % 100000 + 100000) % 100000) // 100000)::BIGINT AS thousands,
    abs(spend) AS abs_spend,
    CASE WHEN spend > 0 THEN log10(spend) END AS log_spend,
    CASE WHEN public_share BETWEEN 0 AND 1 THEN spend * public_share END AS public_spend,
    CASE WHEN staff >= 0 THEN sqrt(staff) END AS staff_root
FROM (SELECT *, (spend::DECIMAL(38, 2) * 100)::HUGEINT AS cents FROM research)
