-- Each firm's projects ranked by spend, without any task sorting a whole firm.
-- Spend falls into narrow bands on a logarithmic scale, and the projects that tie on one value into ranges of ids.
-- Ranks are taken within those and shifted by the totals of the ones before.
WITH projects AS (
    SELECT
        research_id, firm_id, spend,
        floor(sign(spend) * 100 * ln(1 + abs(spend))) AS band,
        research_id DIV (SELECT max(abs(research_id DIV 256)) + 1 FROM research) AS id_range
    FROM research
    WHERE firm_id IS NOT NULL AND spend IS NOT NULL
),
blocks AS (SELECT firm_id, band, spend, id_range, count(*) AS n FROM projects GROUP BY ALL),
bands AS (
    SELECT
        firm_id, band,
        sum(n_rows) OVER (PARTITION BY firm_id) AS n_in_firm,
        (sum(n_rows) OVER by_band) - n_rows AS rows_before,
        (sum(n_values) OVER by_band) - n_values AS values_before
    FROM (SELECT firm_id, band, sum(n) AS n_rows, count(DISTINCT spend) AS n_values FROM blocks GROUP BY ALL)
    WINDOW by_band AS (PARTITION BY firm_id ORDER BY band DESC)
),
offsets AS (
    SELECT
        firm_id, band, spend, id_range, n_in_firm,
        rows_before + (sum(n) OVER by_block) - n AS before_block,
        rows_before + 1 + (sum(n) OVER by_spend) - (sum(n) OVER same_spend) AS spend_rank,
        values_before + dense_rank() OVER by_spend AS dense_no
    FROM blocks JOIN bands USING (firm_id, band)
    WINDOW
        by_block AS (PARTITION BY firm_id, band ORDER BY spend DESC, id_range),
        by_spend AS (PARTITION BY firm_id, band ORDER BY spend DESC),
        same_spend AS (PARTITION BY firm_id, band ORDER BY spend DESC RANGE BETWEEN CURRENT ROW AND CURRENT ROW)
),
ranked AS (
    SELECT
        *,
        before_block + row_number() OVER (PARTITION BY firm_id, band, spend, id_range ORDER BY research_id) AS row_no
    FROM projects JOIN offsets USING (firm_id, band, spend, id_range)
)
SELECT
    research_id, firm_id, spend, row_no, spend_rank, dense_no,
    CASE
        WHEN row_no <= 1 * (n_in_firm DIV 4) + least(n_in_firm % 4, 1) THEN 1
        WHEN row_no <= 2 * (n_in_firm DIV 4) + least(n_in_firm % 4, 2) THEN 2
        WHEN row_no <= 3 * (n_in_firm DIV 4) + least(n_in_firm % 4, 3) THEN 3
        ELSE 4
    END AS quartile
FROM ranked
