-- Store sales of the mounted retail database $mounted, per year, item category and the lake's customer segment,
-- with each category's share of its segment and its growth over the year before.
-- Sales shrink to one row per customer, year and category before they meet the lake, and the windows see only totals.
WITH per_customer AS (
    SELECT ss_customer_sk, d_year, i_category, count(*) AS n_sales, sum(ss_net_paid) AS net_paid
    FROM $mounted.store_sales
    JOIN $mounted.date_dim ON ss_sold_date_sk = d_date_sk
    JOIN $mounted.item ON ss_item_sk = i_item_sk
    GROUP BY ALL
),
totals AS (
    SELECT
        d_year AS sales_year,
        c_mktsegment AS segment,
        i_category AS category,
        count(*) AS n_customers,
        sum(n_sales) AS n_sales,
        CAST(sum(net_paid) AS decimal(28,2)) AS net_paid
    FROM per_customer JOIN customer ON ss_customer_sk = c_custkey
    GROUP BY ALL
)
SELECT
    *,
    try_divide(double(net_paid), sum(net_paid) OVER (PARTITION BY sales_year, segment)) AS segment_share,
    try_divide(double(net_paid), sum(net_paid) OVER year_before) AS growth
FROM totals
WINDOW year_before AS (PARTITION BY segment, category ORDER BY sales_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
