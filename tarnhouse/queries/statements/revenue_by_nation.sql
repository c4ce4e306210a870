-- Orders, lines and revenue per nation and year, from the lake's orders and the mounted database $mounted.
-- Lines shrink to orders and orders to customers before they are joined, so no busy key meets a join unreduced.
WITH per_order AS (
    SELECT l_orderkey, count(*) AS n_lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM $mounted.lineitem
    GROUP BY l_orderkey
),
per_customer AS (
    SELECT
        o_custkey,
        year(o_orderdate) AS order_year,
        count(*) AS n_orders,
        sum(n_lines) AS n_lines,
        sum(revenue) AS revenue
    FROM per_order JOIN orders ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT
    r_name AS region_name,
    n_name AS nation_name,
    order_year,
    sum(n_orders) AS n_orders,
    sum(n_lines) AS n_lines,
    sum(revenue) AS revenue
FROM per_customer
JOIN $mounted.customer ON o_custkey = c_custkey
JOIN $mounted.nation ON c_nationkey = n_nationkey
JOIN $mounted.region ON n_regionkey = r_regionkey
GROUP BY ALL
