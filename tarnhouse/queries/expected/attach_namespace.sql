SELECT
    r_name AS region_name,
    n_name AS nation_name,
    year(o_orderdate)::INTEGER AS order_year,
    count(DISTINCT o_orderkey) AS n_orders,
    count(*) AS n_lines,
    sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
