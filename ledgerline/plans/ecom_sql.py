"""The e-commerce reports stated in plain SQL (DuckDB dialect), for tests."""

CATEGORY_SHARE = """
SELECT p.p_type, round(100 * sum(l.l_extendedprice) / (SELECT sum(l_extendedprice) FROM lineitem), 2) AS sales_pct
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY p.p_type ORDER BY sales_pct DESC
"""

BASKET_SIZE_BY_CITY = """
WITH lo AS (SELECT l_orderkey, count(*) AS lines FROM lineitem GROUP BY 1)
SELECT n.n_name AS city, CAST(sum(lo.lines) // count(*) AS BIGINT) AS avg_lines
FROM lo JOIN orders o ON lo.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_name ORDER BY avg_lines DESC
"""

SELLER_REVENUE = """
SELECT l_suppkey, sum(l_extendedprice) AS sales FROM lineitem GROUP BY l_suppkey ORDER BY sales DESC
"""

MONTHLY_ORDERS_1997 = """
SELECT CAST(month(o_orderdate) AS INTEGER) AS month, count(*) AS orders FROM orders WHERE year(o_orderdate) = 1997 GROUP BY 1
"""

YEARLY_GROWTH = """
WITH y AS (SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, sum(l.l_extendedprice) AS total_sales
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey GROUP BY 1)
SELECT year, total_sales,
       (total_sales - lag(total_sales) OVER w) / nullif(lag(total_sales) OVER w, 0) * 100 AS yoy_growth_rate
FROM y WINDOW w AS (PARTITION BY year IS NULL ORDER BY year)
"""

RETENTION_RATE = """
WITH o AS (SELECT DISTINCT o_custkey, o_orderdate FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
r AS (SELECT DISTINCT a.o_custkey FROM o a JOIN o b ON a.o_custkey = b.o_custkey
      AND b.o_orderdate > a.o_orderdate AND b.o_orderdate <= a.o_orderdate + INTERVAL 6 MONTH)
SELECT 100.0 * (SELECT count(*) FROM r) / nullif((SELECT count(DISTINCT o_custkey) FROM o), 0) AS retention_rate
"""

TOP_CUSTOMERS_BY_YEAR = """
WITH s AS (SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, o.o_custkey, sum(l.l_extendedprice) AS total_spent
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_spent DESC) AS INTEGER) AS rank_num FROM s)
WHERE rank_num <= 3
"""

CUSTOMERS_BY_REGION = """
WITH c AS (SELECT c.c_custkey, n.n_name, r.r_name FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
           JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT 'region' AS grouping, r_name, CAST(NULL AS VARCHAR) AS n_name, count(*) AS customers FROM c GROUP BY r_name
UNION ALL SELECT 'region_nation', r_name, n_name, count(*) FROM c GROUP BY r_name, n_name
"""

PRICE_AND_VOLUME = """
SELECT p.p_type, avg(l.l_extendedprice) AS avg_price, count(*) AS lines
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY p.p_type ORDER BY lines DESC
"""

CUSTOMER_CITIES = """
SELECT DISTINCT n.n_name AS city FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

ORDERS_IN_1997 = "SELECT count(*) AS orders FROM orders WHERE year(o_orderdate) = 1997"

CATEGORY_SALES = """
SELECT p.p_type, sum(l.l_extendedprice) AS sales FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY 1
"""

CUSTOMERS_BY_CITY = """
SELECT n_name AS city, count(*) AS customer_count FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey GROUP BY 1
"""

COHORT_RETENTION = """
WITH o AS (SELECT o_custkey AS c, o_orderdate AS t FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(t) AS first FROM o GROUP BY c),
r AS (SELECT f.c, f.first, bool_or(t > first AND t <= first + INTERVAL 6 MONTH) AS again FROM o JOIN f USING (c) GROUP BY ALL)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS customers, count(*) FILTER (again) AS retained,
       100.0 * count(*) FILTER (again) / count(*) AS retention_rate
FROM r GROUP BY 1
"""

CUSTOMER_SCORES = """
WITH o AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
l AS (SELECT l_orderkey, sum(l_extendedprice) AS spent FROM lineitem GROUP BY ALL),
c AS (SELECT o_custkey AS customer_id, max(o_orderdate) AS last_order, count(*) AS order_count, round(coalesce(sum(spent), 0)::DOUBLE, 2) AS spend
      FROM o LEFT JOIN l ON o_orderkey = l_orderkey GROUP BY ALL)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary_score
FROM c
"""

SALES_SUBTOTALS = """
WITH s AS (SELECT r_name AS region, n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS year, l_extendedprice AS price, o_custkey
           FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
           LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT 'all', NULL, NULL, NULL, sum(price), count(DISTINCT o_custkey) FROM s
UNION ALL SELECT 'region', region, NULL, NULL, sum(price), count(DISTINCT o_custkey) FROM s GROUP BY region
UNION ALL SELECT 'nation', region, nation, NULL, sum(price), count(DISTINCT o_custkey) FROM s GROUP BY region, nation
UNION ALL SELECT 'year', NULL, NULL, year, sum(price), count(DISTINCT o_custkey) FROM s GROUP BY year
UNION ALL SELECT 'region_year', region, NULL, year, sum(price), count(DISTINCT o_custkey) FROM s GROUP BY region, year
UNION ALL SELECT 'nation_year', region, nation, year, sum(price), count(DISTINCT o_custkey) FROM s GROUP BY region, nation, year
"""
