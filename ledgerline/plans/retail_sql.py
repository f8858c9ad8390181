"""The retail chain reports stated in plain SQL (DuckDB dialect), for tests."""

TOP_CUSTOMERS_BY_NET_SPEND = """
SELECT c.c_custkey, c.c_name, sum(l.l_quantity * p.p_retailprice * (1 - l.l_discount)) AS net_spend
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY c.c_custkey, c.c_name ORDER BY net_spend DESC, c.c_custkey LIMIT 3
"""

PARTS_NEVER_ORDERED = """
SELECT p_partkey, p_name FROM part WHERE p_partkey NOT IN (SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
"""

PRICE_RANK = """
SELECT p_partkey, p_type, p_brand, p_name, p_retailprice,
       CAST(rank() OVER (PARTITION BY p_type ORDER BY p_retailprice DESC NULLS LAST) AS INTEGER) AS price_rank,
       row_number() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC NULLS LAST, p_partkey) = 1 AS brand_dearest
FROM part
"""

RUNNING_ORDERS_IN_YEAR = """
SELECT o_orderkey, o_orderdate, count(*) OVER (ORDER BY o_orderdate RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS orders_to_date
FROM orders WHERE year(o_orderdate) = 1997
"""

ABOVE_AVERAGE_AND_LARGE_TYPES = """
SELECT 'above_avg_price' AS grouping, CAST(p_partkey AS BIGINT) AS item_key, p_name AS item, CAST(p_retailprice AS DOUBLE) AS amount
FROM part WHERE p_retailprice > (SELECT avg(p_retailprice) FROM part)
UNION ALL
SELECT 'large_type', NULL, p_type, CAST(count(*) AS DOUBLE) FROM part GROUP BY p_type HAVING count(*) > 10
"""

CONSTRAINT_AUDIT = """
WITH kc AS (SELECT c_custkey k, count(*) n FROM customer GROUP BY 1),
ko AS (SELECT o_orderkey k, count(*) n FROM orders GROUP BY 1),
kp AS (SELECT p_partkey k, count(*) n FROM part GROUP BY 1),
ks AS (SELECT s_suppkey k, count(*) n FROM supplier GROUP BY 1),
kl AS (SELECT l_orderkey, l_linenumber, count(*) n FROM lineitem GROUP BY 1, 2)
SELECT 'customer_key' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violating_rows FROM kc
UNION ALL SELECT 'orders_key', CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM ko
UNION ALL SELECT 'part_key', CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM kp
UNION ALL SELECT 'supplier_key', CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM ks
UNION ALL SELECT 'lineitem_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM kl
UNION ALL SELECT 'lineitem_order', count(*) FROM lineitem WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)
UNION ALL SELECT 'lineitem_part', count(*) FROM lineitem WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part WHERE p_partkey IS NOT NULL)
UNION ALL SELECT 'lineitem_supplier', count(*) FROM lineitem WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier WHERE s_suppkey IS NOT NULL)
UNION ALL SELECT 'orders_customer', count(*) FROM orders WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)
"""

PRICE_LIST = "SELECT p_name, p_retailprice FROM part ORDER BY p_retailprice DESC"

PRODUCT_BRANDS = "SELECT p_partkey, p_name, p_brand FROM part"

CATEGORY_SIZES = "SELECT p_type, count(*) AS products FROM part GROUP BY p_type"

CUSTOMERS_IN_CITY = """
SELECT c.c_custkey, c.c_name, n.n_name AS city FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE lower(rtrim(n.n_name)) = 'nation_3'
"""

ORDER_NET_REVENUE = """
SELECT l.l_orderkey, sum(l.l_quantity * p.p_retailprice * (1 - l.l_discount)) AS net_revenue
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey WHERE l.l_orderkey = 1 GROUP BY 1
"""

ORDER_CUSTOMERS = """
SELECT o.o_orderkey, o.o_custkey, c.c_name FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
"""

RECONCILED_CUSTOMERS = """
SELECT c_custkey, c_name, o_orderkey,
       CASE WHEN c_custkey IS NULL THEN 'order only' WHEN o_orderkey IS NULL THEN 'customer only' ELSE 'matched' END AS match_status
FROM customer FULL JOIN orders ON c_custkey = o_custkey
"""
