"""Store reports in SQL for DuckDB."""

STATUS_COUNTS = """
SELECT store_id, count(*) FILTER (order_status = 1) AS pending_orders, count(*) FILTER (order_status = 4) AS completed_orders
FROM store_orders GROUP BY store_id
"""

UNSHIPPED_ORDERS = """
SELECT order_id, customer_id, order_status, order_date, required_date, store_id, staff_id FROM store_orders WHERE shipped_date IS NULL
"""

STAFF_MANAGERS = """
SELECT s.staff_id, s.first_name AS staff_name, m.first_name AS manager_name
FROM store_staff s LEFT JOIN store_staff m ON s.manager_id = m.staff_id
"""

STORE_STOCK = """
SELECT store_id, any_value(store_name) AS store_name, sum(quantity) AS total_stock
FROM stores JOIN store_stocks USING (store_id) GROUP BY store_id
"""

INSTALLMENT_SHARE = """
SELECT 100.0 * count(*) FILTER (p.payment_installments > 1) / nullif(count(*), 0) AS installment_pct
FROM (SELECT unnest(payments) AS p FROM store_orders)
"""

TEAM_WORKLOAD = """
WITH RECURSIVE below(boss, member) AS (
  SELECT manager_id, staff_id FROM store_staff WHERE manager_id IS NOT NULL
  UNION SELECT b.boss, s.staff_id FROM below b JOIN store_staff s ON s.manager_id = b.member
),
handled AS (SELECT staff_id, count(*) AS n FROM store_orders GROUP BY ALL),
teams AS (SELECT boss, count(*) AS members, sum(coalesce(n, 0)) AS orders FROM below LEFT JOIN handled ON member = staff_id
          WHERE boss <> member GROUP BY ALL)
SELECT s.staff_id, coalesce(members, 0) AS team_size, coalesce(n, 0) AS own_orders, coalesce(orders, 0) AS team_orders
FROM store_staff s LEFT JOIN teams ON boss = s.staff_id LEFT JOIN handled h ON h.staff_id = s.staff_id
"""

STORE_TABLE_VIOLATIONS = """
SELECT 'stores' AS table_name, 'store_name' AS column_name, 'required' AS rule, count(*) FILTER (store_name IS NULL) AS violating_rows FROM stores
UNION ALL SELECT 'store_staff' AS table_name, 'first_name' AS column_name, 'required' AS rule, count(*) FILTER (first_name IS NULL) AS violating_rows FROM store_staff
UNION ALL SELECT 'store_staff' AS table_name, 'last_name' AS column_name, 'required' AS rule, count(*) FILTER (last_name IS NULL) AS violating_rows FROM store_staff
UNION ALL SELECT 'store_staff' AS table_name, 'email' AS column_name, 'required' AS rule, count(*) FILTER (email IS NULL) AS violating_rows FROM store_staff
UNION ALL SELECT 'store_staff' AS table_name, 'active' AS column_name, 'required' AS rule, count(*) FILTER (active IS NULL) AS violating_rows FROM store_staff
UNION ALL SELECT 'store_staff' AS table_name, 'store_id' AS column_name, 'required' AS rule, count(*) FILTER (store_id IS NULL) AS violating_rows FROM store_staff
UNION ALL SELECT 'store_orders' AS table_name, 'order_status' AS column_name, 'required' AS rule, count(*) FILTER (order_status IS NULL) AS violating_rows FROM store_orders
UNION ALL SELECT 'store_orders' AS table_name, 'order_date' AS column_name, 'required' AS rule, count(*) FILTER (order_date IS NULL) AS violating_rows FROM store_orders
UNION ALL SELECT 'store_orders' AS table_name, 'required_date' AS column_name, 'required' AS rule, count(*) FILTER (required_date IS NULL) AS violating_rows FROM store_orders
UNION ALL SELECT 'store_orders' AS table_name, 'store_id' AS column_name, 'required' AS rule, count(*) FILTER (store_id IS NULL) AS violating_rows FROM store_orders
UNION ALL SELECT 'store_orders' AS table_name, 'staff_id' AS column_name, 'required' AS rule, count(*) FILTER (staff_id IS NULL) AS violating_rows FROM store_orders
UNION ALL SELECT 'stores', 'store_name', 'length', count(*) FILTER (length(store_name) > 255) FROM stores
UNION ALL SELECT 'stores', 'email', 'length', count(*) FILTER (length(email) > 255) FROM stores
UNION ALL SELECT 'stores', 'street', 'length', count(*) FILTER (length(street) > 255) FROM stores
UNION ALL SELECT 'stores', 'city', 'length', count(*) FILTER (length(city) > 255) FROM stores
UNION ALL SELECT 'stores', 'phone', 'length', count(*) FILTER (length(phone) > 25) FROM stores
UNION ALL SELECT 'stores', 'state', 'length', count(*) FILTER (length(state) > 10) FROM stores
UNION ALL SELECT 'stores', 'zip_code', 'length', count(*) FILTER (length(zip_code) > 5) FROM stores
UNION ALL SELECT 'store_staff', 'first_name', 'length', count(*) FILTER (length(first_name) > 50) FROM store_staff
UNION ALL SELECT 'store_staff', 'last_name', 'length', count(*) FILTER (length(last_name) > 50) FROM store_staff
UNION ALL SELECT 'store_staff', 'email', 'length', count(*) FILTER (length(email) > 255) FROM store_staff
UNION ALL SELECT 'store_staff', 'phone', 'length', count(*) FILTER (length(phone) > 25) FROM store_staff
UNION ALL SELECT 'store_staff', 'email', 'unique', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM store_staff WHERE email IS NOT NULL GROUP BY lower(rtrim(email, ' ')) HAVING count(*) > 1)
"""

INSTALLMENT_RANGE = """
SELECT min(p.payment_installments), max(p.payment_installments) FROM (SELECT unnest(payments) AS p FROM store_orders)
"""

ACTIVE_STAFF = "SELECT first_name FROM store_staff WHERE active = 1"

ACTIVE_STAFF_COUNT = "SELECT count(*) FROM store_staff WHERE active = 1"

STORE_STATES = "SELECT min(state) FROM stores GROUP BY lower(rtrim(state, ' '))"

STOCK_MOVES = """
WITH h AS (SELECT product_id, store_id, sum(quantity) AS stock FROM store_stocks WHERE quantity >= 0 GROUP BY ALL),
t AS (SELECT *, stock - (sum(stock) OVER p // count(*) OVER p)
        - CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY stock DESC, store_id) <= sum(stock) OVER p % count(*) OVER p THEN 1 ELSE 0 END AS excess
      FROM h WINDOW p AS (PARTITION BY product_id)),
e AS (SELECT *, excess > 0 AS sends, sum(abs(excess)) OVER (PARTITION BY product_id, excess > 0 ORDER BY store_id) AS b FROM t WHERE excess <> 0)
SELECT s.product_id, s.store_id, r.store_id, CAST(least(s.b, r.b) - greatest(s.b - s.excess, r.b + r.excess) AS BIGINT)
FROM e s JOIN e r ON s.product_id = r.product_id AND s.sends AND NOT r.sends AND s.b - s.excess < r.b AND r.b + r.excess < s.b
"""
