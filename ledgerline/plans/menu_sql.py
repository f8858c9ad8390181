"""The restaurant reports stated in plain SQL (DuckDB dialect), for tests."""

from ledgerline.plans.pos_sql import clock_hour_sql

_L = """WITH l AS (SELECT ol.*, m.size, m.price, m.pizza_type_id, ol.quantity * m.price AS revenue
                   FROM pizza_order_lines ol JOIN pizza_menu m ON ol.pizza_id = m.pizza_id),
t AS (SELECT l.*, pt.name, pt.category FROM l JOIN pizza_types pt ON l.pizza_type_id = pt.pizza_type_id)
"""

SALES_SUMMARY = _L + """
SELECT (SELECT count(*) FROM pizza_orders) AS total_orders,
       (SELECT CAST(round(sum(revenue), 3) AS DECIMAL(31,3)) FROM l) AS total_revenue,
       (SELECT pt.name FROM pizza_menu m LEFT JOIN pizza_types pt ON m.pizza_type_id = pt.pizza_type_id
        ORDER BY m.price DESC, m.pizza_id LIMIT 1) AS dearest_name,
       (SELECT max(price) FROM pizza_menu) AS dearest_price
"""

SIZE_POPULARITY = _L + """
SELECT 'size' AS grouping, size AS group_value, count(*) AS lines FROM l GROUP BY size
UNION ALL SELECT 'quantity', CAST(quantity AS VARCHAR), count(*) FROM pizza_order_lines GROUP BY quantity
"""

TOP_TYPES_BY_UNITS = _L + "SELECT name, CAST(sum(quantity) AS BIGINT) AS units FROM t GROUP BY name ORDER BY units DESC, name LIMIT 5"

CATEGORY_UNITS = _L + "SELECT category, CAST(sum(quantity) AS BIGINT) AS units FROM t GROUP BY category ORDER BY units DESC"

ORDERS_BY_HOUR = f"SELECT {clock_hour_sql('order_time')} AS hour, count(*) AS orders FROM pizza_orders GROUP BY 1"

AVERAGE_DAILY_UNITS = """
SELECT avg(u) AS avg_daily_units FROM (
  SELECT o.order_date, sum(ol.quantity) AS u FROM pizza_order_lines ol JOIN pizza_orders o ON ol.order_id = o.order_id GROUP BY 1)
"""

TOP_TYPES_BY_REVENUE = _L + """
SELECT name, CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue FROM t GROUP BY name ORDER BY revenue DESC, name LIMIT 5
"""

CATEGORY_REVENUE_SHARE = _L + """
SELECT category, CAST(sum(revenue) AS DOUBLE) * 100 / (SELECT CAST(sum(revenue) AS DOUBLE) FROM l) AS revenue_pct
FROM t GROUP BY category ORDER BY revenue_pct DESC
"""

CUMULATIVE_REVENUE = _L + """
SELECT order_date, CAST(sum(d) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS cumulative_revenue FROM (
  SELECT o.order_date, sum(l.revenue) AS d FROM l JOIN pizza_orders o ON l.order_id = o.order_id GROUP BY 1)
"""

TOP_TYPES_PER_CATEGORY = _L + """
SELECT * FROM (SELECT category, name, CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY sum(revenue) DESC) AS INTEGER) AS revenue_rank
  FROM t GROUP BY category, name) WHERE revenue_rank <= 3
"""

TYPES_PER_CATEGORY = "SELECT category, count(name) AS pizza_types FROM pizza_types GROUP BY category"

ORDER_TICKETS = """
SELECT o.order_id, any_value(o.order_date) AS order_date,
       string_agg(l.quantity || ' x ' || t.name || ' (' || m.size || ')', '; ' ORDER BY l.order_details_id) AS items,
       sum(l.quantity * m.price) AS total
FROM pizza_orders o JOIN pizza_order_lines l USING (order_id) JOIN pizza_menu m USING (pizza_id) JOIN pizza_types t USING (pizza_type_id)
GROUP BY o.order_id
"""

BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, pizza_type_id AS t FROM pizza_order_lines JOIN pizza_menu USING (pizza_id)),
c AS (SELECT t, count(*) AS n FROM b GROUP BY t),
p AS (SELECT x.t AS a, y.t AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.t < y.t GROUP BY ALL)
SELECT p.a AS type_a, p.b AS type_b, p.n AS orders_together,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.t = p.a JOIN c cb ON cb.t = p.b
"""

INGREDIENT_DEMAND = """
WITH n AS (SELECT DISTINCT pizza_type_id, trim(i) AS ingredient
           FROM (SELECT pizza_type_id, unnest(string_split(lower(ingredients), ',')) AS i FROM pizza_types) WHERE trim(i) <> '')
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, ingredient, sum(quantity) AS pizzas
FROM pizza_orders JOIN pizza_order_lines USING (order_id) JOIN pizza_menu USING (pizza_id) JOIN n USING (pizza_type_id) GROUP BY 1, 2
"""
