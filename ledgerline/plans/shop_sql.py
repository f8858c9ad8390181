"""The shopper behaviour reports stated in plain SQL (DuckDB dialect), for tests."""

_D = "WITH d AS (SELECT DISTINCT * FROM shopper_purchases)\n"
_P = "CASE WHEN regexp_matches(trim(previous_purchases), '^[+-]?\\d+$') THEN TRY_CAST(trim(previous_purchases) AS INTEGER) END"
_YES = "coalesce(lower(rtrim(discount_applied)) = 'yes', false)"

REVENUE_BY_GENDER = _D + "SELECT gender, sum(purchase_amount_usd) AS revenue FROM d GROUP BY 1"

DISCOUNTED_BIG_SPEND = _D + f"""
SELECT customer_id, purchase_amount_usd FROM d
WHERE {_YES} AND purchase_amount_usd >= (SELECT avg(purchase_amount_usd) FROM d)
"""

TOP_RATED_ITEMS = _D + """
SELECT item_purchased, CAST(round(avg(review_rating), 2) AS DECIMAL(8,2)) AS avg_rating FROM d GROUP BY 1
ORDER BY avg_rating DESC NULLS LAST, item_purchased LIMIT 5
"""

SHIPPING_COMPARISON = _D + """
SELECT CASE lower(rtrim(shipping_type)) WHEN 'standard' THEN 'Standard' ELSE 'Express' END AS shipping_type,
       CAST(round(avg(purchase_amount_usd), 2) AS DECIMAL(16,2)) AS avg_amount
FROM d WHERE lower(rtrim(shipping_type)) IN ('standard', 'express') GROUP BY 1
"""

SUBSCRIBER_SPEND = _D + """
SELECT subscription_status, count(customer_id) AS purchases,
       CAST(round(avg(purchase_amount_usd), 2) AS DECIMAL(16,2)) AS avg_spend,
       CAST(round(sum(purchase_amount_usd), 2) AS DECIMAL(22,2)) AS total_revenue
FROM d GROUP BY 1 ORDER BY total_revenue, avg_spend DESC
"""

DISCOUNT_RATE = _D + f"""
SELECT item_purchased, CAST(100 * count(*) FILTER (WHERE {_YES}) // count(*) AS BIGINT) AS discount_rate
FROM d GROUP BY 1 ORDER BY discount_rate DESC, item_purchased LIMIT 5
"""

LOYALTY_SEGMENTS = _D + f"""
SELECT CASE WHEN {_P} = 1 THEN 'new' WHEN {_P} BETWEEN 2 AND 10 THEN 'returning' ELSE 'loyal' END AS customer_segment,
       count(*) AS customers FROM d GROUP BY 1
"""

TOP_ITEMS_PER_CATEGORY = _D + """
SELECT CAST(item_rank AS INTEGER) AS item_rank, category, item_purchased, total_orders FROM (
  SELECT category, item_purchased, count(customer_id) AS total_orders,
         row_number() OVER (PARTITION BY category ORDER BY count(customer_id) DESC, item_purchased) AS item_rank
  FROM d GROUP BY category, item_purchased) WHERE item_rank <= 3
"""

REPEAT_BUYERS = _D + f"""
SELECT subscription_status, count(customer_id) AS repeat_buyers FROM d WHERE {_P} > 5 GROUP BY 1
"""

REVENUE_BY_AGE = _D + "SELECT age, sum(purchase_amount_usd) AS total_revenue FROM d GROUP BY 1 ORDER BY total_revenue DESC"

RETYPED_PURCHASES = f"""
SELECT customer_id, age, gender, item_purchased, category, purchase_amount_usd, review_rating, subscription_status,
       shipping_type, discount_applied, {_P} AS previous_purchases FROM shopper_purchases
"""
