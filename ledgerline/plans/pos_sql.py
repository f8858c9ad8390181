"""The point-of-sale reports stated in plain SQL (DuckDB dialect), for tests."""

_D = "WITH d AS (SELECT DISTINCT * FROM pos_invoices)\n"
_H24 = r"^(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"
_H12 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([AaPp])[Mm]$"


def _clock_seconds(t: str) -> str:
    s = f"trim({t})"
    def g(p, i):
        return f"TRY_CAST(nullif(regexp_extract({s}, '{p}', {i}), '') AS INTEGER)"
    h24, m24, s24 = g(_H24, 1), g(_H24, 2), f"coalesce({g(_H24, 3)}, 0)"
    h12, m12, s12 = g(_H12, 1), g(_H12, 2), f"coalesce({g(_H12, 3)}, 0)"
    pm = f"upper(regexp_extract({s}, '{_H12}', 4)) = 'P'"
    return (
        f"CASE WHEN regexp_matches({s}, '{_H24}') AND {h24} <= 23 AND {m24} <= 59 AND {s24} <= 59 "
        f"THEN {h24} * 3600 + {m24} * 60 + {s24} "
        f"WHEN regexp_matches({s}, '{_H12}') AND {h12} BETWEEN 1 AND 12 AND {m12} <= 59 AND {s12} <= 59 "
        f"THEN ({h12} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END) * 3600 + {m12} * 60 + {s12} END"
    )


def time_of_day_sql(t: str) -> str:
    secs = _clock_seconds(t)
    return f"CASE WHEN ({secs}) < 43200 THEN 'Morning' WHEN ({secs}) < 57600 THEN 'Afternoon' ELSE 'Evening' END"


def clock_hour_sql(t: str) -> str:
    return f"CAST(({_clock_seconds(t)}) // 3600 AS INTEGER)"


LINE_SCORECARD = _D + """
SELECT product_line, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS revenue,
       CAST(avg(tax_5) AS DOUBLE) AS avg_tax, CAST(round(avg(rating), 2) AS DOUBLE) AS avg_rating
FROM d GROUP BY product_line
"""

ENRICHED_INVOICES = f"""
SELECT *, dayname(date) AS day_name, monthname(date) AS month_name, {time_of_day_sql('time')} AS time_of_day FROM pos_invoices
"""

DIMENSION_VALUES = """
WITH v AS (SELECT 'city' AS dimension, city AS value FROM pos_invoices
  UNION ALL SELECT 'product_line', product_line FROM pos_invoices
  UNION ALL SELECT 'customer_type', customer_type FROM pos_invoices
  UNION ALL SELECT 'payment', payment FROM pos_invoices)
SELECT dimension, min(value) AS value FROM v GROUP BY dimension, lower(rtrim(value))
"""

REVENUE_BY_BRANCH = _D + """
SELECT branch, min(city) AS city, sum(total) AS revenue FROM d GROUP BY branch, lower(rtrim(city)) ORDER BY revenue
"""

REVENUE_BY_LINE = _D + "SELECT product_line, sum(total) AS revenue FROM d GROUP BY 1 ORDER BY revenue DESC"

UNITS_BY_LINE = _D + "SELECT product_line, CAST(sum(quantity) AS BIGINT) AS units FROM d GROUP BY 1 ORDER BY units DESC"

REVENUE_BY_MONTH_NAME = _D + """
SELECT monthname(date) AS month_name, sum(total) AS revenue, sum(cogs) AS cogs FROM d GROUP BY 1 ORDER BY revenue
"""

LINE_REMARK = _D + """
SELECT product_line, avg(quantity) AS avg_quantity, CASE WHEN avg(quantity) > 6 THEN 'Good' ELSE 'Bad' END AS remark
FROM d GROUP BY 1
"""

BRANCHES_ABOVE_ROW_AVERAGE = _D + """
SELECT branch, CAST(sum(quantity) AS BIGINT) AS units FROM d GROUP BY branch HAVING sum(quantity) > (SELECT avg(quantity) FROM d)
"""

RATING_BY_DAYPART = _D + f"""
, t AS (SELECT *, {time_of_day_sql('time')} AS tod, dayname(date) AS dn FROM d)
SELECT 'time_of_day' AS grouping, tod AS period, branch, CAST(round(avg(rating), 1) / 2 AS DOUBLE) AS half_rating,
       count(*) AS invoices FROM t GROUP BY tod, branch
UNION ALL
SELECT 'day_name', dn, branch, CAST(round(avg(rating), 1) / 2 AS DOUBLE), count(*) FROM t GROUP BY dn, branch
"""

SUNDAY_DAYPART_REVENUE = _D + f"""
SELECT {time_of_day_sql('time')} AS time_of_day, CAST(round(sum(total), 2) AS DECIMAL(24,2)) AS revenue
FROM d WHERE dayname(date) = 'Sunday' GROUP BY 1
"""

TAX_BY_CITY = _D + """
SELECT min(city) AS city, CAST(round(avg(tax_5), 2) AS DECIMAL(18,2)) AS avg_tax FROM d GROUP BY lower(rtrim(city)) ORDER BY avg_tax DESC
"""

CUSTOMER_TYPE_SPEND = _D + """
SELECT customer_type, CAST(round(sum(total), 2) AS DECIMAL(24,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS invoices FROM d GROUP BY 1
"""

GENDER_MIX = _D + """
SELECT 'branch' AS grouping, branch AS group_value, gender, count(*) AS invoices FROM d GROUP BY branch, gender
UNION ALL SELECT 'product_line', product_line, gender, count(*) FROM d GROUP BY product_line, gender
"""

BRANCH_DAY_REVENUE = """
WITH d AS (SELECT DISTINCT ON (invoice_id) * FROM pos_invoices)
SELECT branch, date, count(*) AS invoices, sum(total) AS revenue FROM d GROUP BY ALL
"""

COGS_BY_MONTH_NAME = _D + "SELECT monthname(date) AS month_name, sum(cogs) AS cogs FROM d GROUP BY 1 ORDER BY cogs DESC"

TAX_BY_CUSTOMER_TYPE = _D + "SELECT customer_type, CAST(avg(tax_5) AS DOUBLE) AS avg_tax FROM d GROUP BY 1 ORDER BY avg_tax"

RATING_BY_LINE = _D + "SELECT product_line, CAST(round(avg(rating), 2) AS DOUBLE) AS avg_rating FROM d GROUP BY 1 ORDER BY avg_rating"

BRANCH_CITIES = "SELECT branch, min(city) AS city FROM pos_invoices GROUP BY branch, lower(rtrim(city))"

AVERAGE_QUANTITY = _D + "SELECT avg(quantity) AS avg_quantity FROM d"

CUSTOMER_TYPE_COUNTS = _D + "SELECT customer_type, count(*) AS invoices FROM d GROUP BY 1"

GENDER_COUNTS = _D + "SELECT gender, count(*) AS invoices FROM d GROUP BY 1"

TAX_BY_LINE = _D + "SELECT product_line, CAST(avg(tax_5) AS DOUBLE) AS avg_tax FROM d GROUP BY 1 ORDER BY avg_tax DESC"

LEAN_INVOICES = r"""
WITH t AS (SELECT *, trim(time, ' ') AS x FROM pos_invoices),
p AS (SELECT *, CASE WHEN regexp_full_match(x, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
                     THEN try_strptime(CASE WHEN length(x) - length(replace(x, ':', '')) = 1 THEN x || ':00' ELSE x END, '%H:%M:%S')
                     WHEN regexp_full_match(x, '[0-9]{1,2}:[0-9]{2} *[AaPp][Mm]') THEN try_strptime(upper(replace(x, ' ', '')), '%I:%M%p') END AS c FROM t)
SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, total, date AS invoice_date,
       strftime(c, '%H:%M:%S') AS clock_time, payment, rating
FROM p WHERE (time IS NULL OR c IS NOT NULL) AND cogs = unit_price * quantity AND tax_5 = cogs * 0.05
  AND coalesce(greatest(length(city), length(customer_type), length(gender), length(product_line), length(payment)), 0) <= 20
"""
