"""The lending-library reports stated in plain SQL (DuckDB dialect), for tests.

The moment used is 2026-07-01 12:00:00, the jobs' default ``as_of``.
"""

BUSY_EMPLOYEES = """
SELECT s.emp_id, s.emp_name, count(*) AS loans FROM book_loans l JOIN library_staff s ON l.issued_emp_id = s.emp_id
GROUP BY s.emp_id, s.emp_name HAVING count(*) > 2
"""

LOANS_PER_BOOK = """
SELECT b.isbn, b.book_title, count(*) AS loans FROM book_loans l JOIN books b ON l.issued_book_isbn = b.isbn GROUP BY 1, 2
"""

INCOME_BY_CATEGORY = """
SELECT b.category, CAST(sum(b.rental_price) AS DECIMAL(20,2)) AS rental_income, count(*) AS loans
FROM book_loans l JOIN books b ON l.issued_book_isbn = b.isbn GROUP BY b.category
"""

NEW_MEMBERS = """
SELECT * FROM library_members WHERE CAST(reg_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 180 DAY
"""

UNRETURNED_TITLES = """
SELECT min(issued_book_name) AS issued_book_name FROM book_loans l
WHERE NOT EXISTS (SELECT 1 FROM book_returns r WHERE r.issued_id = l.issued_id)
GROUP BY lower(rtrim(issued_book_name))
"""

OVERDUE_LOANS = """
SELECT l.issued_member_id, m.member_name, l.issued_date, b.book_title, r.return_date,
       CAST(date_diff('day', l.issued_date, DATE '2026-07-01') AS INTEGER) AS days_since_issue
FROM book_loans l JOIN library_members m ON l.issued_member_id = m.member_id
JOIN books b ON l.issued_book_isbn = b.isbn LEFT JOIN book_returns r ON r.issued_id = l.issued_id
WHERE r.return_date IS NULL AND date_diff('day', l.issued_date, DATE '2026-07-01') > 30
ORDER BY days_since_issue DESC
"""

ACTIVE_MEMBERS = """
SELECT * FROM library_members m WHERE EXISTS (
  SELECT 1 FROM book_loans l WHERE l.issued_member_id = m.member_id
  AND CAST(l.issued_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 2 MONTH)
"""

TOP_EMPLOYEES = """
SELECT s.emp_name, s.branch_id, count(*) AS loans FROM book_loans l JOIN library_staff s ON l.issued_emp_id = s.emp_id
GROUP BY 1, 2 ORDER BY loans DESC, emp_name, branch_id LIMIT 3
"""

PREMIUM_BOOKS = "SELECT * FROM books WHERE rental_price > 7"

RESTOCKED_AVAILABLE_BOOKS = """
WITH r AS (SELECT DISTINCT l.issued_book_isbn AS isbn FROM book_loans l
           WHERE l.issued_id IN (SELECT issued_id FROM book_returns) AND l.issued_book_isbn IS NOT NULL),
u AS (SELECT b.isbn, b.book_title, CASE WHEN r.isbn IS NOT NULL THEN 'Yes' ELSE b.status END AS status
      FROM books b LEFT JOIN r ON b.isbn = r.isbn)
SELECT * FROM u WHERE lower(trim(status)) = 'yes'
"""

BRANCH_REPORT = """
SELECT s.branch_id, count(*) AS loans_issued, count(r.return_id) AS returns_recorded,
       CAST(sum(b.rental_price) AS DECIMAL(20,2)) AS rental_revenue
FROM book_loans l JOIN library_staff s ON l.issued_emp_id = s.emp_id JOIN books b ON l.issued_book_isbn = b.isbn
LEFT JOIN book_returns r ON r.issued_id = l.issued_id GROUP BY s.branch_id
"""

LIBRARY_AUDIT = """
WITH k AS (
  SELECT 'books' AS t, 'isbn' AS c, isbn AS v FROM books
  UNION ALL SELECT 'library_members', 'member_id', member_id FROM library_members
  UNION ALL SELECT 'library_staff', 'emp_id', emp_id FROM library_staff
  UNION ALL SELECT 'book_loans', 'issued_id', issued_id FROM book_loans
  UNION ALL SELECT 'book_returns', 'return_id', return_id FROM book_returns),
g AS (SELECT t, c, v, count(*) AS n FROM k GROUP BY ALL),
o AS (
  SELECT 'book_loans' AS t, 'issued_member_id' AS c, issued_member_id AS v FROM book_loans
   WHERE issued_member_id IS NOT NULL AND issued_member_id NOT IN (SELECT member_id FROM library_members WHERE member_id IS NOT NULL)
  UNION ALL SELECT 'book_loans', 'issued_book_isbn', issued_book_isbn FROM book_loans
   WHERE issued_book_isbn IS NOT NULL AND issued_book_isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL)
  UNION ALL SELECT 'book_loans', 'issued_emp_id', issued_emp_id FROM book_loans
   WHERE issued_emp_id IS NOT NULL AND issued_emp_id NOT IN (SELECT emp_id FROM library_staff WHERE emp_id IS NOT NULL)
  UNION ALL SELECT 'book_returns', 'issued_id', issued_id FROM book_returns
   WHERE issued_id IS NOT NULL AND issued_id NOT IN (SELECT issued_id FROM book_loans WHERE issued_id IS NOT NULL))
SELECT 'duplicate_key' AS "check", t AS table_name, c AS column_name, v AS key_value, n AS row_count FROM g WHERE v IS NOT NULL AND n > 1
UNION ALL SELECT 'null_key', t, c, NULL, n FROM g WHERE v IS NULL
UNION ALL SELECT 'orphan', t, c, v, count(*) FROM o GROUP BY ALL
"""

BOOKS_WITH_SURROGATE_KEYS = """
SELECT row_number() OVER (ORDER BY isbn) AS book_key, * FROM books
"""

RETURNS_WITH_QUALITY = """
SELECT return_id, issued_id, return_book_name, return_date, return_book_isbn, coalesce(book_quality, 'Good') AS book_quality
FROM book_returns
"""

BOOKS_IN_CLASSIC = "SELECT * FROM books WHERE lower(rtrim(category)) = 'classic'"

LOANS_BY_FIRST_EMPLOYEE = "SELECT * FROM book_loans WHERE issued_emp_id = 'E0000101'"

WEAR_SINCE_DAMAGE = """
WITH l AS (SELECT l.issued_id, l.issued_book_isbn, l.issued_date,
                  coalesce(bool_or(lower(rtrim(r.book_quality)) = 'damaged'), false) AS damaged,
                  coalesce(min(r.return_date) FILTER (r.return_date >= l.issued_date) - l.issued_date, 0) AS days
           FROM book_loans l LEFT JOIN book_returns r ON r.issued_id = l.issued_id
           WHERE l.issued_book_isbn IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, coalesce(count(*) FILTER (damaged) OVER (PARTITION BY issued_book_isbn ORDER BY issued_date, issued_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch FROM l)
SELECT issued_id, issued_book_isbn, issued_date, count(*) OVER w AS loans_since, CAST(sum(days) OVER w AS BIGINT) AS days_since
FROM s WINDOW w AS (PARTITION BY issued_book_isbn, stretch ORDER BY issued_date, issued_id ROWS UNBOUNDED PRECEDING)
"""

COPIES_NEEDED = """
WITH l AS (SELECT l.issued_id, l.issued_book_isbn AS isbn, l.issued_date AS a,
                  coalesce(min(r.return_date) FILTER (r.return_date >= l.issued_date), DATE '9999-12-31') AS b
           FROM book_loans l LEFT JOIN book_returns r ON r.issued_id = l.issued_id
           WHERE l.issued_book_isbn IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT d.isbn, d.a AS day, (SELECT count(*) FROM l WHERE l.isbn = d.isbn AND l.a <= d.a AND l.b >= d.a) AS copies
      FROM (SELECT DISTINCT isbn, a FROM l) d)
SELECT isbn, max(copies), arg_min(day, (-copies, day)) FROM n GROUP BY isbn
"""

LOANS_WITH_MEMBER = """
WITH v AS (SELECT * FROM library_members QUALIFY row_number() OVER (
             PARTITION BY member_id, reg_date ORDER BY member_name NULLS LAST, member_address NULLS LAST) = 1)
SELECT issued_id, issued_member_id, issued_date, member_name, member_address, reg_date
FROM book_loans LEFT JOIN v ON member_id = issued_member_id AND reg_date <= issued_date
QUALIFY row_number() OVER (PARTITION BY issued_id ORDER BY reg_date DESC NULLS LAST) = 1
"""
