"""Reference SQL (DuckDB dialect) for statements, settlement and monitoring."""

from ledgerloom.plans.dimensions_sql import HOLDER_CHANGES_CTE
from ledgerloom.plans.reports_sql import CARD_SESSIONS_QUERY, CATEGORY_SPEND_MONTHLY_SQL, WAREHOUSE_CTE

ACCOUNT_STATEMENTS_SQL = "WITH " + WAREHOUSE_CTE + r""",
moves AS (
  SELECT c.account_no, CAST(date_trunc('month', txn_date) AS DATE) AS month, txn_id, txn_ts, f.card_no, oper_type,
         CAST(CASE WHEN oper_type = 'DEPOSIT' THEN amount_rub ELSE -amount_rub END AS DECIMAL(38,2)) AS movement_rub
  FROM fact_rub f JOIN card_dim c ON c.card_no = f.card_no WHERE oper_result = 'SUCCESS')
SELECT *, CAST(sum(coalesce(movement_rub, 0)) OVER (
  PARTITION BY account_no ORDER BY txn_ts, txn_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS balance_rub
FROM moves"""

# Lines that had arrived by the close of each month decide what was known then.
TERMINAL_SETTLEMENT_SQL = "WITH " + WAREHOUSE_CTE + r""",
months AS (SELECT DISTINCT CAST(date_trunc('month', txn_date) AS DATE) AS month FROM lines WHERE txn_date IS NOT NULL),
at_close AS (
  SELECT m.month, l.*, row_number() OVER (PARTITION BY m.month, txn_id ORDER BY ingest_ts DESC) AS rn
  FROM months m JOIN lines l ON l.ingest_ts < m.month + INTERVAL 1 MONTH + INTERVAL 1 DAY),
views AS (
  SELECT month, terminal_id, txn_date, currency, amount, 1 AS settled FROM at_close
  WHERE rn = 1 AND is_valid AND oper_type = 'PAYMENT' AND oper_result = 'SUCCESS' AND date_trunc('month', txn_date) = month
  UNION ALL
  SELECT CAST(date_trunc('month', txn_date) AS DATE), terminal_id, txn_date, currency, amount, 0 FROM fact
  WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS'),
rub AS (
  SELECT v.*, CAST(round(amount * CAST(CASE WHEN currency = 'RUB' THEN 1 ELSE (
    SELECT max_by(r.rate_rub, r.rate_date) FROM fx_rates r
    WHERE r.currency = v.currency AND r.rate_date <= v.txn_date) END AS DECIMAL(18,4)), 2) AS DECIMAL(38,2)) AS amount_rub
  FROM views v)
SELECT month, terminal_id, sum(settled)::BIGINT AS n_settled,
       coalesce(sum(amount_rub) FILTER (settled = 1), 0) AS settled_rub, sum(1 - settled)::BIGINT AS n_restated,
       coalesce(sum(amount_rub) FILTER (settled = 0), 0) AS restated_rub,
       coalesce(sum(amount_rub) FILTER (settled = 0), 0) - coalesce(sum(amount_rub) FILTER (settled = 1), 0) AS adjustment_rub
FROM rub GROUP BY 1, 2"""

COMMON_PURCHASE_POINTS_SQL = "WITH " + WAREHOUSE_CTE + r""",
misuse AS (SELECT card_no, min(txn_ts) AS misused_at FROM (
  SELECT card_no, txn_ts FROM city_hop UNION ALL SELECT card_no, txn_ts FROM amount_probe) GROUP BY 1)
SELECT terminal_id, count(DISTINCT f.card_no) FILTER (txn_ts >= misused_at - INTERVAL 30 DAY AND txn_ts < misused_at) AS n_misused,
       count(DISTINCT f.card_no) AS n_cards, n_misused / n_cards AS misused_share
FROM fact f LEFT JOIN misuse m ON m.card_no = f.card_no GROUP BY 1 HAVING n_misused >= 2"""

HOLDER_CONTACT_CHURN_SQL = "WITH " + HOLDER_CHANGES_CTE + r""",
contact_changes AS (
  SELECT holder_id, valid_from FROM (
    SELECT *, lag(row(phone, email, passport_no)) OVER (PARTITION BY holder_id ORDER BY version_no) AS old FROM history)
  WHERE version_no > 1 AND row(phone, email, passport_no) IS DISTINCT FROM old),
counted AS (
  SELECT a.holder_id, a.valid_from, (SELECT count(*) FROM contact_changes b WHERE b.holder_id = a.holder_id
    AND b.valid_from >= a.valid_from AND b.valid_from <= a.valid_from + INTERVAL 30 DAY) AS n FROM contact_changes a)
SELECT holder_id, arg_min(valid_from, (-n, valid_from)) AS window_start, max(n) AS n_changes
FROM counted GROUP BY 1 HAVING max(n) > 2"""

TERMINAL_ACTIVITY_GAPS_SQL = "WITH " + WAREHOUSE_CTE + r""",
silent AS (
  SELECT DISTINCT v.terminal_id, d.day
  FROM (SELECT CAST(unnest(range(DATE '2026-10-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day) d
  JOIN terminal_versions v ON v.valid_from <= d.day AND (v.valid_to IS NULL OR d.day < v.valid_to)
  WHERE v.terminal_id IN (SELECT terminal_id FROM terminal_versions WHERE valid_to IS NULL)
    AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.terminal_id = v.terminal_id AND f.txn_date = d.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY terminal_id ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT terminal_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM runs GROUP BY terminal_id, run HAVING count(*) >= 7"""

CATEGORY_SHARE_SHIFT_SQL = "WITH spend AS (" + CATEGORY_SPEND_MONTHLY_SQL + r"""),
totals AS (SELECT month, sum(spend_rub) AS total FROM spend GROUP BY 1 HAVING sum(spend_rub) > 0),
compared AS (
  SELECT a.month, a.total, b.month AS prev_month, b.total AS prev_total
  FROM totals a JOIN totals b ON b.month + INTERVAL 1 MONTH = a.month),
grid AS (SELECT DISTINCT c.*, category FROM compared c JOIN spend s ON s.month IN (c.month, c.prev_month))
SELECT g.month, g.category, coalesce(p.spend_rub::DOUBLE / prev_total::DOUBLE, 0) AS prev_share,
       coalesce(s.spend_rub::DOUBLE / total::DOUBLE, 0) AS share,
       coalesce(s.spend_rub::DOUBLE / total::DOUBLE, 0) - coalesce(p.spend_rub::DOUBLE / prev_total::DOUBLE, 0) AS share_change
FROM grid g LEFT JOIN spend s ON s.month = g.month AND s.category = g.category
LEFT JOIN spend p ON p.month = g.prev_month AND p.category = g.category"""

OVERLAPPING_CARD_USE_SQL = "WITH " + WAREHOUSE_CTE + ", sessions AS (" + CARD_SESSIONS_QUERY + r"""),
used AS (
  SELECT holder_id, s.card_no, session_start, session_end + INTERVAL 30 MINUTE AS until, list_sort(list(DISTINCT city)) AS cities
  FROM sessions s JOIN card_dim c ON c.card_no = s.card_no
  JOIN located l ON l.card_no = s.card_no AND l.txn_ts BETWEEN session_start AND session_end
  WHERE holder_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT a.holder_id, a.card_no AS card_a, a.session_start AS start_a, a.cities AS cities_a, b.card_no AS card_b,
       b.session_start AS start_b, b.cities AS cities_b, greatest(a.session_start, b.session_start) AS overlap_start,
       least(a.until, b.until) AS overlap_end
FROM used a JOIN used b ON a.holder_id = b.holder_id AND a.card_no < b.card_no
  AND a.session_start <= b.until AND b.session_start <= a.until AND NOT list_has_any(a.cities, b.cities)"""
