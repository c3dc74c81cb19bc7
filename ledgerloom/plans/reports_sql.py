"""Reference SQL (DuckDB dialect) for the fraud rules and the reporting marts."""

from ledgerloom.plans.dimensions_sql import CARD_DIM_CTE, FX_CONVERT_CTE, TERMINALS_CTE

# Fact, rouble conversion, card dimension, holder history, terminal versions and
# enriched transactions.
WAREHOUSE_CTE = FX_CONVERT_CTE + ",\n" + CARD_DIM_CTE + ",\n" + TERMINALS_CTE + r""",
located AS (
  SELECT f.*, v.terminal_type, v.city
  FROM fact f LEFT JOIN terminal_versions v
    ON v.terminal_id = f.terminal_id AND v.valid_from <= f.txn_date
   AND (v.valid_to IS NULL OR f.txn_date < v.valid_to)),
enriched AS (
  SELECT l.txn_id, l.txn_date, l.card_no, c.account_no, c.holder_id, l.terminal_id, l.terminal_type,
         l.city, l.mcc, m.category, l.oper_type, l.oper_result, l.amount, l.currency, l.txn_ts
  FROM located l LEFT JOIN card_dim c ON c.card_no = l.card_no
  LEFT JOIN merchant_categories m ON m.mcc = l.mcc),
enriched_rub AS (SELECT e.*, fx.amount_rub FROM enriched e JOIN fx USING (txn_id)),
fact_rub AS (SELECT f.*, fx.amount_rub FROM fact f JOIN fx USING (txn_id)),
in_force AS (
  SELECT f.txn_id, f.txn_ts, f.txn_date, f.card_no, c.holder_id, h.passport_no, h.passport_valid_to
  FROM fact f JOIN card_dim c ON c.card_no = f.card_no
  JOIN history h ON h.holder_id = c.holder_id AND h.valid_from <= f.txn_ts
   AND (h.valid_to IS NULL OR f.txn_ts < h.valid_to)),
expired_passport AS (
  SELECT txn_id, txn_ts, card_no, holder_id, passport_no, passport_valid_to FROM in_force
  WHERE passport_valid_to < txn_date),
listed AS (
  SELECT regexp_replace(passport_no, '[^0-9]', '', 'g') AS passport_no, min(entry_date) AS listed_date
  FROM passport_blacklist GROUP BY 1),
blacklisted AS (
  SELECT i.txn_id, i.txn_ts, i.card_no, i.holder_id, i.passport_no, l.listed_date
  FROM in_force i JOIN listed l ON l.passport_no = i.passport_no WHERE l.listed_date <= i.txn_date),
expired_account AS (
  SELECT f.txn_id, f.txn_ts, f.card_no, c.account_no, c.account_valid_to
  FROM fact f JOIN card_dim c ON c.card_no = f.card_no WHERE c.account_valid_to < f.txn_date),
hop_pairs AS (
  SELECT t.txn_id, t.txn_ts, t.card_no, t.city, p.txn_id AS prev_txn_id, p.city AS prev_city,
         row_number() OVER (PARTITION BY t.txn_id ORDER BY p.txn_ts DESC, p.txn_id DESC) AS rn
  FROM located t JOIN located p
    ON p.card_no = t.card_no AND p.city IS NOT NULL AND t.city IS NOT NULL AND p.city <> t.city
   AND p.txn_ts < t.txn_ts AND p.txn_ts >= t.txn_ts - INTERVAL 60 MINUTE),
city_hop AS (SELECT txn_id, txn_ts, card_no, city, prev_txn_id, prev_city FROM hop_pairs WHERE rn = 1),
seq AS (
  SELECT txn_id, txn_ts, card_no, amount, oper_result,
         lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(amount, 3) OVER w AS a3,
         lag(txn_ts, 3) OVER w AS ts3, lag(txn_id, 3) OVER w AS id3
  FROM fact WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)),
amount_probe AS (
  SELECT txn_id, txn_ts, card_no, amount, id3 AS first_txn_id FROM seq
  WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
    AND a3 > a2 AND a2 > a1 AND a1 > amount AND ts3 >= txn_ts - INTERVAL 20 MINUTE),
hits AS (
  SELECT txn_id, 'expired_passport' AS event_type FROM expired_passport
  UNION ALL SELECT txn_id, 'blacklisted_passport' FROM blacklisted
  UNION ALL SELECT txn_id, 'expired_account' FROM expired_account
  UNION ALL SELECT txn_id, 'city_hop' FROM city_hop
  UNION ALL SELECT txn_id, 'amount_probe' FROM amount_probe),
fraud_report AS (
  SELECT h.txn_id, h.event_type, f.txn_date AS report_date, f.txn_ts, f.card_no, c.holder_id,
         CASE WHEN hd.holder_id IS NOT NULL
              THEN concat_ws(' ', hd.last_name, hd.first_name, hd.middle_name) END AS full_name
  FROM hits h JOIN fact f USING (txn_id)
  LEFT JOIN card_dim c ON c.card_no = f.card_no
  LEFT JOIN holders hd ON hd.holder_id = c.holder_id)
"""


def _with(body: str) -> str:
    return "WITH " + WAREHOUSE_CTE + "\n" + body


TXN_ENRICH_SQL = _with("""SELECT txn_id, txn_date, card_no, account_no, holder_id, terminal_id, terminal_type,
       city, mcc, category, oper_type, oper_result, amount, currency FROM enriched""")

FRAUD_EXPIRED_PASSPORT_SQL = _with("SELECT * FROM expired_passport")
FRAUD_BLACKLISTED_PASSPORT_SQL = _with("SELECT * FROM blacklisted")
FRAUD_EXPIRED_ACCOUNT_SQL = _with("SELECT * FROM expired_account")
FRAUD_CITY_HOP_SQL = _with("SELECT * FROM city_hop")
FRAUD_AMOUNT_PROBE_SQL = _with("SELECT * FROM amount_probe")
FRAUD_REPORT_SQL = _with("SELECT * FROM fraud_report")
FRAUD_REPORT_EXPORT_SQL = _with("""SELECT txn_id, event_type, report_date, date_trunc('second', txn_ts) AS txn_ts,
       card_no, holder_id, full_name FROM fraud_report""")

DORMANT_CARDS_SQL = _with("""
SELECT c.card_no, c.account_no, u.last_txn_ts
FROM card_dim c LEFT JOIN (SELECT card_no, max(txn_ts) AS last_txn_ts,
                                  bool_or(txn_date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31') AS recent
                           FROM fact GROUP BY card_no) u USING (card_no)
WHERE c.status = 'ACTIVE' AND NOT coalesce(u.recent, false)""")

REFERENTIAL_INTEGRITY_SQL = _with("""
SELECT 'txn_card' AS relation, count(*) AS n_child,
       count(*) FILTER (WHERE card_no NOT IN (SELECT card_no FROM card_dim)) AS n_orphan FROM fact
UNION ALL
SELECT 'card_account', count(*),
       count(*) FILTER (WHERE account_no IS NULL OR account_no NOT IN (SELECT account_no FROM accounts WHERE account_no IS NOT NULL))
FROM card_dim
UNION ALL
SELECT 'account_holder', count(*),
       count(*) FILTER (WHERE holder_id IS NULL OR holder_id NOT IN (SELECT holder_id FROM holder_changes WHERE holder_id IS NOT NULL))
FROM accounts
UNION ALL
SELECT 'txn_terminal', count(*),
       count(*) FILTER (WHERE terminal_id IS NULL OR terminal_id NOT IN (SELECT terminal_id FROM terminal_snapshots WHERE terminal_id IS NOT NULL))
FROM fact
UNION ALL
SELECT 'txn_mcc', count(*),
       count(*) FILTER (WHERE mcc NOT IN (SELECT mcc FROM merchant_categories WHERE mcc IS NOT NULL))
FROM fact WHERE mcc IS NOT NULL
UNION ALL
SELECT 'txn_rate', count(*), count(*) FILTER (WHERE rate_rub IS NULL) FROM fx WHERE currency <> 'RUB'""")

DAILY_TERMINAL_TURNOVER_SQL = _with("""
SELECT txn_date, terminal_id, count(*) AS n_txn,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS n_success,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS amount_rub_success
FROM fact_rub GROUP BY txn_date, terminal_id""")

TOP_TERMINALS_DAILY_SQL = _with("""
SELECT txn_date, CAST(position AS INTEGER) AS position, terminal_id, amount_rub_success, n_success FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_date ORDER BY amount_rub_success DESC, terminal_id) AS position
  FROM (SELECT txn_date, terminal_id,
               CAST(coalesce(sum(amount_rub) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS amount_rub_success,
               count(*) FILTER (WHERE oper_result = 'SUCCESS') AS n_success
        FROM fact_rub GROUP BY txn_date, terminal_id))
WHERE position <= 10""")

CITY_TYPE_DAILY_ROLLUP_SQL = _with("""
SELECT CAST(grouping(txn_date) + grouping(city) + grouping(terminal_type) AS INTEGER) AS grouping_level,
       txn_date, city, terminal_type, count(*) AS n_txn,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS amount_rub_success
FROM enriched_rub GROUP BY ROLLUP (txn_date, city, terminal_type)""")

MONTHLY_HOLDER_SPEND_SQL = _with("""
SELECT c.holder_id, CAST(date_trunc('month', f.txn_date) AS DATE) AS month, count(*) AS n_payments,
       count(DISTINCT f.card_no) AS n_cards, CAST(coalesce(sum(f.amount_rub), 0) AS DECIMAL(38,2)) AS spend_rub
FROM fact_rub f JOIN card_dim c ON c.card_no = f.card_no
WHERE f.oper_type = 'PAYMENT' AND f.oper_result = 'SUCCESS' AND c.holder_id IS NOT NULL
GROUP BY 1, 2""")

CATEGORY_SPEND_MONTHLY_SQL = _with("""
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, coalesce(category, 'unknown') AS category,
       count(*) AS n_payments, count(DISTINCT card_no) AS n_cards,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS spend_rub
FROM enriched_rub WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS' GROUP BY 1, 2""")

CARD_MONTHLY_RANK_SQL = _with("""
SELECT month, card_no, spend_rub,
       CAST(rank() OVER (PARTITION BY month ORDER BY spend_rub DESC) AS INTEGER) AS spend_rank,
       CAST(spend_rub AS DOUBLE) / CAST(sum(spend_rub) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, card_no,
             CAST(sum(amount_rub) AS DECIMAL(38,2)) AS spend_rub
      FROM fact_rub WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS' AND amount_rub IS NOT NULL
      GROUP BY 1, 2)""")

REJECT_RATE_BY_TERMINAL_SQL = _with("""
SELECT terminal_id, count(*) AS n_txn, count(*) FILTER (WHERE oper_result = 'REJECT') AS n_reject,
       count(*) FILTER (WHERE oper_result = 'REJECT') / count(*) AS reject_rate
FROM fact GROUP BY terminal_id""")

HOURLY_ACTIVITY_FILLED_SQL = _with("""
SELECT CAST(h AS TIMESTAMP) AS hour_start, count(f.txn_id) AS n_txn,
       count(f.txn_id) FILTER (WHERE f.oper_result = 'SUCCESS') AS n_success
FROM generate_series(TIMESTAMP '2026-10-01 00:00:00', TIMESTAMP '2026-12-31 23:00:00', INTERVAL 1 HOUR) g(h)
LEFT JOIN fact f ON date_trunc('hour', f.txn_ts) = g.h
GROUP BY 1""")

OPER_TYPE_PIVOT_DAILY_SQL = _with("""
SELECT txn_date, count(*) FILTER (WHERE oper_type = 'PAYMENT') AS n_payment,
       count(*) FILTER (WHERE oper_type = 'WITHDRAW') AS n_withdraw,
       count(*) FILTER (WHERE oper_type = 'DEPOSIT') AS n_deposit
FROM fact GROUP BY txn_date""")

CURRENCY_MIX_DAILY_SQL = _with("""
SELECT txn_date, currency, count(*) AS n_txn,
       CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS amount_success,
       count(*) / sum(count(*)) OVER (PARTITION BY txn_date) AS share
FROM fact GROUP BY txn_date, currency""")

CARD_FIRST_LAST_USE_SQL = _with("""
SELECT card_no, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS n_txn,
       count(DISTINCT txn_date) AS n_active_days, count(*) FILTER (WHERE oper_result = 'SUCCESS') AS n_success
FROM fact GROUP BY card_no""")

NEW_CARDS_DAILY_SQL = _with("""
SELECT d.txn_date, coalesce(n.n_new, 0) AS n_new,
       CAST(sum(coalesce(n.n_new, 0)) OVER (ORDER BY d.txn_date) AS BIGINT) AS n_seen
FROM (SELECT DISTINCT txn_date FROM fact) d
LEFT JOIN (SELECT first_day AS txn_date, count(*) AS n_new
           FROM (SELECT card_no, min(txn_date) AS first_day FROM fact GROUP BY card_no) GROUP BY 1) n
  USING (txn_date)""")

WEEKLY_COHORT_RETENTION_SQL = _with("""
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS n_active, count(*) / s.cohort_size AS retention
FROM (SELECT DISTINCT card_no, CAST(date_trunc('week', txn_date) AS DATE) AS week FROM fact) a
JOIN (SELECT card_no, CAST(date_trunc('week', min(txn_date)) AS DATE) AS cohort_week FROM fact GROUP BY card_no) c
  USING (card_no)
JOIN (SELECT cohort_week, count(*) AS cohort_size
      FROM (SELECT card_no, CAST(date_trunc('week', min(txn_date)) AS DATE) AS cohort_week FROM fact GROUP BY card_no)
      GROUP BY 1) s USING (cohort_week)
GROUP BY c.cohort_week, 2, s.cohort_size""")

AMOUNT_OUTLIERS_SQL = _with("""
SELECT txn_id, card_no, amount_rub, card_mean, card_stddev,
       (CAST(amount_rub AS DOUBLE) - card_mean) / card_stddev AS z
FROM (SELECT o.txn_id, o.card_no, o.amount_rub,
             CAST(s.s1 AS DOUBLE) / CAST(s.n AS DOUBLE) / 100 AS card_mean,
             sqrt(CAST(s.n * s.s2 - s.s1 * s.s1 AS DOUBLE) / (CAST(s.n AS DOUBLE) * (CAST(s.n AS DOUBLE) - 1))) / 100
               AS card_stddev
      FROM fact_rub o
      JOIN (SELECT card_no, count(*) AS n, sum(CAST(amount_rub * 100 AS HUGEINT)) AS s1,
                   sum(CAST(amount_rub * 100 AS HUGEINT) * CAST(amount_rub * 100 AS HUGEINT)) AS s2
            FROM fact_rub WHERE oper_result = 'SUCCESS' AND amount_rub IS NOT NULL
            GROUP BY card_no HAVING count(*) >= 10) s USING (card_no)
      WHERE o.oper_result = 'SUCCESS' AND o.amount_rub IS NOT NULL)
WHERE card_stddev > 0 AND (CAST(amount_rub AS DOUBLE) - card_mean) / card_stddev > 3""")

CARD_SESSIONS_QUERY = """
SELECT card_no, min(txn_ts) AS session_start, max(txn_ts) AS session_end, count(*) AS n_txn,
       count(DISTINCT terminal_id) AS n_terminals, count(*) FILTER (WHERE oper_result = 'REJECT') AS n_reject
FROM (SELECT *, sum(CASE WHEN prev_ts IS NULL OR txn_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY card_no ORDER BY txn_ts, txn_id) AS session
      FROM (SELECT *, lag(txn_ts) OVER (PARTITION BY card_no ORDER BY txn_ts, txn_id) AS prev_ts
            FROM fact WHERE txn_ts IS NOT NULL))
GROUP BY card_no, session"""

CARD_SESSIONS_SQL = _with(CARD_SESSIONS_QUERY)

APPROX_DISTINCT_CARDS_EXACT_SQL = _with("""
SELECT txn_date, CAST(count(DISTINCT card_no) AS DOUBLE) AS n_cards_est FROM fact GROUP BY txn_date""")

CARD_VELOCITY_SQL = _with("""
SELECT t.txn_id, t.txn_ts, t.card_no, count(*) AS n_recent
FROM fact t JOIN fact p ON p.card_no = t.card_no AND p.txn_ts <= t.txn_ts
 AND p.txn_ts > t.txn_ts - INTERVAL 10 MINUTE
WHERE t.txn_ts IS NOT NULL
GROUP BY t.txn_id, t.txn_ts, t.card_no
HAVING count(*) > 5""")
