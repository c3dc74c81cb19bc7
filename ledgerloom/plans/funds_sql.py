"""Reference SQL (DuckDB dialect) for the source of funds: overlapping ranges of running sums."""

from ledgerloom.plans.reports_sql import WAREHOUSE_CTE

DEPOSIT_SPEND_MATCHING_SQL = "WITH " + WAREHOUSE_CTE + r""",
moves AS (
  SELECT c.account_no, txn_id, txn_ts, oper_type = 'DEPOSIT' AS deposit, CAST(amount_rub * 100 AS BIGINT) AS kop
  FROM fact_rub f JOIN card_dim c ON c.card_no = f.card_no WHERE oper_result = 'SUCCESS' AND amount_rub > 0),
sums AS (
  SELECT *, sum(CASE WHEN deposit THEN kop ELSE -kop END) OVER w AS p, sum(CASE WHEN deposit THEN kop ELSE 0 END) OVER w AS d
  FROM moves WINDOW w AS (PARTITION BY account_no ORDER BY txn_ts, txn_id ROWS UNBOUNDED PRECEDING)),
lows AS (
  SELECT *, least(0, coalesce(min(p) OVER (PARTITION BY account_no ORDER BY txn_ts, txn_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low FROM sums),
spends AS (
  SELECT *, greatest(0, low - p) AS uncovered, d - p + least(low, p) AS spent FROM lows WHERE NOT deposit)
SELECT s.account_no, s.txn_id AS spend_txn_id, d.txn_id AS deposit_txn_id,
       CAST((least(s.spent, d.d) - greatest(s.spent - s.kop + s.uncovered, d.d - d.kop)) / 100.0 AS DECIMAL(38,2)) AS part_rub
FROM spends s JOIN sums d ON d.account_no = s.account_no AND d.deposit
  AND d.d - d.kop < s.spent AND s.spent - s.kop + s.uncovered < d.d
UNION ALL
SELECT account_no, txn_id, NULL, CAST(uncovered / 100.0 AS DECIMAL(38,2)) FROM spends WHERE uncovered > 0"""
