"""Reference SQL (DuckDB dialect) for the order/customer ETL jobs."""

ORDERS_1998_SQL = r"""
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate FROM orders
WHERE o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1999-01-01'
"""

ORDERS_ENRICHED_SQL = r"""
SELECT o.o_orderkey, o.o_orderdate, o.o_totalprice, c.c_custkey, c.c_name, c.c_mktsegment, n.n_name, r.r_name
FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
"""

ORDERS_BY_REGION_YEAR_SQL = r"""
SELECT r_name AS region, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""

ORDERS_WITH_YEAR_SQL = r"""
SELECT *, CAST(year(o_orderdate) AS INTEGER) AS order_year FROM orders
"""

CUSTOMER_ROUND_TRIP_SQL = r"""
SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer
"""

ORDERS_CLEANED_SQL = r"""
SELECT o_orderkey,
       CASE WHEN s IS NULL OR s = '' THEN 'U' ELSE s END AS status,
       CAST(round(o_totalprice * 100) AS BIGINT) AS total_cents,
       CAST(o_orderdate AS DATE) AS order_date,
       TRY_CAST(split_part(p, '-', 1) AS INTEGER) AS priority,
       CASE WHEN strpos(p, '-') > 0
            THEN regexp_replace(substr(p, strpos(p, '-') + 1), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') END AS priority_name
FROM (SELECT *, upper(regexp_replace(o_orderstatus, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS s,
             regexp_replace(o_orderpriority, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS p
      FROM orders)
"""

EVENTS_FLATTENED_SQL = r"""
WITH v AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS j FROM events),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v)
SELECT event_id, ts, user_id, event_type,
       CASE WHEN json_type(obj, '$.k') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(obj, '$.k') AS INTEGER) END AS k
FROM o
"""

LATEST_EVENT_PER_USER_SQL = r"""
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

LINEITEM_VALIDATION_SQL = r"""
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_suppkey, l.l_shipdate,
       CASE WHEN o.o_orderkey IS NULL THEN 'no_order'
            WHEN l.l_shipdate < o.o_orderdate THEN 'shipped_before_order' END AS reason
FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
"""
