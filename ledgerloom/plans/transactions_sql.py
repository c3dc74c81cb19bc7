"""Reference SQL (DuckDB dialect) for the transaction-feed jobs.

Each constant states, in plain SQL over the raw tables registered as views
under their names, what the matching job returns; tests compare the Spark
jobs with it. ``LINES_CTE`` and ``FACT_CTE`` are shared building blocks.
"""

# Cleaned raw lines with their rule violations (copies kept).
LINES_CTE = r"""
lines AS (
  SELECT *, len(reasons) = 0 AS is_valid FROM (
    SELECT txn_id, txn_ts, CAST(txn_ts AS DATE) AS txn_date, card_no_raw, amount_raw,
           card AS card_no, terminal_id, oper_type, oper_result, currency, source_file, ingest_ts,
           CASE WHEN amount_ok THEN CAST(amt AS DECIMAL(18,2)) END AS amount,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.mcc') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
                THEN payload ->> '$.mcc' END AS mcc,
           list_filter([
             CASE WHEN NOT amount_ok THEN 'bad_amount' END,
             CASE WHEN NOT luhn THEN 'bad_card' END,
             CASE WHEN currency IS NULL OR currency NOT IN ('RUB','USD','EUR','CNY','KZT') THEN 'bad_currency' END,
             CASE WHEN oper_result IS NULL OR oper_result NOT IN ('SUCCESS','REJECT') THEN 'bad_oper_result' END,
             CASE WHEN oper_type IS NULL OR oper_type NOT IN ('PAYMENT','WITHDRAW','DEPOSIT') THEN 'bad_oper_type' END,
             CASE WHEN terminal_id IS NULL THEN 'missing_terminal' END,
             CASE WHEN txn_ts IS NULL THEN 'missing_ts' END], lambda x: x IS NOT NULL) AS reasons
    FROM (
      SELECT *,
             coalesce(regexp_full_match(amt, '[0-9]+(\.[0-9]{1,2})?')
                      AND TRY_CAST(amt AS DECIMAL(18,2)) > 0, false) AS amount_ok,
             coalesce(regexp_full_match(card, '[0-9]{16}')
                      AND list_sum(list_transform(range(16), lambda i:
                            CASE WHEN i % 2 = 0
                                 THEN (ascii(substr(card, i + 1, 1)) - 48) * 2
                                      - CASE WHEN (ascii(substr(card, i + 1, 1)) - 48) * 2 > 9 THEN 9 ELSE 0 END
                                 ELSE ascii(substr(card, i + 1, 1)) - 48 END)) % 10 = 0, false) AS luhn
      FROM (
        SELECT txn_id, txn_ts, ingest_ts, source_file, terminal_id, payload,
               card_no AS card_no_raw, amount AS amount_raw,
               regexp_replace(card_no, '[\s\v\x{85}\p{Z}]', '', 'g') AS card,
               replace(regexp_replace(amount, '[\s\v\x{85}\p{Z}]', '', 'g'), ',', '.') AS amt,
               upper(regexp_replace(oper_type, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS oper_type,
               upper(regexp_replace(oper_result, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS oper_result,
               upper(regexp_replace(currency, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS currency
        FROM card_txn))))
"""

# The transaction fact: per txn_id the line with the greatest ingest_ts, kept when valid.
FACT_CTE = LINES_CTE + r""",
fact AS (
  SELECT txn_id, txn_ts, txn_date, card_no, terminal_id, oper_type, oper_result, amount,
         currency, mcc, source_file, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM lines)
  WHERE rn = 1 AND is_valid)
"""

TXN_FACT_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact"

TXN_QUARANTINE_SQL = "WITH " + LINES_CTE + r"""
SELECT DISTINCT ON (txn_id, ingest_ts) txn_id, ingest_ts, source_file, card_no_raw AS card_no,
       amount_raw AS amount, reasons
FROM lines WHERE NOT is_valid
"""

LOAD_AUDIT_SQL = "WITH " + LINES_CTE + r""",
d AS (SELECT source_file, txn_id, ingest_ts, count(*) AS copies, bool_and(is_valid) AS is_valid,
             bool_or(txn_ts IS NOT NULL AND date_diff('day', CAST(txn_ts AS DATE), CAST(ingest_ts AS DATE)) > 1) AS is_late
      FROM lines GROUP BY ALL)
SELECT source_file, CAST(min(ingest_ts) AS DATE) AS load_date,
       CAST(sum(copies) AS BIGINT) AS n_lines, CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS n_late,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS n_txn
FROM d GROUP BY source_file
"""

LATE_ARRIVAL_SQL = r"""
WITH d AS (SELECT DISTINCT txn_id, ingest_ts, txn_ts FROM card_txn WHERE txn_ts IS NOT NULL),
l AS (SELECT CAST(txn_ts AS DATE) AS txn_date,
             date_diff('day', CAST(txn_ts AS DATE), CAST(ingest_ts AS DATE)) AS lag_days FROM d)
SELECT txn_date, count(*) AS n_lines, count(*) FILTER (WHERE lag_days <= 1) AS n_on_time,
       count(*) FILTER (WHERE lag_days > 1) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY txn_date
"""

CORRECTIONS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (txn_id, ingest_ts) txn_id, ingest_ts,
                  upper(regexp_replace(oper_result, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS oper_result
           FROM card_txn),
g AS (SELECT txn_id, count(*) AS n_versions, min(ingest_ts) AS first_ingest_ts,
             max(ingest_ts) AS last_ingest_ts
      FROM d GROUP BY txn_id HAVING count(*) >= 2)
SELECT g.txn_id, n_versions, first_ingest_ts, last_ingest_ts,
       f.oper_result AS first_result, l.oper_result AS last_result,
       f.oper_result IS DISTINCT FROM l.oper_result AS result_changed
FROM g JOIN d f ON f.txn_id = g.txn_id AND f.ingest_ts = g.first_ingest_ts
       JOIN d l ON l.txn_id = g.txn_id AND l.ingest_ts = g.last_ingest_ts
"""

CARD_NUMBER_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT ON (txn_id, ingest_ts) regexp_replace(card_no, '[\s\v\x{85}\p{Z}]', '', 'g') AS card_no
           FROM card_txn WHERE card_no IS NOT NULL),
reg AS (SELECT DISTINCT regexp_replace(card_no, '[\s\v\x{85}\p{Z}]', '', 'g') AS card_no FROM cards WHERE card_no IS NOT NULL)
SELECT d.card_no, count(*) AS n_lines,
       regexp_full_match(d.card_no, '[0-9]{16}') AS is_16_digits,
       coalesce(regexp_full_match(d.card_no, '[0-9]{16}')
                AND list_sum(list_transform(range(16), lambda i:
                      CASE WHEN i % 2 = 0
                           THEN (ascii(substr(d.card_no, i + 1, 1)) - 48) * 2
                                - CASE WHEN (ascii(substr(d.card_no, i + 1, 1)) - 48) * 2 > 9 THEN 9 ELSE 0 END
                           ELSE ascii(substr(d.card_no, i + 1, 1)) - 48 END)) % 10 = 0, false) AS luhn_ok,
       bool_or(reg.card_no IS NOT NULL) AS in_registry
FROM d LEFT JOIN reg ON reg.card_no = d.card_no
GROUP BY d.card_no
"""

PAYLOAD_FLATTEN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (txn_id, ingest_ts) txn_id, ingest_ts, payload FROM card_txn),
v AS (SELECT txn_id, ingest_ts, coalesce(json_valid(payload), false) AS valid, payload FROM d),
o AS (SELECT txn_id, ingest_ts, CASE WHEN valid THEN payload END AS payload FROM v),
p AS (SELECT txn_id, ingest_ts, CASE WHEN json_type(payload) = 'OBJECT' THEN payload END AS payload,
             coalesce(json_type(payload) = 'OBJECT', false) AS ok FROM o)
SELECT txn_id, ingest_ts, ok AS payload_ok,
       CASE WHEN ok AND json_type(payload, '$.mcc') IN ('VARCHAR','UBIGINT','BIGINT') THEN payload ->> '$.mcc' END AS mcc,
       CASE WHEN ok AND json_type(payload, '$.channel') = 'VARCHAR' THEN payload ->> '$.channel' END AS channel,
       CASE WHEN ok AND json_type(payload, '$.entry') = 'VARCHAR' THEN payload ->> '$.entry' END AS entry,
       CASE WHEN ok AND json_type(payload, '$.geo.lat') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(payload ->> '$.geo.lat' AS DOUBLE) END AS lat,
       CASE WHEN ok AND json_type(payload, '$.geo.lon') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(payload ->> '$.geo.lon' AS DOUBLE) END AS lon,
       CASE WHEN ok AND json_type(payload, '$.note') = 'VARCHAR' THEN CAST(length(payload ->> '$.note') AS INTEGER) END AS note_chars
FROM p
"""

PAYLOAD_KEY_PROFILE_SQL = r"""
WITH d AS (SELECT DISTINCT ON (txn_id, ingest_ts) payload FROM card_txn),
v AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload FROM d),
o AS (SELECT payload FROM v WHERE json_type(payload) = 'OBJECT'),
k AS (SELECT unnest(json_keys(payload)) AS json_key, payload FROM o),
t AS (SELECT json_key, json_type(payload, '$."' || json_key || '"') AS jt FROM k)
SELECT json_key, count(*) AS n_lines,
       count(*) FILTER (WHERE jt = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE jt IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')) AS n_number,
       count(*) FILTER (WHERE jt = 'OBJECT') AS n_object,
       count(*) FILTER (WHERE jt NOT IN ('VARCHAR','UBIGINT','BIGINT','DOUBLE','HUGEINT','OBJECT')) AS n_other
FROM t GROUP BY json_key
"""

TXN_LANDING_SQL = r"""
SELECT txn_id, txn_ts, ingest_ts, source_file, card_no, terminal_id, oper_type, oper_result,
       amount, currency, payload, CAST(ingest_ts AS DATE) AS load_date
FROM card_txn
"""

TXN_VERSION_HISTORY_SQL = "WITH " + LINES_CTE + r""",
states AS (
  SELECT DISTINCT txn_id, ingest_ts, is_valid,
         CASE WHEN is_valid THEN row(txn_ts, txn_date, card_no, terminal_id, oper_type, oper_result, amount, currency, mcc) END AS state,
         txn_ts, txn_date, card_no, terminal_id, oper_type, oper_result, amount, currency, mcc FROM lines),
changes AS (
  SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS before FROM states)
  WHERE state IS DISTINCT FROM before),
periods AS (SELECT *, lead(ingest_ts) OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS known_to FROM changes)
SELECT txn_id, ingest_ts AS known_from, known_to, txn_ts, txn_date, card_no, terminal_id, oper_type, oper_result, amount, currency, mcc
FROM periods WHERE is_valid"""
