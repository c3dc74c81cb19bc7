"""Reference SQL (DuckDB dialect) for the holder, card, terminal, rate and blacklist jobs.

The ``*_CTE`` strings are building blocks shared by the fraud and mart
reference queries.
"""

from ledgerloom.plans.transactions_sql import FACT_CTE

_WS = r"[\s\v\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _name(x: str) -> str:
    s = f"regexp_replace({_trim(x)}, '{_WS}+', ' ', 'g')"
    return f"(upper(left({s}, 1)) || lower(substr({s}, 2)))"


# Holder changes normalized, re-deliveries once.
HOLDER_CHANGES_CTE = rf"""
hn AS (
  SELECT change_id, holder_id, upper({_trim('op')}) AS op, change_ts,
         {_name('last_name')} AS last_name, {_name('first_name')} AS first_name,
         {_name('middle_name')} AS middle_name, birth_date,
         regexp_replace(passport_no, '[^0-9]', '', 'g') AS passport_no, passport_valid_to,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
              THEN '+7' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS phone,
         lower({_trim('email')}) AS email
  FROM (SELECT DISTINCT ON (change_id) * FROM holder_changes)),
holders AS (
  SELECT holder_id, last_name, first_name, middle_name, birth_date, passport_no, passport_valid_to,
         phone, email, change_ts AS updated_ts, change_id AS last_change_id
  FROM (SELECT *, row_number() OVER (PARTITION BY holder_id ORDER BY change_id DESC) AS rn FROM hn)
  WHERE rn = 1 AND op <> 'D'),
hl AS (
  SELECT *,
         op IN ('I', 'U') AND (prev_op IS NULL OR prev_op = 'D'
           OR last_name IS DISTINCT FROM p_last_name OR first_name IS DISTINCT FROM p_first_name
           OR middle_name IS DISTINCT FROM p_middle_name OR birth_date IS DISTINCT FROM p_birth_date
           OR passport_no IS DISTINCT FROM p_passport_no
           OR passport_valid_to IS DISTINCT FROM p_passport_valid_to
           OR phone IS DISTINCT FROM p_phone OR email IS DISTINCT FROM p_email) AS opens
  FROM (SELECT *, lag(op) OVER w AS prev_op, lag(last_name) OVER w AS p_last_name,
               lag(first_name) OVER w AS p_first_name, lag(middle_name) OVER w AS p_middle_name,
               lag(birth_date) OVER w AS p_birth_date, lag(passport_no) OVER w AS p_passport_no,
               lag(passport_valid_to) OVER w AS p_passport_valid_to, lag(phone) OVER w AS p_phone,
               lag(email) OVER w AS p_email
        FROM hn WINDOW w AS (PARTITION BY holder_id ORDER BY change_id))),
history AS (
  SELECT holder_id,
         CAST(row_number() OVER (PARTITION BY holder_id ORDER BY change_id) AS INTEGER) AS version_no,
         last_name, first_name, middle_name, birth_date, passport_no, passport_valid_to, phone, email,
         change_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM (SELECT *, lead(change_ts) OVER (PARTITION BY holder_id ORDER BY change_id) AS valid_to
        FROM hl WHERE opens OR op = 'D')
  WHERE opens)
"""

CARD_DIM_CTE = HOLDER_CHANGES_CTE + rf""",
card_rec AS (
  SELECT card_no, account_no, status, reissue_of, issued_ts, update_ts FROM (
    SELECT regexp_replace(card_no, '{_WS}', '', 'g') AS card_no, account_no, status, reissue_of,
           issued_ts, update_ts,
           row_number() OVER (PARTITION BY regexp_replace(card_no, '{_WS}', '', 'g')
                              ORDER BY update_ts DESC NULLS LAST, issued_ts DESC NULLS LAST,
                                       account_no DESC NULLS LAST, status DESC NULLS LAST,
                                       reissue_of DESC NULLS LAST) AS rn
    FROM cards) WHERE rn = 1),
card_dim AS (
  SELECT c.card_no, c.account_no, c.status, c.reissue_of, a.valid_to AS account_valid_to, a.holder_id,
         CASE WHEN a.holder_id IS NULL THEN NULL ELSE h.holder_id IS NOT NULL END AS holder_active
  FROM card_rec c LEFT JOIN accounts a ON a.account_no = c.account_no
  LEFT JOIN holders h ON h.holder_id = a.holder_id)
"""

_CITY = f"""array_to_string(list_transform(string_split(lower({_trim('nfc_normalize(city)')}), '-'),
            lambda p: array_to_string(list_transform(string_split(p, ' '),
                lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')), '-')"""

TERMINALS_CTE = rf"""
tn AS (
  SELECT snapshot_date, terminal_id, upper({_trim('terminal_type')}) AS terminal_type,
         {_CITY} AS city, {_trim('address')} AS address
  FROM (SELECT DISTINCT ON (snapshot_date, terminal_id) * FROM terminal_snapshots)),
snap AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
         FROM (SELECT DISTINCT snapshot_date FROM tn)),
tr AS (
  SELECT *, sum(CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1
                       OR terminal_type IS DISTINCT FROM p_type OR city IS DISTINCT FROM p_city
                       OR address IS DISTINCT FROM p_address THEN 1 ELSE 0 END)
              OVER (PARTITION BY terminal_id ORDER BY idx) AS run
  FROM (SELECT tn.*, snap.idx,
               lag(snap.idx) OVER w AS prev_idx, lag(terminal_type) OVER w AS p_type,
               lag(city) OVER w AS p_city, lag(address) OVER w AS p_address
        FROM tn JOIN snap USING (snapshot_date)
        WINDOW w AS (PARTITION BY terminal_id ORDER BY snap.idx))),
terminal_versions AS (
  SELECT v.terminal_id, v.terminal_type, v.city, v.address, s1.snapshot_date AS valid_from,
         s2.snapshot_date AS valid_to, s2.snapshot_date IS NULL AS is_current
  FROM (SELECT terminal_id, run, min(idx) AS first_idx, max(idx) AS last_idx,
               first(terminal_type) AS terminal_type, first(city) AS city, first(address) AS address
        FROM tr GROUP BY terminal_id, run) v
  JOIN snap s1 ON s1.idx = v.first_idx
  LEFT JOIN snap s2 ON s2.idx = v.last_idx + 1)
"""

HOLDER_CURRENT_SQL = "WITH " + HOLDER_CHANGES_CTE + " SELECT * FROM holders"

HOLDER_HISTORY_SQL = "WITH " + HOLDER_CHANGES_CTE + " SELECT * FROM history"

HOLDER_ERASURE_SQL = "WITH " + HOLDER_CHANGES_CTE + r"""
SELECT h.*, false AS erased FROM history h WHERE holder_id IN (SELECT holder_id FROM holders)
UNION ALL
SELECT holder_id, version_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, valid_from, valid_to, is_current, true
FROM history WHERE holder_id NOT IN (SELECT holder_id FROM holders)"""

HOLDER_MASKED_SQL = "WITH " + HOLDER_CHANGES_CTE + r"""
SELECT holder_id, CAST(year(birth_date) AS INTEGER) AS birth_year,
       left(passport_no, 4) || '******' AS passport_masked,
       '+7' || '*******' || right(phone, 3) AS phone_masked,
       sha256(email) AS email_hash
FROM holders
"""

CARD_DIM_SQL = "WITH " + CARD_DIM_CTE + " SELECT * FROM card_dim"

TERMINAL_HISTORY_SQL = "WITH " + TERMINALS_CTE + " SELECT * FROM terminal_versions"

TERMINAL_CURRENT_SQL = "WITH " + TERMINALS_CTE + r"""
SELECT terminal_id, arg_max_null(terminal_type, snapshot_date) AS terminal_type,
       arg_max_null(city, snapshot_date) AS city, arg_max_null(address, snapshot_date) AS address,
       max(snapshot_date) AS last_seen,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM tn) AS is_open
FROM tn GROUP BY terminal_id
"""

TERMINAL_WEEKLY_CHANGES_SQL = "WITH " + TERMINALS_CTE + r""",
t AS (SELECT tn.*, snap.idx FROM tn JOIN snap USING (snapshot_date)),
cur AS (
  SELECT s.snapshot_date, c.terminal_id, p.terminal_id IS NOT NULL AS in_prev,
         c.terminal_type AS t1, p.terminal_type AS t0, c.city AS c1, p.city AS c0,
         c.address AS a1, p.address AS a0
  FROM snap s JOIN t c ON c.idx = s.idx
  LEFT JOIN t p ON p.idx = s.idx - 1 AND p.terminal_id = c.terminal_id
  WHERE s.idx > 1),
closed AS (
  SELECT s.snapshot_date, p.terminal_id FROM snap s JOIN t p ON p.idx = s.idx - 1
  WHERE NOT EXISTS (SELECT 1 FROM t c WHERE c.idx = s.idx AND c.terminal_id = p.terminal_id))
SELECT snapshot_date, terminal_id, CASE WHEN in_prev THEN 'changed' ELSE 'opened' END AS change,
       CASE WHEN in_prev THEN list_filter([CASE WHEN a1 IS DISTINCT FROM a0 THEN 'address' END,
                                           CASE WHEN c1 IS DISTINCT FROM c0 THEN 'city' END,
                                           CASE WHEN t1 IS DISTINCT FROM t0 THEN 'terminal_type' END],
                                          lambda x: x IS NOT NULL)
            ELSE []::VARCHAR[] END AS changed_fields
FROM cur
WHERE NOT in_prev OR t1 IS DISTINCT FROM t0 OR c1 IS DISTINCT FROM c0 OR a1 IS DISTINCT FROM a0
UNION ALL
SELECT snapshot_date, terminal_id, 'closed', []::VARCHAR[] FROM closed
"""

FX_DAILY_FILLED_SQL = r"""
WITH r AS (SELECT DISTINCT ON (currency, rate_date) currency, rate_date, rate_rub FROM fx_rates),
days AS (SELECT c.currency, CAST(d AS DATE) AS day
         FROM (SELECT DISTINCT currency FROM r) c,
              generate_series((SELECT min(rate_date) FROM r), (SELECT max(rate_date) FROM r), INTERVAL 1 DAY) g(d))
SELECT days.currency, days.day, r.rate_rub, r.rate_date AS source_date
FROM days ASOF LEFT JOIN r ON r.currency = days.currency AND days.day >= r.rate_date
"""

BLACKLIST_NORMALIZED_SQL = r"""
WITH b AS (SELECT regexp_replace(passport_no, '[^0-9]', '', 'g') AS passport_no, entry_date, reason
           FROM passport_blacklist),
g AS (SELECT passport_no, min(entry_date) AS first_entry, max(entry_date) AS last_entry,
             count(*) AS n_listings FROM b WHERE length(passport_no) = 10 GROUP BY passport_no)
SELECT g.*, (SELECT min(reason) FROM b WHERE b.passport_no = g.passport_no
             AND b.entry_date = g.first_entry) AS reason
FROM g
"""

FX_CONVERT_CTE = FACT_CTE + r""",
r AS (SELECT DISTINCT ON (currency, rate_date) currency, rate_date, rate_rub FROM fx_rates),
fx AS (
  SELECT f.txn_id, f.txn_date, f.currency, f.amount,
         CASE WHEN f.currency = 'RUB' THEN f.txn_date ELSE r.rate_date END AS rate_date,
         CASE WHEN f.currency = 'RUB' THEN 1.0 ELSE r.rate_rub END AS rate_rub,
         CAST(round(f.amount * CAST(CASE WHEN f.currency = 'RUB' THEN 1.0 ELSE r.rate_rub END AS DECIMAL(18,4)), 2)
              AS DECIMAL(20,2)) AS amount_rub
  FROM fact f ASOF LEFT JOIN r ON r.currency = f.currency AND f.txn_date >= r.rate_date)
"""

FX_CONVERT_SQL = "WITH " + FX_CONVERT_CTE + " SELECT * FROM fx"

HOLDER_DUPLICATES_SQL = "WITH " + HOLDER_CHANGES_CTE + r""",
k AS (SELECT holder_id, lower(nfc_normalize(last_name)) AS a, lower(nfc_normalize(first_name)) AS b,
             lower(nfc_normalize(middle_name)) AS c, birth_date AS d
      FROM holders WHERE last_name IS NOT NULL AND first_name IS NOT NULL
        AND middle_name IS NOT NULL AND birth_date IS NOT NULL),
g AS (SELECT a, b, c, d, min(holder_id) AS dup_group, count(*) AS group_size FROM k
      GROUP BY ALL HAVING count(*) >= 2)
SELECT k.holder_id, g.dup_group, g.group_size FROM k JOIN g USING (a, b, c, d)
"""
