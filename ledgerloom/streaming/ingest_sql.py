"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from ledgerloom.plans.reports_sql import WAREHOUSE_CTE
from ledgerloom.plans.transactions_sql import FACT_CTE

# Once the whole feed has streamed, the ingested fact equals the batch-built fact.
STREAMED_FACT_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact"

# Distinct transactions per hour of transaction time over every line with a timestamp.
HOURLY_DISTINCT_TXN_SQL = r"""
SELECT date_trunc('hour', txn_ts) AS hour_start, count(DISTINCT txn_id) AS n_txn
FROM card_txn WHERE txn_ts IS NOT NULL GROUP BY 1
"""

# Once the whole feed has streamed, the alert table holds exactly the batch city-hop rows.
STREAMED_CITY_HOP_SQL = "WITH " + WAREHOUSE_CTE + " SELECT * FROM city_hop"
