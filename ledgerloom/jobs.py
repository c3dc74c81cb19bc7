"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder of Parquet feeds named ``<table>.parquet``. Jobs
that load tables write them under the warehouse folder of the session (one
root per source folder, see ``ledgerloom.session.table_root``) and return
the table as read back, so the result is what a downstream reader sees.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import baskets
from ledgerloom.plans import cards as cards_plan
from ledgerloom.plans import events as events_plan
from ledgerloom.plans import fraud as fraud_plan
from ledgerloom.plans import funds
from ledgerloom.plans import holders as holders_plan
from ledgerloom.plans import levels
from ledgerloom.plans import marts
from ledgerloom.plans import monitoring
from ledgerloom.plans import networks
from ledgerloom.plans import orders as orders_plan
from ledgerloom.plans import periods
from ledgerloom.plans import quality
from ledgerloom.plans import rates as rates_plan
from ledgerloom.plans import settlement
from ledgerloom.plans import store
from ledgerloom.plans import terminals as terminals_plan
from ledgerloom.plans import transactions as txn
from ledgerloom.plans.context import Feeds
from ledgerloom.plans.enrich import ENRICHED_COLUMNS
from ledgerloom.session import checkpoint_dir, table_root
from ledgerloom.sources.tables import table_path


def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return os.path.join(table_root(spark, source_dir), name)


# --- transaction feed ---------------------------------------------------------

def _log_loads(spark: SparkSession, source_dir: str, audit: DataFrame) -> None:
    """Add the audit of a load to the load log, in a folder of its own as several loads may run at once."""
    (audit.withColumn("run_ts", F.localtimestamp())
     .write.parquet(_out(spark, source_dir, f"load_log/run_id={uuid.uuid4().hex}")))


def txn_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly full load of the transaction fact (plus its quarantine and load audit)."""
    f = Feeds(spark, source_dir)
    raw = f.raw("card_txn")
    feed = table_path(source_dir, "card_txn")
    path = store.new_load(spark, feed, _out(spark, source_dir, "txn_fact"))
    store.load_fact(spark, raw, feed, path)
    txn.quarantine(raw).write.parquet(f"{path}_quarantine")
    _log_loads(spark, source_dir, txn.load_audit(raw))
    return store.read_fact(spark, path)


def txn_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected transaction lines, each with every rule it breaks."""
    path = _out(spark, source_dir, "txn_quarantine")
    txn.quarantine(Feeds(spark, source_dir).raw("card_txn")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loaded file: lines read, repeated, rejected and late; appended to the load log."""
    checkpoint_dir(spark)
    # One row per file, both logged and returned.
    audit = txn.load_audit(Feeds(spark, source_dir).raw("card_txn")).checkpoint()
    _log_loads(spark, source_dir, audit)
    return audit


def late_arrival_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late transaction lines arrive, per transaction day (distinct lines, on time, late, worst lag)."""
    return txn.late_arrival_stats(Feeds(spark, source_dir).raw("card_txn"))


def txn_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions delivered in two or more versions: when they changed and whether the result flipped."""
    return txn.corrections(Feeds(spark, source_dir).raw("card_txn"))


def card_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every card number seen in the feed: line count, 16-digit shape, Luhn check and registry match."""
    f = Feeds(spark, source_dir)
    return txn.card_number_check(f.raw("card_txn"), f.raw("cards"))


def payload_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed columns from each distinct line's JSON payload, with a flag for unreadable payloads."""
    return txn.payload_flatten(Feeds(spark, source_dir).raw("card_txn"))


def payload_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level payload keys and the JSON types of their values, to catch schema drift."""
    return txn.payload_key_profile(Feeds(spark, source_dir).raw("card_txn"))


def txn_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each transaction as the warehouse knew it, written and read back."""
    path = _out(spark, source_dir, "txn_version_history")
    txn.version_history(Feeds(spark, source_dir).raw("card_txn")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def txn_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw lines unchanged, partitioned by load date and file; relanding replaces a file."""
    from ledgerloom.streaming.landing import land_lines, read_landing
    path = _out(spark, source_dir, "landing_card_txn")
    land_lines(Feeds(spark, source_dir).raw("card_txn"), path)
    return read_landing(spark, path)


def txn_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental load above the stored high-water mark; rerunning adds nothing."""
    raw = Feeds(spark, source_dir).raw("card_txn")
    fact_path = _out(spark, source_dir, "txn_fact_incremental")
    store.incremental_load(spark, raw, fact_path, _out(spark, source_dir, "txn_fact_incremental_mark"))
    return store.read_fact(spark, fact_path)


# --- dimensions ----------------------------------------------------------------

def holder_cdc_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed merged into the stored holder state; returns the current holder table."""
    state = _out(spark, source_dir, "holder_state")
    holders_plan.merge_holder_changes(spark, Feeds(spark, source_dir).raw("holder_changes"), state)
    return holders_plan.holders_from_state(spark.read.parquet(state))


def holder_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of card holders from the change feed, written and read back."""
    path = _out(spark, source_dir, "holder_history")
    Feeds(spark, source_dir).holder_history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holder_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored holder history with the personal data of deleted holders erased."""
    path = _out(spark, source_dir, "holder_history_erased")
    f = Feeds(spark, source_dir)
    f.holder_history.write.mode("overwrite").parquet(path)
    holders_plan.erase_deleted_holders(spark, path, f.holders)
    return spark.read.parquet(path)


def holder_masked_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked holder export written as CSV with a header, read back."""
    from ledgerloom.sources.files import export_csv_with_header, read_csv_with_header
    path = _out(spark, source_dir, "exports/holders_masked")
    export_csv_with_header(holders_plan.masked_holders(Feeds(spark, source_dir).holders), path)
    return read_csv_with_header(
        spark, path, "holder_id bigint, birth_year int, passport_masked string, "
                     "phone_masked string, email_hash string")


def holder_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current holders sharing normalized names and birth date under different ids."""
    return holders_plan.duplicate_candidates(Feeds(spark, source_dir).holders)


def shared_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of holders connected through shared phones, e-mails or passports in their history."""
    return holders_plan.shared_contact_groups(Feeds(spark, source_dir).holder_history)


def card_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current card dimension (card, account, account end, holder, holder still present), written and read back."""
    path = _out(spark, source_dir, "card_dim")
    Feeds(spark, source_dir).card_dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def card_reissue_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every card, its original card, chain position and the card now replacing it."""
    return cards_plan.reissue_chains(Feeds(spark, source_dir).raw("cards"))


def terminal_scd2_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 terminal dimension from weekly full snapshots, written and read back."""
    path = _out(spark, source_dir, "terminal_dim")
    Feeds(spark, source_dir).terminal_versions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def terminal_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 terminal table: latest attributes, last snapshot seen and whether still open."""
    path = _out(spark, source_dir, "terminal_current")
    (terminals_plan.current_terminals(Feeds(spark, source_dir).raw("terminal_snapshots"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def terminal_weekly_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminals opened, closed or changed between consecutive weekly snapshots."""
    return terminals_plan.weekly_changes(Feeds(spark, source_dir).raw("terminal_snapshots"))


def fx_rates_daily_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """A rate for every currency and calendar day, carrying the last published rate forward."""
    return rates_plan.daily_filled_rates(Feeds(spark, source_dir).raw("fx_rates"))


def blacklist_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per blacklisted passport, merging listings written in different formats."""
    from ledgerloom.plans.blacklist import normalized_blacklist
    return normalized_blacklist(Feeds(spark, source_dir).raw("passport_blacklist"))


def txn_fx_convert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact transaction converted to roubles at the latest official rate on or before its date."""
    return Feeds(spark, source_dir).fx


def txn_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact transaction with its account, holder, terminal type, city and merchant category."""
    return Feeds(spark, source_dir).enriched.select(*ENRICHED_COLUMNS)


# --- checks ----------------------------------------------------------------------

def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw feed's columns and types compared with its declared schema."""
    return quality.raw_schema_check(spark, source_dir)


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the raw feeds, also appended to the quality history with the run date."""
    checkpoint_dir(spark)
    # One row per column, both logged and returned.
    profile = quality.data_quality_profile(spark, source_dir).checkpoint()
    (profile.withColumn("run_date", F.current_date())
     .write.mode("append").parquet(_out(spark, source_dir, "quality_history")))
    return profile


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose references find no parent, per relation of the warehouse."""
    f = Feeds(spark, source_dir)
    return quality.referential_integrity(
        f.fact, f.card_dim, f.raw("accounts"), f.raw("holder_changes"),
        f.raw("terminal_snapshots"), f.raw("merchant_categories"), f.fx)


# --- fraud -------------------------------------------------------------------------

def _located(f: Feeds) -> DataFrame:
    from ledgerloom.plans.enrich import terminal_on_date
    return terminal_on_date(f.fact, f.terminal_versions)


def fraud_expired_passport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions made while the holder's passport in force had already expired."""
    return fraud_plan.expired_passport(Feeds(spark, source_dir).in_force)


def fraud_blacklisted_passport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose holder's passport in force was blacklisted by the transaction date."""
    f = Feeds(spark, source_dir)
    return fraud_plan.blacklisted_passport(f.in_force, f.raw("passport_blacklist"))


def fraud_expired_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions made on a card whose account had already ended."""
    f = Feeds(spark, source_dir)
    return fraud_plan.expired_account(f.fact, f.card_dim)


def fraud_city_hop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions in another city less than an hour after the card's previous use elsewhere."""
    return fraud_plan.city_hop(_located(Feeds(spark, source_dir)))


def fraud_amount_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successes right after three rejected attempts with falling amounts (balance guessing)."""
    return fraud_plan.amount_probe(Feeds(spark, source_dir).fact)


def card_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that bring their card above five uses within ten minutes."""
    return fraud_plan.card_velocity(Feeds(spark, source_dir).fact)


def _fraud_report(f: Feeds) -> DataFrame:
    events = {
        "expired_account": fraud_plan.expired_account(f.fact, f.card_dim),
        "city_hop": fraud_plan.city_hop(_located(f)),
        "amount_probe": fraud_plan.amount_probe(f.fact),
    }
    passports = fraud_plan.passport_events(f.in_force, f.raw("passport_blacklist"))
    return fraud_plan.fraud_report(passports, events, f.card_dim, f.holders)


def fraud_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined report, written partitioned by report date (a rerun replaces the whole report)."""
    path = _out(spark, source_dir, "fraud_report")
    (store.by_partition(_fraud_report(Feeds(spark, source_dir)), "report_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("report_date").parquet(path))
    return spark.read.parquet(path).select(
        "txn_id", "event_type", "report_date", "txn_ts", "card_no", "holder_id", "full_name")


def fraud_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """One CSV file per report date for the fraud team, read back."""
    from ledgerloom.sources.files import export_report_csv, read_report_csv
    path = _out(spark, source_dir, "exports/fraud_report")
    export_report_csv(_fraud_report(Feeds(spark, source_dir)), path)
    return read_report_csv(spark, path)


# --- marts ---------------------------------------------------------------------------

def daily_terminal_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily terminal turnover, written as a mart partitioned by day."""
    path = _out(spark, source_dir, "mart_terminal_daily")
    (store.by_partition(marts.daily_terminal_turnover(Feeds(spark, source_dir).fact_rub), "txn_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("txn_date").parquet(path))
    return spark.read.parquet(path).select(
        "txn_date", "terminal_id", "n_txn", "n_success", "amount_rub_success")


def top_terminals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten terminals with the highest successful rouble turnover each day."""
    return marts.top_terminals_daily(marts.daily_terminal_turnover(Feeds(spark, source_dir).fact_rub))


def city_type_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts and successful roubles by city and terminal type, with subtotals."""
    return marts.city_type_daily_rollup(Feeds(spark, source_dir).enriched_rub)


def monthly_holder_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly successful card payments per holder, in roubles."""
    f = Feeds(spark, source_dir)
    return marts.monthly_holder_spend(f.fact_rub, f.card_dim)


def category_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly successful payments per merchant category: payments, cards and roubles."""
    return marts.category_spend_monthly(Feeds(spark, source_dir).enriched_rub)


def card_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card's monthly rouble spend, its rank in the month and share of the month."""
    return marts.card_monthly_rank(Feeds(spark, source_dir).fact_rub)


def reject_rate_by_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rejected transactions per terminal over the whole period."""
    return marts.reject_rate_by_terminal(Feeds(spark, source_dir).fact)


def hourly_activity_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction counts for every hour of the period, zero for quiet hours."""
    return marts.hourly_activity_filled(Feeds(spark, source_dir).fact)


def oper_type_pivot_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day with transaction counts per operation type as columns."""
    return marts.oper_type_pivot_daily(Feeds(spark, source_dir).fact)


def currency_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily currency mix: counts, successful amounts and share of the day's count."""
    return marts.currency_mix_daily(Feeds(spark, source_dir).fact)


def card_first_last_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last use of every card in the fact, with activity counts."""
    return marts.card_first_last_use(Feeds(spark, source_dir).fact)


def new_cards_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards used for the first time each day and the running total of cards seen."""
    return marts.new_cards_daily(Feeds(spark, source_dir).fact)


def weekly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of cards grouped by the week of their first transaction."""
    return marts.weekly_cohort_retention(Feeds(spark, source_dir).fact)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful transactions more than three standard deviations above the card's mean."""
    return marts.amount_outliers(Feeds(spark, source_dir).fact_rub)


def card_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity sessions per card, split by more than 30 minutes of silence."""
    return marts.card_sessions(Feeds(spark, source_dir).fact)


def dormant_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active cards without any transaction in the last 30 days of the period."""
    f = Feeds(spark, source_dir)
    return cards_plan.dormant_cards(f.card_dim, f.fact)


def approx_distinct_cards_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cards per day (HyperLogLog++, exact on small days)."""
    return marts.approx_distinct_cards_daily(Feeds(spark, source_dir).fact)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of successful payments in roubles per merchant category."""
    return marts.approx_amount_quantiles(Feeds(spark, source_dir).enriched_rub)


def distinct_cards_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cards of every period of days, from one stored summary per day."""
    f, path = Feeds(spark, source_dir), _out(spark, source_dir, "daily_cards")
    periods.refresh_summaries(spark, f.fact, f.fact_path, path)
    return periods.cards_in_periods(periods.read_summaries(spark, path))


# --- statements, settlement and monitoring ---------------------------------------------

def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account statements with a running rouble balance, written partitioned by month."""
    path = _out(spark, source_dir, "account_statements")
    f = Feeds(spark, source_dir)
    (store.by_partition(settlement.account_statements(f.fact_rub, f.card_dim), "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))
    return spark.read.parquet(path).select(
        "account_no", "month", "txn_id", "txn_ts", "card_no", "oper_type", "movement_rub", "balance_rub")


def terminal_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminal turnover at month close and now, with the adjustment owed since, written and read back."""
    path = _out(spark, source_dir, "terminal_settlement")
    f = Feeds(spark, source_dir)
    settlement.terminal_settlement(f.raw("card_txn"), f.raw("fx_rates")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _misuses(f: Feeds) -> DataFrame:
    """Card and time of transactions that look like another person's."""
    misuses = [df.select("card_no", "txn_ts") for df in (fraud_plan.city_hop(_located(f)), fraud_plan.amount_probe(f.fact))]
    return misuses[0].unionByName(misuses[1])


def common_purchase_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminals where several cards were used shortly before their first misuse."""
    f = Feeds(spark, source_dir)
    return monitoring.common_purchase_points(f.fact, _misuses(f))


def holder_contact_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders whose contact data or passport changed more than twice within 30 days."""
    return monitoring.contact_churn(Feeds(spark, source_dir).holder_history)


def terminal_activity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open terminals without any transaction for a week or longer."""
    f = Feeds(spark, source_dir)
    return monitoring.activity_gaps(f.fact, f.terminal_versions)


def category_share_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each merchant category's share of payments."""
    return monitoring.category_share_shift(marts.category_spend_monthly(Feeds(spark, source_dir).enriched_rub))


def overlapping_card_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two cards of one holder in use at the same time in different cities."""
    f = Feeds(spark, source_dir)
    # Read several times below.
    sessions = marts.card_sessions(f.fact).checkpoint()
    return monitoring.overlapping_card_use(sessions, _located(f), f.card_dim)


def terminal_risk_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """How closely each terminal's cards are connected with misused ones, directly or through other terminals."""
    f = Feeds(spark, source_dir)
    return networks.terminal_risk(f.fact, _misuses(f))


def dense_card_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of cards and terminals used mostly with each other, a sign of collusion."""
    return networks.dense_rings(Feeds(spark, source_dir).fact)


def turnover_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a terminal's daily turnover moved to a new lasting level."""
    return levels.turnover_change_points(marts.daily_terminal_turnover(Feeds(spark, source_dir).fact_rub))


def deposit_spend_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which deposit paid for which spending of an account, oldest money first."""
    f = Feeds(spark, source_dir)
    return funds.deposit_spend_matching(f.fact_rub, f.card_dim)


def holder_typo_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current holders with the same birth date whose full names are one letter apart."""
    return holders_plan.typo_matches(Feeds(spark, source_dir).holders)


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of merchant categories that many cards buy from within the same month."""
    return baskets.frequent_category_sets(Feeds(spark, source_dir).enriched)


def event_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who purchase after a view with no error in between."""
    return events_plan.purchases_after_view(Feeds(spark, source_dir).raw("events"))


# --- order / customer ETL --------------------------------------------------------------

def extract_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1998 orders with their key columns, filtered at the Parquet scan."""
    return orders_plan.extract_orders(Feeds(spark, source_dir).raw("orders"))


def enrich_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer, nation and region attributes."""
    f = Feeds(spark, source_dir)
    return orders_plan.enrich_orders(f.raw("orders"), f.raw("customer"), f.raw("nation"), f.raw("region"))


def summarize_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and total value (cents) of orders per region and order year."""
    f = Feeds(spark, source_dir)
    return orders_plan.summarize_orders(f.raw("orders"), f.raw("customer"), f.raw("nation"),
                                        f.raw("region"))


def load_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders written as a Parquet table partitioned by order year (rerun replaces it), read back."""
    path = _out(spark, source_dir, "orders_by_year")
    orders_plan.load_orders_by_year(Feeds(spark, source_dir).raw("orders"), path)
    return orders_plan.read_orders_by_year(spark, path)


def extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers exported as CSV with a header and read back against the declared schema."""
    path = _out(spark, source_dir, "exports/customer_csv")
    orders_plan.export_csv(Feeds(spark, source_dir).raw("customer"), path)
    return orders_plan.read_csv(spark, path)


def extract_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers exported as JSON lines and read back against the declared schema."""
    path = _out(spark, source_dir, "exports/customer_json")
    orders_plan.export_json(Feeds(spark, source_dir).raw("customer"), path)
    return orders_plan.read_json(spark, path)


def clean_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order columns trimmed, typed and defaulted."""
    return orders_plan.clean_orders(Feeds(spark, source_dir).raw("orders"))


def flatten_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with the integer 'k' of their JSON props as a typed column."""
    return orders_plan.flatten_events(Feeds(spark, source_dir).raw("events"))


def dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest event of every user."""
    return orders_plan.latest_event_per_user(Feeds(spark, source_dir).raw("events"))


def validate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items with rejection reasons; rejected rows also go to a quarantine folder."""
    f = Feeds(spark, source_dir)
    validated = orders_plan.validate_lineitems(f.raw("lineitem"), f.raw("orders"))
    orders_plan.write_rejected(validated, _out(spark, source_dir, "lineitem_quarantine"))
    return validated


def upsert_customer_snapshot(spark: SparkSession, source_dir: str, delta: DataFrame) -> DataFrame:
    """Apply ``delta`` to the customer table by key, writing the result to a new snapshot path."""
    src = table_path(source_dir, "customer")
    out = _out(spark, source_dir, "customer_snapshot_next")
    snapshot = Feeds(spark, source_dir).raw("customer")
    orders_plan.write_snapshot(orders_plan.upsert(snapshot, delta, "c_custkey"), src, out)
    return spark.read.schema(snapshot.schema).parquet(out)


# --- streaming ---------------------------------------------------------------------------

# Files per micro-batch when the landing zone is replayed as a stream.
STREAM_FILES_PER_BATCH = 60


def _landed(spark: SparkSession, source_dir: str, work: str) -> str:
    """Land the feed for one stream. Landing replaces files, which other streams may be reading."""
    from ledgerloom.streaming.landing import land_lines
    path = f"{work}/landing"
    land_lines(Feeds(spark, source_dir).raw("card_txn"), path)
    return path


def txn_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed transaction files into the fact with a checkpoint; returns the fact."""
    from ledgerloom.streaming.ingest import start_fact_ingest
    work = _out(spark, source_dir, "stream_ingest")
    landing = _landed(spark, source_dir, work)
    query = start_fact_ingest(spark, landing, f"{work}/fact", f"{work}/quarantine",
                              f"{work}/_checkpoint", max_files=STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return store.read_fact(spark, f"{work}/fact")


def txn_stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming distinct-transaction counts per hour of transaction time."""
    from ledgerloom.streaming.ingest import close_open_hours, read_hourly_counts, start_hourly_counts
    work = _out(spark, source_dir, "stream_hourly")
    landing = _landed(spark, source_dir, work)
    query = start_hourly_counts(spark, landing, f"{work}/counts", f"{work}/_checkpoint",
                                max_files=STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    # The feed is a closed table: once all of it has streamed, no hour can change any more.
    close_open_hours(spark, f"{work}/counts")
    return read_hourly_counts(spark, f"{work}/counts")


def txn_stream_city_hop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming city-hop alerts against the static terminal dimension."""
    from ledgerloom.streaming.ingest import read_alerts, start_city_hop_alerts
    work = _out(spark, source_dir, "stream_city_hop_alerts")
    landing = _landed(spark, source_dir, work)
    # Every batch looks terminals up, so their history is built once.
    checkpoint_dir(spark)
    terminals = Feeds(spark, source_dir).terminal_versions.checkpoint(eager=True)
    query = start_city_hop_alerts(spark, landing, terminals, work, f"{work}/_checkpoint",
                                  max_files=STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return read_alerts(spark, work)


# --- orchestration -------------------------------------------------------------------------

def nightly_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run (or resume) tonight's load of dimensions, facts and reports; returns the run log."""
    from ledgerloom.plans.nightly import run_nightly
    return run_nightly(spark, source_dir, _out(spark, source_dir, "nightly"))
