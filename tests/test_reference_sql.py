"""Every job whose result can be stated in SQL is compared with its reference SQL.

Runs over the sf0.01 feeds and over the small copy with nulls, repeated rows
and repeated keys (``odd``) when it is present.
"""

from __future__ import annotations

import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans import dimensions_sql as D
from ledgerloom.plans import funds_sql as FU
from ledgerloom.plans import monitoring_sql as M
from ledgerloom.plans import orders_sql as O
from ledgerloom.plans import quality_sql as Q
from ledgerloom.plans import reports_sql as R
from ledgerloom.plans import transactions_sql as T
from ledgerloom.plans.events import PURCHASES_AFTER_VIEW_SQL
from ledgerloom.streaming import ingest_sql as S
from oracle import compare, duck_views

CASES = {
    "txn_fact_load": T.TXN_FACT_SQL,
    "txn_incremental_load": T.TXN_FACT_SQL,
    "txn_quarantine": T.TXN_QUARANTINE_SQL,
    "load_audit": T.LOAD_AUDIT_SQL,
    "late_arrival_stats": T.LATE_ARRIVAL_SQL,
    "txn_corrections": T.CORRECTIONS_SQL,
    "card_number_check": T.CARD_NUMBER_CHECK_SQL,
    "payload_flatten": T.PAYLOAD_FLATTEN_SQL,
    "payload_key_profile": T.PAYLOAD_KEY_PROFILE_SQL,
    "txn_landing_ingest": T.TXN_LANDING_SQL,
    "holder_cdc_merge": D.HOLDER_CURRENT_SQL,
    "holder_scd2_history": D.HOLDER_HISTORY_SQL,
    "holder_masked_export": D.HOLDER_MASKED_SQL,
    "holder_duplicate_candidates": D.HOLDER_DUPLICATES_SQL,
    "card_dim_load": D.CARD_DIM_SQL,
    "terminal_scd2_load": D.TERMINAL_HISTORY_SQL,
    "terminal_current": D.TERMINAL_CURRENT_SQL,
    "terminal_weekly_changes": D.TERMINAL_WEEKLY_CHANGES_SQL,
    "fx_rates_daily_filled": D.FX_DAILY_FILLED_SQL,
    "blacklist_normalized": D.BLACKLIST_NORMALIZED_SQL,
    "txn_fx_convert": D.FX_CONVERT_SQL,
    "txn_enrich": R.TXN_ENRICH_SQL,
    "fraud_expired_passport": R.FRAUD_EXPIRED_PASSPORT_SQL,
    "fraud_blacklisted_passport": R.FRAUD_BLACKLISTED_PASSPORT_SQL,
    "fraud_expired_account": R.FRAUD_EXPIRED_ACCOUNT_SQL,
    "fraud_city_hop": R.FRAUD_CITY_HOP_SQL,
    "fraud_amount_probe": R.FRAUD_AMOUNT_PROBE_SQL,
    "fraud_report": R.FRAUD_REPORT_SQL,
    "fraud_report_export": R.FRAUD_REPORT_EXPORT_SQL,
    "dormant_cards": R.DORMANT_CARDS_SQL,
    "referential_integrity_report": R.REFERENTIAL_INTEGRITY_SQL,
    "daily_terminal_turnover": R.DAILY_TERMINAL_TURNOVER_SQL,
    "top_terminals_daily": R.TOP_TERMINALS_DAILY_SQL,
    "city_type_daily_rollup": R.CITY_TYPE_DAILY_ROLLUP_SQL,
    "monthly_holder_spend": R.MONTHLY_HOLDER_SPEND_SQL,
    "category_spend_monthly": R.CATEGORY_SPEND_MONTHLY_SQL,
    "card_monthly_rank": R.CARD_MONTHLY_RANK_SQL,
    "reject_rate_by_terminal": R.REJECT_RATE_BY_TERMINAL_SQL,
    "hourly_activity_filled": R.HOURLY_ACTIVITY_FILLED_SQL,
    "oper_type_pivot_daily": R.OPER_TYPE_PIVOT_DAILY_SQL,
    "currency_mix_daily": R.CURRENCY_MIX_DAILY_SQL,
    "card_first_last_use": R.CARD_FIRST_LAST_USE_SQL,
    "new_cards_daily": R.NEW_CARDS_DAILY_SQL,
    "weekly_cohort_retention": R.WEEKLY_COHORT_RETENTION_SQL,
    "amount_outliers": R.AMOUNT_OUTLIERS_SQL,
    "card_sessions": R.CARD_SESSIONS_SQL,
    "card_velocity": R.CARD_VELOCITY_SQL,
    "account_statements": M.ACCOUNT_STATEMENTS_SQL,
    "terminal_settlement": M.TERMINAL_SETTLEMENT_SQL,
    "common_purchase_points": M.COMMON_PURCHASE_POINTS_SQL,
    "holder_contact_churn": M.HOLDER_CONTACT_CHURN_SQL,
    "terminal_activity_gaps": M.TERMINAL_ACTIVITY_GAPS_SQL,
    "category_share_shift": M.CATEGORY_SHARE_SHIFT_SQL,
    "deposit_spend_matching": FU.DEPOSIT_SPEND_MATCHING_SQL,
    "overlapping_card_use": M.OVERLAPPING_CARD_USE_SQL,
    "txn_version_history": T.TXN_VERSION_HISTORY_SQL,
    "event_patterns": PURCHASES_AFTER_VIEW_SQL,
    "data_quality_profile": Q.RAW_COLUMN_PROFILE_SQL,
    "extract_parquet": O.ORDERS_1998_SQL,
    "enrich_dimensions": O.ORDERS_ENRICHED_SQL,
    "summarize_orders": O.ORDERS_BY_REGION_YEAR_SQL,
    "load_partitioned": O.ORDERS_WITH_YEAR_SQL,
    "extract_csv": O.CUSTOMER_ROUND_TRIP_SQL,
    "extract_json": O.CUSTOMER_ROUND_TRIP_SQL,
    "clean_columns": O.ORDERS_CLEANED_SQL,
    "flatten_json": O.EVENTS_FLATTENED_SQL,
    "dedupe_latest": O.LATEST_EVENT_PER_USER_SQL,
    "validate_rows": O.LINEITEM_VALIDATION_SQL,
    "txn_stream_ingest": S.STREAMED_FACT_SQL,
    "txn_stream_hourly_counts": S.HOURLY_DISTINCT_TXN_SQL,
    "txn_stream_city_hop_alerts": S.STREAMED_CITY_HOP_SQL,
}

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_views(_folder(folder))
        return cache[folder]
    return get


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name, folder):
    if not os.path.isdir(_folder(folder)):
        pytest.skip(f"no {folder} folder")
    result = getattr(jobs, name)(spark, _folder(folder))
    problems = compare(result, duck(folder), CASES[name])
    assert not problems, "\n".join(problems)


def test_flagship_totals(spark):
    """The flagship report's published totals at sf0.01."""
    rows = jobs.summarize_orders(spark, _folder("sf0.01")).collect()
    assert len(rows) == 35
    assert sum(r.n_orders for r in rows) == 15_000
    assert sum(r.total_cents for r in rows) == 375_843_962_006
