"""Shared inputs of one job run: the raw feeds and the derived tables built from them.

``Feeds`` reads each feed with its declared schema and builds derived tables
(the transaction fact, the card dimension, holder history, ...) at most once
per run. Derived tables are plain DataFrames, so Catalyst prunes and pushes
down across steps. The transaction fact is read from the warehouse, so a job
scans only the columns and days it needs.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import table_root
from ledgerloom.plans.quality import require_schema
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.tables import read_table, spread, table_path


class Feeds:
    """The feeds of one source folder and the warehouse tables derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, fact_path: str | None = None):
        """``fact_path``: a stored fact table to read as it is, instead of the source folder's own."""
        self.spark = spark
        self.source_dir = source_dir
        self.fact_path = fact_path

    def raw(self, name: str) -> DataFrame:
        """One feed as stored. A raw feed that differs from its declared schema stops the job."""
        if name in RAW_TABLES:
            require_schema(self.spark, self.source_dir, name)
        df = read_table(self.spark, self.source_dir, name)
        # The transaction feed carries the per-line cleaning work.
        return spread(df) if name == "card_txn" else df

    @cached_property
    def fact(self) -> DataFrame:
        """The stored transaction fact, loaded first if it is absent or its feed has changed since."""
        from ledgerloom.plans.store import current_load, read_fact, refresh_fact
        if self.fact_path is None:
            feed = table_path(self.source_dir, "card_txn")
            self.fact_path = current_load(self.spark, feed, os.path.join(table_root(self.spark, self.source_dir), "txn_fact"))
            refresh_fact(self.spark, self.raw("card_txn"), feed, self.fact_path)
        return read_fact(self.spark, self.fact_path)

    @cached_property
    def holders(self) -> DataFrame:
        from ledgerloom.plans.holders import current_holders
        return current_holders(self.raw("holder_changes"))

    @cached_property
    def holder_history(self) -> DataFrame:
        from ledgerloom.plans.holders import holder_history
        return holder_history(self.raw("holder_changes"))

    @cached_property
    def card_dim(self) -> DataFrame:
        from ledgerloom.plans.cards import card_dimension
        return card_dimension(self.raw("cards"), self.raw("accounts"), self.holders)

    @cached_property
    def in_force(self) -> DataFrame:
        """Fact rows with the version of their holder in force."""
        from ledgerloom.plans.fraud import holder_version_in_force
        return holder_version_in_force(self.fact, self.card_dim, self.holder_history)

    @cached_property
    def terminal_versions(self) -> DataFrame:
        from ledgerloom.plans.terminals import terminal_history
        return terminal_history(self.raw("terminal_snapshots"))

    @cached_property
    def fact_rub(self) -> DataFrame:
        """The fact with every amount in roubles."""
        from ledgerloom.plans.rates import convert_to_rub
        return convert_to_rub(self.fact, self.raw("fx_rates"))

    @cached_property
    def fx(self) -> DataFrame:
        from ledgerloom.plans.rates import FX_COLUMNS
        return self.fact_rub.select(*FX_COLUMNS)

    def _enrich(self, fact: DataFrame) -> DataFrame:
        from ledgerloom.plans.enrich import enrich_transactions
        return enrich_transactions(fact, self.card_dim, self.terminal_versions,
                                   self.raw("merchant_categories"))

    @cached_property
    def enriched(self) -> DataFrame:
        return self._enrich(self.fact)

    @cached_property
    def enriched_rub(self) -> DataFrame:
        return self._enrich(self.fact_rub)
