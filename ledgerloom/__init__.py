"""ledgerloom: nightly ETL of card-payment feeds on Apache Spark.

The library turns the raw feeds of a card processor (transaction files, card
and account exports, a holder change feed, weekly terminal snapshots, a
passport blacklist and reference tables) into a cleaned warehouse: a
deduplicated transaction fact, slowly changing dimensions, fraud reports and
daily marts. It also carries a small set of generic batch ETL jobs over an
order/customer star schema (extract, enrich, clean, validate, upsert).

Every job is a function from DataFrames to a DataFrame, so Catalyst sees one
declarative plan; the few jobs that write tables take their output paths as
arguments.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
