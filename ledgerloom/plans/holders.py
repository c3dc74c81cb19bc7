"""Card holders from the change feed: current table, type-2 history and derived views.

The feed is a change log (insert, update, delete) that arrives out of order
and with re-deliveries. Re-deliveries share ``change_id`` and are dropped;
order never matters because every result is defined by ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.ordered import neighbours, with_chunks

ATTRIBUTES = (
    "last_name", "first_name", "middle_name", "birth_date", "passport_no",
    "passport_valid_to", "phone", "email",
)


def normalized_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with personal data normalized."""
    return (changes.dropDuplicates(["change_id"])
            .select("change_id", "holder_id", C.norm_code("op").alias("op"), "change_ts",
                    C.person_name("last_name").alias("last_name"),
                    C.person_name("first_name").alias("first_name"),
                    C.person_name("middle_name").alias("middle_name"),
                    "birth_date",
                    C.passport_number("passport_no").alias("passport_no"),
                    "passport_valid_to",
                    C.phone_number("phone").alias("phone"),
                    C.email_address("email").alias("email")))


def current_holders(changes: DataFrame) -> DataFrame:
    """Holder table after applying every change: the latest change per holder decides.

    ``max_by(..., change_id)`` per holder combines map-side, so a holder with a
    long change history never gathers it in one task.
    """
    return holders_from_state(_latest_per_holder(normalized_changes(changes)))


STATE_COLUMNS = ("holder_id", "op", "change_ts", "change_id", *ATTRIBUTES)


def _latest_per_holder(ch: DataFrame) -> DataFrame:
    latest = F.struct("op", "change_ts", "change_id", *ATTRIBUTES)
    return (ch.groupBy("holder_id")
            .agg(F.max_by(latest, F.col("change_id")).alias("c"))
            .select("holder_id", *[F.col(f"c.{c}").alias(c) for c in STATE_COLUMNS[1:]]))


def merge_holder_changes(spark, changes: DataFrame, state_path: str) -> None:
    """Merge a batch of changes into the stored holder state by ``holder_id``.

    The state keeps each holder's latest change, deletes included (as
    tombstones), so a change that arrives after a later delete cannot bring
    the holder back; merging any split of the feed in any order, or the same
    changes twice, gives the same table. A swap that a stopped run left
    unfinished is finished first.
    """
    from ledgerloom.plans.store import finish_swap, path_exists, replace_rows
    finish_swap(spark, state_path)
    incoming = normalized_changes(changes).select(*STATE_COLUMNS)
    if path_exists(spark, state_path):
        incoming = incoming.unionByName(spark.read.parquet(state_path).select(*STATE_COLUMNS))
    replace_rows(spark, _latest_per_holder(incoming), state_path)


def holders_from_state(state: DataFrame) -> DataFrame:
    """The current holder table: holders whose latest change is not a delete."""
    return (state.filter(F.col("op") != "D")
            .select("holder_id", *ATTRIBUTES, F.col("change_ts").alias("updated_ts"),
                    F.col("change_id").alias("last_change_id")))


def _same_as_previous() -> F.Column:
    cond = F.lit(True)
    for a in ATTRIBUTES:
        cond = cond & F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    return cond


def holder_history(changes: DataFrame) -> DataFrame:
    """Type-2 history: a new version whenever an insert or update changes the values.

    An insert/update equal to the open version is a no-op, so the open version
    always holds the values of the previous insert/update; comparing each
    change with its predecessor is enough. A delete closes the open version.
    ``valid_to`` is the time of the next version-opening change or delete.
    Predecessors, successors and version numbers come from the chunked
    neighbour operator, so a holder with a very long change history is not
    gathered into one task.
    """
    ch = with_chunks(normalized_changes(changes), "change_id")
    with_prev = neighbours(ch, "holder_id", "change_id", ["op", *ATTRIBUTES])
    opens = (F.col("op").isin("I", "U")
             & (F.col("_prev").isNull() | (F.col("_prev.op") == "D") | ~_same_as_previous()))
    events = (with_prev.withColumn("opens", opens)
              .filter(F.col("opens") | (F.col("op") == "D"))
              .select("holder_id", "change_id", "change_ts", "opens", "_chunk", *ATTRIBUTES))
    versions = (neighbours(events, "holder_id", "change_id", ["change_ts"], count="opens")
                .filter("opens"))
    return versions.select(
        "holder_id", F.col("_pos").cast("int").alias("version_no"), *ATTRIBUTES,
        F.col("change_ts").alias("valid_from"), F.col("_next.change_ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))


def erase_deleted_holders(spark, history_path: str, holders: DataFrame) -> None:
    """Blank the personal data of holders missing in ``holders`` in every version of the stored history.

    The table keeps its rows and gets a column ``erased``. Its files are replaced as a
    whole, so that none with the erased data stays behind. Erasing again changes nothing.
    """
    from ledgerloom.plans.store import finish_swap, replace_rows
    finish_swap(spark, history_path)
    history = spark.read.parquet(history_path)
    present = holders.select("holder_id", F.lit(True).alias("_present"))
    keep = F.col("_present").isNotNull()
    rows = history.join(present, "holder_id", "left").select(
        *(F.when(keep, F.col(c)).alias(c) if c in ATTRIBUTES else c for c in history.columns if c != "erased"),
        (~keep).alias("erased"))
    replace_rows(spark, rows, history_path)


def masked_holders(holders: DataFrame) -> DataFrame:
    """Current holders with personal data masked for analysts (names are not exported)."""
    return holders.select(
        "holder_id",
        F.year("birth_date").alias("birth_year"),
        F.concat(F.substring("passport_no", 1, 4), F.lit("******")).alias("passport_masked"),
        F.concat(F.lit("+7"), F.lit("*******"), F.substring("phone", -3, 3)).alias("phone_masked"),
        F.sha2(F.col("email"), 256).alias("email_hash"))


def duplicate_candidates(holders: DataFrame) -> DataFrame:
    """Holders sharing normalized names and birth date under different ids.

    Group sizes come from one aggregation per match key joined back, never a
    pairwise self-join, so a very common key costs one row per holder.
    """
    key = [C.case_fold(C.nfc(F.col(c))).alias(f"k_{c}")
           for c in ("last_name", "first_name", "middle_name")] + [F.col("birth_date").alias("k_birth_date")]
    keyed = holders.select("holder_id", *key).dropna()
    key_cols = ["k_last_name", "k_first_name", "k_middle_name", "k_birth_date"]
    groups = (keyed.groupBy(*key_cols)
              .agg(F.min("holder_id").alias("dup_group"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return keyed.join(groups, key_cols).select("holder_id", "dup_group", "group_size")


def shared_contact_groups(history: DataFrame) -> DataFrame:
    """Connected groups of holders linked by a phone, e-mail or passport in any version.

    Each contact value links its holders as a star around the smallest of
    them (one edge per holder and contact, never all pairs); the components of
    that graph are found by iterative label propagation.
    """
    contacts = history.select(
        "holder_id",
        F.explode(F.array(
            F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), "phone")),
            F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), "email")),
            F.when(F.col("passport_no").isNotNull(), F.concat(F.lit("passport:"), "passport_no")),
        )).alias("contact")).filter(F.col("contact").isNotNull()).distinct()
    hub = contacts.groupBy("contact").agg(F.min("holder_id").alias("hub"))
    edges = (contacts.join(hub, "contact")
             .filter(F.col("holder_id") != F.col("hub"))
             .select(F.col("holder_id").alias("src"), F.col("hub").alias("dst")).distinct())
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .filter(F.col("group_size") >= 2)
            .select(F.col("node").alias("holder_id"), F.col("component").alias("group_id"),
                    "group_size"))


def typo_matches(holders: DataFrame) -> DataFrame:
    """Pairs of holders with the same birth date whose full names differ by one letter.

    Names one letter apart agree once a letter is left out of one or both. So each
    distinct name is indexed under itself and under every shorter form, and only
    names that meet there are compared.
    """
    name = F.concat_ws(" ", "last_name", "first_name", "middle_name")
    named = (holders.select("holder_id", "birth_date", name.alias("name"), C.case_fold(C.nfc(name)).alias("folded"))
             .filter("birth_date IS NOT NULL AND folded <> ''"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("folded")),
                          lambda k: F.concat(F.substring("folded", F.lit(1), k - 1), F.substring("folded", k + 1, F.length("folded"))))
    forms = (named.select("birth_date", "folded").distinct()
             .select("birth_date", "folded", F.explode(F.array_distinct(F.concat(F.array("folded"), shorter))).alias("form")))
    pairs = (forms.join(forms.withColumnRenamed("folded", "other"), ["birth_date", "form"])
             .filter((F.col("folded") < F.col("other")) & (F.levenshtein("folded", "other") == 1))
             .select("birth_date", "folded", "other").distinct())
    one, two = (named.select("birth_date", F.col("folded").alias(key), F.struct("holder_id", "name").alias(side))
                for key, side in (("folded", "one"), ("other", "two")))
    met = pairs.join(one, ["birth_date", "folded"]).join(two, ["birth_date", "other"])
    a, b = F.least("one", "two"), F.greatest("one", "two")
    return met.select(a["holder_id"].alias("holder_a"), b["holder_id"].alias("holder_b"), "birth_date",
                      a["name"].alias("name_a"), b["name"].alias("name_b"))
