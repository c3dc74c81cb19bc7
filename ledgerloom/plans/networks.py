"""Cards and terminals as a network, linked by the transactions between them.

Transactions are counted per card and terminal first, so that a busy card or
terminal has at most one link to each partner. All rounds work on these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.rounds import save_round
from ledgerloom.session import checkpoint_dir


def _links(fact: DataFrame) -> DataFrame:
    """Transactions ``n`` of each card at each terminal, with the totals of both."""
    checkpoint_dir(fact.sparkSession)
    pairs = fact.groupBy("card_no", "terminal_id").agg(F.count("*").alias("n")).checkpoint()
    of_card = pairs.groupBy("card_no").agg(F.sum("n").alias("of_card"))
    of_terminal = pairs.groupBy("terminal_id").agg(F.sum("n").alias("of_terminal"))
    return pairs.join(of_card, "card_no").join(of_terminal, "terminal_id").checkpoint()


def terminal_risk(fact: DataFrame, misuses: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Risk that spreads from the cards in ``misuses`` to terminals, and through their other cards.

    Cards pass ``damping`` of their score on to their terminals in proportion to
    their transactions there, and terminals to their cards; misused cards share
    the rest. ``risk`` is a terminal's part of all terminals' scores, and
    ``risk_ratio`` compares it with its part of all transactions.

    Each round adds what arrives one step further on. If every terminal's gain
    is between ``low`` and ``high`` times its last one, this holds for all later
    rounds too. Rounds end when what is left is known to ``tolerance`` of each score.
    """
    links = _links(fact)
    misused = misuses.select("card_no").distinct().checkpoint()
    n_misused, n_txn = misused.count(), links.agg(F.sum("n")).first()[0]
    terminals = links.groupBy("terminal_id").agg(F.first("of_terminal").alias("n"))
    state = terminals.select("terminal_id", "n", F.lit(0.0).alias("score"), F.lit(0.0).alias("gain"))
    rest = 0.0
    if not n_misused:
        state = state.limit(0)
    else:
        cards = misused.withColumn("gain", F.lit((1 - damping) / n_misused))
        gain = F.coalesce("arrived", F.lit(0.0))
        while True:
            arrived = (links.join(cards, "card_no").groupBy("terminal_id")
                       .agg(F.sum(damping * F.col("gain") * F.col("n") / F.col("of_card")).alias("arrived")))
            state = save_round(state.join(arrived, "terminal_id", "left").select(
                "terminal_id", "n", (F.col("score") + gain).alias("score"), F.col("gain").alias("last"), gain.alias("gain")))
            growth = F.when(F.col("last") > 0, F.col("gain") / F.col("last"))
            seen = state.agg(F.min(growth).alias("low"), F.max(growth).alias("high"),
                             F.count(F.when((F.col("last") == 0) & (F.col("gain") > 0), 1)).alias("new"),
                             F.max(F.when(F.col("score") > 0, F.col("gain") / F.col("score"))).alias("part")).first()
            if not seen.new and seen.high < 1:
                least, most = (g / (1 - g) for g in (seen.low, seen.high))
                rest = (least + most) / 2
                if (most - least) / 2 * seen.part <= tolerance:
                    break
            cards = (links.join(state.filter("gain > 0").select("terminal_id", "gain"), "terminal_id").groupBy("card_no")
                     .agg(F.sum(damping * F.col("gain") * F.col("n") / F.col("of_terminal")).alias("gain")))
    # The scores of all terminals add up to damping / (1 + damping).
    risk = (F.col("score") + rest * F.col("gain")) * ((1 + damping) / damping)
    return state.select("terminal_id", risk.alias("risk"), (risk * F.lit(n_txn) / F.col("n")).alias("risk_ratio"))


def dense_rings(fact: DataFrame, min_uses: int = 2, min_links: int = 2, min_share: float = 0.5) -> DataFrame:
    """Groups of cards and terminals that are used mostly with each other.

    A card and a terminal are linked by ``min_uses`` transactions. Cards and
    terminals with fewer than ``min_links`` links, or with less than ``min_share``
    of their transactions on links, are taken out until all others have enough
    left. What remains is the largest such set, whatever the order. One row per
    member; ``ring_id`` is the ring's smallest card number.
    """
    links = _links(fact).filter(F.col("n") >= min_uses).checkpoint()
    size = links.count()
    while True:
        for side, total in (("card_no", "of_card"), ("terminal_id", "of_terminal")):
            stays = (links.groupBy(side).agg(F.count("*").alias("links"), F.sum("n").alias("inside"), F.first(total).alias("total"))
                     .filter((F.col("links") >= min_links) & (F.col("inside") >= min_share * F.col("total"))).select(side))
            links = links.join(stays, side, "left_semi")
        links = links.checkpoint()
        before, size = size, links.count()
        if size == before:
            break
    # Marked by kind, as a card and a terminal may have the same number; cards come first.
    card, terminal = F.concat(F.lit("C"), "card_no"), F.concat(F.lit("T"), "terminal_id")
    rings = connected_components(links.select(card.alias("card"), terminal.alias("terminal")), "card", "terminal")
    ends = (links.select(card.alias("node"), "n", F.col("of_card").alias("total"))
            .union(links.select(terminal.alias("node"), "n", F.col("of_terminal").alias("total"))))
    return (ends.groupBy("node").agg(F.count("*").alias("n_links"), F.sum("n").alias("n_txn"), F.first("total").alias("total"))
            .join(rings, "node")
            .select(F.substring("component", 2, 1000).alias("ring_id"),
                    F.when(F.col("node").startswith("C"), "card").otherwise("terminal").alias("member_type"),
                    F.substring("node", 2, 1000).alias("member"), "n_links", "n_txn",
                    (F.col("n_txn") / F.col("total")).alias("inside_share")))
