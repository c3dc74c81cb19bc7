"""Quality rules learned from labelled texts, as an ordered list of conditions.

Sequential covering learns one rule after the other. A rule is a conjunction of
thresholds on text statistics that selects poor texts. It is grown condition by
condition on one part of the examples and cut back on the other, where it must
also prove its precision; the texts it selects are then set aside. The
result is a Spark expression that people can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text_stats import shares, with_counts

# Rules are learned from at most so many labelled texts, those with the smallest hashes.
MAX_EXAMPLES = 20_000
MAX_CONDITIONS = 3
MAX_RULES = 12
# A rule must select so many poor texts of the second part, and few good ones among them.
MIN_HITS = 4
MAX_GOOD_SHARE = 0.02


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.name] > self.threshold) == self.above

    def column(self, columns: dict[str, Column]) -> Column:
        return columns[self.name] > self.threshold if self.above else columns[self.name] <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(table.values())))
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(size, bool))


def _grow(table: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only poor texts are left."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~poor).any():
        hits, size = (inside & poor).sum(), inside.sum()
        best, gain = None, 0.0
        for name, values in table.items():
            here = values[inside]
            for threshold in np.unique(np.quantile(here, np.linspace(0.01, 0.99, 99))).tolist():
                above = here > threshold
                for side, chosen in ((True, above), (False, ~above)):
                    p, n = (chosen & poor[inside]).sum(), chosen.sum()
                    if p and (new := p * (np.log2(p / n) - np.log2(hits / size))) > gain:
                        best, gain = Condition(name, side, threshold), new
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray) -> float:
    """Share of poor texts among the selected ones, as if one more good text were; 0 if not good enough."""
    covered = _covered(rule, table)
    hits, size = int((covered & poor).sum()), int(covered.sum())
    return hits / (size + 1) if hits >= MIN_HITS and size - hits <= MAX_GOOD_SHARE * size else 0.0


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Ordered rules for poor texts from columns of statistics. Without poor texts there are none."""
    rules: list[Rule] = []
    growing = np.arange(len(poor)) % 3 > 0
    left = np.ones(len(poor), bool)
    while len(rules) < MAX_RULES:
        grow, prune = left & growing, left & ~growing
        if not (grow & poor).any() or not (prune & poor).any():
            break
        part = {k: v[prune] for k, v in table.items()}
        rule = _grow({k: v[grow] for k, v in table.items()}, poor[grow])
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, part, poor[prune]))
        if not _worth(rule, part, poor[prune]):
            break
        rules.append(rule)
        left &= ~_covered(rule, table)
    return rules


def verdict(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The decision list as a conditional expression: false where a rule selects the text."""
    out = F
    for rule in rules:
        out = out.when(reduce(Column.__and__, (c.column(columns) for c in rule)), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def _marked(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    return labels.filter(F.col(label).isNotNull()).select(F.col(doc_id), F.col(label).alias("_label"))


def chosen_texts(docs: DataFrame, labels: DataFrame, doc_id: str, label: str, most: int) -> DataFrame:
    """The documents that ``examples`` would choose, found by their ids before any text is counted."""
    chosen = (_marked(labels, doc_id, label).join(docs.select(doc_id), doc_id)
              .orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(most).select(doc_id).distinct())
    return docs.join(F.broadcast(chosen), doc_id, "left_semi")


def examples(counted: DataFrame, labels: DataFrame, doc_id: str, label: str, most: int) -> DataFrame:
    """Statistics and labels of at most ``most`` labelled texts, chosen by hash."""
    return (counted.select(doc_id, "counts").join(_marked(labels, doc_id, label), doc_id)
            .select(doc_id, "_label", *(c.alias(n) for n, c in shares().items()))
            .orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(most))


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated: int = 50,
                  doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``docs`` with the struct ``counts`` and the flags ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words or if
    more than ``max_repeated`` percent of them are repeated; null and empty texts
    do. Other texts are kept unless a rule learned from ``labels`` (1 good, 0
    poor) rejects them. Each row is judged by its own text, also where ids are
    null or repeated. Labels of unknown documents are ignored.
    """
    chosen = chosen_texts(docs.select(doc_id, text), labels, doc_id, label, MAX_EXAMPLES)
    sample = examples(with_counts(chosen, text), labels, doc_id, label, MAX_EXAMPLES).toPandas()
    names = list(shares())
    rules = learn_rules({n: sample[n].to_numpy(float) for n in names}, sample["_label"].to_numpy() == 0)
    repeated, n_words = F.col("counts.n_repeat_words"), F.col("counts.n_words")
    return (with_counts(docs, text)
            .withColumn("base_failed", (n_words < min_words) | (repeated * 100 > n_words * max_repeated))
            .withColumn("kept", ~F.col("base_failed") & verdict(rules, shares())))
