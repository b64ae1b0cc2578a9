"""Quality rules learned as an ordered list of threshold conditions.

Sequential covering: grow one conjunction of thresholds that separates
rejected from accepted rows, prune it on rows it has not seen, set aside what
it covers and go on, until no rule is precise enough. The list becomes one
Spark conditional expression, so a verdict can be read and explained.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_statistics import text_statistics

#: What conditions compare, over the columns of ``text_statistics``.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marked_words": "n_marked_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "echoes": "n_echoes / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
}

#: Labelled rows that are fetched to learn from, the ones with the smallest id hashes.
LABELLED_ROWS = 20_000
MOST_RULES = 12
#: Share of the covered held-back rows that must be rejects for a rule to stay.
PRECISION = 0.9


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<='} {self.threshold!r}D"


def _best_condition(table: dict[str, np.ndarray], reject: np.ndarray, covered: np.ndarray) -> Condition | None:
    """The condition with the largest information gain over the covered rows."""
    rejects, rows = reject[covered].sum(), covered.sum()
    before = np.log2(rejects / rows)
    best, condition = 1e-9, None
    for feature, values in table.items():
        order = np.argsort(values[covered], kind="stable")
        ordered, hit = values[covered][order], reject[covered][order]
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1
        if not len(cuts):
            continue
        below = np.cumsum(hit)[cuts - 1]
        for above, caught, size in ((False, below, cuts), (True, rejects - below, rows - cuts)):
            gain = caught * (np.log2(np.maximum(caught, 1e-9) / size) - before)
            at = int(gain.argmax())
            if gain[at] > best:
                best = gain[at]
                condition = Condition(feature, above, float((ordered[cuts[at] - 1] + ordered[cuts[at]]) / 2))
    return condition


def _worth(rule: list[Condition], table: dict[str, np.ndarray], reject: np.ndarray) -> tuple[float, int]:
    """Share of rejects among the covered rows, with a prior of one row of each kind, and their number."""
    covered = np.logical_and.reduce([c.holds(table) for c in rule])
    caught = int(reject[covered].sum())
    return (caught + 1) / (covered.sum() + 2), caught


def learn_rules(table: dict[str, np.ndarray], reject: np.ndarray) -> list[list[Condition]]:
    """Conjunctions that mark rejected rows, in the order in which they were found."""
    held_back = np.arange(len(reject)) % 3 == 2
    rules: list[list[Condition]] = []
    left = np.ones(len(reject), bool)
    while len(rules) < MOST_RULES:
        grow, prune = left & ~held_back, left & held_back
        if reject[grow].sum() < 2:
            break
        covered, rule = grow.copy(), []
        while reject[covered].sum() < covered.sum() and len(rule) < 4:
            condition = _best_condition(table, reject, covered)
            if condition is None:
                break
            rule.append(condition)
            covered &= condition.holds(table)
        if not rule:
            break
        unseen = {k: v[prune] for k, v in table.items()}
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, unseen, reject[prune]))
        precision, caught = _worth(rule, unseen, reject[prune])
        if precision < PRECISION or not caught:
            break
        rules.append(rule)
        left &= ~np.logical_and.reduce([c.holds(table) for c in rule])
    return rules


def base_failed(statistics: str = "") -> Column:
    """Under ten words, or more than a fifth of them in repeated windows."""
    return F.expr(f"{statistics}n_words < 10 OR 100 * {statistics}n_repeat_words > 20 * {statistics}n_words")


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that holds, from 1; null where none does."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN {n}" for n, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def fit_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn from labelled rows that pass the base rules.

    ``statistics`` has ``doc_id`` and the columns of ``text_statistics``,
    ``labels`` has ``doc_id`` and ``quality`` (0 rejects). At most
    ``LABELLED_ROWS`` rows come to the driver. Without labels of both kinds
    there are no rules.
    """
    rows = (statistics.where(~base_failed())
            .join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
            .select(F.xxhash64("doc_id").alias("place"), "doc_id", (F.col("quality") == 0).alias("reject"),
                    *(F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()))
            .orderBy("place", "doc_id", "reject").limit(LABELLED_ROWS).toPandas())
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["reject"].to_numpy(bool))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``doc_id``, the statistics, ``base_failed``, ``rule`` (the number
    of the learned rule that rejects it, else null) and ``kept``. Null and
    empty texts have no words and fail. Repeated rows each get their row, a
    null id is kept and never meets a label, other columns are ignored.
    """
    statistics = (documents.select("doc_id", text_statistics(F.col("text")).alias("s"))
                  .select("doc_id", "s.*").checkpoint())
    rule = rejecting_rule(fit_rules(statistics, labels))
    return (statistics.withColumn("base_failed", base_failed()).withColumn("rule", rule)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns whatever the names; ids play no part in the choice."""
    statistics = (documents.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*"))
    rule = rejecting_rule(fit_rules(statistics, labels))
    columns = documents.columns
    judged = documents.select(F.struct(*columns).alias("document"), text_statistics(F.col("text")).alias("s"))
    return (judged.select("document", "s.*").where(~base_failed() & rule.isNull())
            .select("document.*"))
