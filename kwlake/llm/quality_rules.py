"""Quality rules learned as a decision list over text statistics.

Sequential covering: on labelled texts, grow one conjunction of threshold
tests that covers low-quality texts, prune it on texts it was not grown on,
set aside what it covers, and repeat. The list becomes one ordered Spark
conditional expression, so it can be read, edited and applied without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.sampling import sample_rows
from kwlake.llm.text_stats import shape_features, text_counts

# Labelled texts that the rules are learned from, at most.
SAMPLE_ROWS = 20_000
# A rule must be right on this share of the pruning texts it covers.
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_TESTS = 4
MAX_RULES = 20
THRESHOLDS = 40


@dataclass(frozen=True)
class Test:
    """``feature`` is above (or else at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column > self.threshold if self.above else column <= self.threshold


Rule = tuple[Test, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], rows: int) -> np.ndarray:
    covered = np.ones(rows, dtype=bool)
    for test in rule:
        covered &= test.holds(values)
    return covered


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information gained on the covered low-quality texts by adding a test."""
    if not bad:
        return 0.0
    return bad * (np.log2(bad / (bad + good)) - np.log2(bad_before / (bad_before + good_before)))


def _grow(values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(low), dtype=bool)
    while len(rule) < MAX_TESTS and (inside & ~low).any():
        bad, good = (inside & low).sum(), (inside & ~low).sum()
        best, best_gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0, 1, THRESHOLDS))):
                above = inside & (column > threshold)
                bad_above, good_above = (above & low).sum(), (above & ~low).sum()
                for is_above, b, g in ((True, bad_above, good_above), (False, bad - bad_above, good - good_above)):
                    gain = _gain(b, g, bad, good)
                    if gain > best_gain:
                        best, best_gain = Test(name, is_above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """The beginning of the rule with the best margin of right over wrong on other texts."""

    def worth(part: Rule) -> float:
        inside = _covered(part, values, len(low))
        return ((inside & low).sum() - (inside & ~low).sum()) / max(inside.sum(), 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray) -> list[Rule]:
    """An ordered list of rules for low-quality texts; empty if the labels show none.

    Every third text serves for pruning and for the precision each rule must reach.
    """
    rules: list[Rule] = []
    left = np.ones(len(low), dtype=bool)
    pruning = np.arange(len(low)) % 3 == 2
    while len(rules) < MAX_RULES:
        grow, prune = left & ~pruning, left & pruning
        if (grow & low).sum() < MIN_COVERED:
            break
        part = lambda mask: {name: column[mask] for name, column in values.items()}
        rule = _grow(part(grow), low[grow])
        if not rule:
            break
        rule = _prune(rule, part(prune), low[prune])
        inside = _covered(rule, values, len(low)) & left
        tested = inside & prune
        if tested.sum() < MIN_COVERED or (tested & low).sum() < MIN_PRECISION * tested.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def labelled_features(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features and low-quality marks of up to ``rows`` labelled texts, chosen by a hash of their id."""
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = sample_rows(known.select("doc_id", F.col("quality").cast("int").alias("quality")), rows)
    counted = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", text_counts("text").alias("counts"))
    features = {name: column.cast("double").alias(name) for name, column in shape_features(F.col("counts")).items()}
    found = counted.select("doc_id", "quality", *features.values()).toPandas().sort_values(["doc_id", "quality"])
    return {name: found[name].to_numpy() for name in features}, found["quality"].to_numpy() == 0


def rejected_by(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The number of the first rule that holds (from 1), or null: one ordered conditional expression."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for test in rule:
            holds = holds & test.column(features)
        found = F.when(holds, F.lit(number)).otherwise(found)
    return found


def judge_texts(documents: DataFrame, rules: list[Rule], text: str = "text", counts: str = "text_counts", judged: str = "judged") -> DataFrame:
    """All rows and columns of ``documents``, with the text's counts and a verdict.

    ``judged`` holds: base_failed (fewer than 10 words, or over a fifth of the
    words in repeated five-word runs), rule (number of the first rule that
    rejects the text, or null) and kept. A null text counts as empty and fails.
    The two new columns replace columns of the same names.
    """
    counted = documents.withColumn(counts, text_counts(text))
    value = F.col(counts)
    base_failed = (value["n_words"] < 10) | (100 * value["n_repeat_words"] > 20 * value["n_words"])
    rule = rejected_by(rules, shape_features(value))
    return counted.withColumn(
        judged, F.struct(base_failed.alias("base_failed"), rule.alias("rule"), (~base_failed & rule.isNull()).alias("kept"))
    )
