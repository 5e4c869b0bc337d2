"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow decision trees are grown on labelled documents; every path from a root
to a node is a rule, a conjunction of bounds on the statistics. A logistic
model with a lasso penalty then weighs the rules and drops most. What is left
compiles into one column expression, so scoring runs without any Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.training import logistic
from cohortlens.plans.storage import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
SYMBOLS = "#$%&*+<=>@[]^_`{|}~\\"
STATISTICS = (
    "characters", "symbols", "exclamations", "digits", "capitals", "lines", "words", "word_length", "distinct_words", "blanks",
)
#: Seed of the forest, so that refitting on the same rows gives the same rules.
SEED = 11


def statistics(text: Column) -> Column:
    """The STATISTICS of a text as an array of doubles: counts in logarithms, the others as shares.

    Null and empty texts give zeros.
    """

    def of(t: Column, words: Column) -> Column:
        n = F.greatest(F.length(t), F.lit(1))

        def share(characters: str) -> Column:
            return 1 - F.length(F.translate(t, characters, "")) / n

        values = [
            F.log1p(F.length(t)),
            share(SYMBOLS),
            share("!"),
            share("0123456789"),
            share(CAPITALS),
            F.log1p(F.length(t) - F.length(F.translate(t, "\n", ""))),
            F.log1p(F.size(words)),
            n / F.size(words),
            F.size(F.array_distinct(words)) / F.size(words),
            share(" \t\n\r"),
        ]
        return F.array(*[v.cast("double") for v in values])

    none = F.array_repeat(F.lit(0.0), len(STATISTICS))
    split = F.struct(text.alias("t"), F.split(text, "[ \n]+").alias("words"))
    return F.when(F.length(text) > 0, once(split, lambda s: of(s["t"], s["words"]))).otherwise(none)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used and wherever the optimizer moves it."""
    return F.transform(F.array(value), use)[0]


#: One bound on a statistic: its number, whether it must lie above, and the bound.
Bound = tuple[int, bool, float]


def rules_of(forest: str) -> list[frozenset[Bound]]:
    """The distinct rules of a forest's description: the bounds on the way to each node below a root."""
    rules: dict[frozenset[Bound], None] = {}
    path: list[tuple[int, Bound]] = []
    for line in forest.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3] == ">", float(found[4])))]
            rules[frozenset(b for _, b in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def holds(rule: frozenset[Bound], values: Column) -> Column:
    """Whether the statistics in ``values`` keep all bounds of a rule."""
    return reduce(lambda a, b: a & b, [values[i] > x if above else values[i] <= x for i, above, x in sorted(rule)])


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules and an intercept."""

    intercept: float
    rules: tuple[tuple[frozenset[Bound], float], ...]

    def score(self, text: Column) -> Column:
        """Probability that each whole text is of good quality."""

        def weighed(values: Column) -> Column:
            weights = [F.when(holds(rule, values), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
            return 1 / (1 + F.exp(-sum(weights, F.lit(self.intercept))))

        return once(statistics(text), weighed)

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        told = lambda r: " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {x:.4g}" for i, above, x in sorted(r))
        return [f"{w:+.3f} if {told(r)}" for r, w in sorted(self.rules, key=lambda r: -abs(r[1]))]


def fit(training: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 5e-4) -> QualityModel:
    """Learn rules and weights from ``training`` (text, label), which should be bounded.

    Without both labels among the rows, the model has no rules and its score is the smoothed share of good ones.
    """
    rows = materialize(training.select(statistics(F.col("text")).alias("values"), "label"))
    rules: list[frozenset[Bound]] = []
    if rows.select("label").distinct().count() == 2:
        grower = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, featureSubsetStrategy="onethird", maxMemoryInMB=64)
        forest = grower.fit(rows.select(array_to_vector("values").alias("features"), "label"))
        rules = rules_of(forest.toDebugString)
    tests = F.array(*[holds(r, F.col("values")).cast("double") for r in rules]) if rules else F.array().cast("array<double>")
    intercept, weights = logistic(materialize(rows.select(tests.alias("features"), "label")), l1=lasso, l2=0.0)
    return QualityModel(intercept, tuple((r, w) for r, w in zip(rules, weights) if w))
