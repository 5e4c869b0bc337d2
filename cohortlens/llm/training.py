"""Labelled training rows of bounded number, and logistic regression on a few features."""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, held_out, rows: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``rows`` labelled documents that are not held out, picked by a hash of the id.

    The picked ids are broadcast, so no text is shuffled. Ids labelled twice
    take the larger label, and null ids and labels are left out. Other columns
    of ``docs`` are not read, whatever their names.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~held_out)
    known = known.groupBy(F.col(id_column).alias("labelled_id")).agg((F.max(label) > 0).cast("double").alias("label"))
    picked = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(picked), "labelled_id").select("text", "label")


def logistic(rows: DataFrame, l1: float = 0.0, l2: float = 1e-4) -> tuple[float, list[float]]:
    """Intercept and weights of a logistic model of ``label`` (0 or 1) on the array ``features``.

    Without rows of both labels the weights are zero and the intercept gives the share of ones, smoothed.
    """
    n, ones, size = rows.agg(F.count("label"), F.sum("label"), F.max(F.size("features"))).first()
    if not n or not 0 < ones < n:
        share = ((ones or 0) + 0.5) / (n + 1)
        return log(share / (1 - share)), [0.0] * (size or 0)
    strength = l1 + l2
    model = LogisticRegression(regParam=strength, elasticNetParam=l1 / strength if strength else 0.0, maxIter=60).fit(
        rows.select(array_to_vector("features").alias("features"), "label")
    )
    return float(model.intercept), [float(w) for w in model.coefficients]
