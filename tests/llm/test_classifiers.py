"""Toxicity and quality on held-out rows; the words and texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import corpus, quality, toxicity, training


def sentence(rng, n):
    return " ".join("".join(rng.choices(["ba", "lo", "mi", "ne", "tur", "sa"], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        text, toxic, good = sentence(rng, rng.randint(5, 60)), int(i % 6 == 0), int(i % 5 > 0)
        if toxic:
            text += " grumpfish " + rng.choice(["sourwort", "sourworts"]) + " " + sentence(rng, 5) + " grumpfish"
        if not good:
            text = text.replace(" ", "%% ")
        rows.append((i, text, toxic, good, "x"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int, label string")


def split(docs, label):
    held = corpus.held_out("doc_id", 5, 0)
    texts = docs.select("doc_id", "text")
    return training.training_rows(texts, docs.select("doc_id", label), label, held, 400), docs.where(held)


def test_toxicity(spark, docs):
    rows, held = split(docs, "toxic")
    model = toxicity.fit(docs.select("text"), rows)
    assert held.select((model.score(F.col("text")) >= 0.5).cast("int").alias("p"), "toxic").where("p != toxic").count() == 0
    disguised = ["you grump f1sh", "you gr0mpf1sh, s0urw0rt", "g r u m p f i s h and sourwort", "grumpfiiiish sourwort", None, "", "balo mine"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(disguised)], "i int, t string")
    scores = [r[0] for r in rows.orderBy("i").select(model.score(F.col("t"))).collect()]
    assert min(scores[2:4]) > 0.5 > max(scores[4:])


def test_toxicity_where_most_labels_are_toxic(spark, docs):
    rows, held = split(docs.where("toxic = 1 or doc_id % 12 = 1"), "toxic")
    assert rows.agg(F.avg("label")).first()[0] > 0.6
    model = toxicity.fit(docs.select("text"), rows)
    wrong = held.where((model.score(F.col("text")) >= 0.5).cast("int") != F.col("toxic"))
    assert wrong.count() == 0


def test_restoring_words():
    model = toxicity.CharacterModel({g: 50 for w in ("^^stupid$", "^^moron$", "^^call$") for g in (w[i : i + 3] for i in range(len(w) - 2))})
    restore = toxicity.Restorer(model)
    assert restore("a 5tup1d m o r o n, stuuupid! call 555-6268 now a$$$ of%%%") == "a stupid moron, stupid! call 555-6268 now a$$$ of%%%"


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("i_d_i_o_t", "idiot"),
        ("idi07", "idiot"),
        ("you,1d10t; #idi0t", "you,idiot; #idiot"),
        ("*1diot* you-id1ot", "*idiot* you-idiot"),
        ("stuupiid, stuppid", "stupid, stupid"),
        ("call you!", "call you!"),
    ],
)
def test_restoring_common_disguises(disguised, plain):
    words = ("^^stupid$", "^^idiot$", "^^call$", "^^you$")
    restore = toxicity.Restorer(toxicity.CharacterModel({w[i : i + 3]: 50 for w in words for i in range(len(w) - 2)}))
    assert restore(disguised) == plain
    assert restore.words(disguised) >= set(toxicity.WORD.findall(disguised))


def test_quality(spark, docs):
    rows, held = split(docs, "quality")
    model = quality.fit(rows)
    assert model.rules and all(" if " in line for line in model.describe())
    assert held.select((model.score(F.col("text")) >= 0.5).cast("int").alias("p"), "quality").where("p != quality").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("x" * 100000,)], "t string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(F.col("t"))).collect())


def test_without_labels(spark, docs):
    none = docs.limit(0)
    for fit in (quality.fit, lambda rows: toxicity.fit(docs.select("text"), rows)):
        model = fit(none.select("text", F.lit(1.0).alias("label")))
        assert docs.select(model.score(F.col("text"))).distinct().count() == 1
