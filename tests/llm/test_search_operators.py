"""Near documents, near vectors, top scores and URL rules against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import fingerprints, near_vectors, top_scores, url_rules
from cohortlens.llm.components import components, with_least


def least_reachable(nodes, linked):
    """For each node the least node reachable through pairs for which ``linked`` is true."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_components_of_paths_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200, 201: 200}


def test_a_hub_is_dealt_to_many_parts(spark):
    # A node in the middle of the ids has 3000 neighbours, one of which leads on to the least node.
    links = spark.range(3000).selectExpr("5000L AS a", "id + 4000 + int(id >= 1000) AS b").unionByName(
        spark.createDataFrame([(4000, 17)], "a bigint, b bigint")
    )
    found = components(links)
    assert (found.count(), found.where("component = 17").count()) == (3002, 3002)
    rows = spark.createDataFrame([("x", 3), ("x", 1), ("x", 1), ("y", None), ("z", None), ("z", 4)], "k string, v bigint")
    got = sorted(map(tuple, with_least(rows, "k", "v", "low").select("k", "v", "low").na.fill(-1).collect()))
    assert got == [("x", 1, 1), ("x", 1, 1), ("x", 3, 1), ("y", -1, -1), ("z", -1, 4), ("z", 4, 4)]


def test_near_pairs_equal_brute_force(spark):
    random.seed(2)
    prints = [random.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for p in prints for _ in range(3)]
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed], "f bigint")
    for distance in (0, 1, 3, 4):
        got = {tuple(sorted(r)) for r in fingerprints.near_pairs(rows, distance).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_near_duplicates_and_keeping_one(spark):
    random.seed(4)
    base = [" ".join(random.choices(["red", "Green", "blue", "fox", "of", "it"], k=200)) for _ in range(4)]
    texts = [None, "", " \t", "one", "one two"] + base + [b + " tail" for b in base] + base[:1] * 3
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(5, base[0], "c"), (None, "only here", "c"), (None, "and here", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    prints = {i: fingerprints.simhash(t or "", 3) for i, t in enumerate(texts)}
    least = least_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = fingerprints.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found if r.doc_id is not None} == {
        (i, prints[i], least[i]) for i in prints
    }
    kept = fingerprints.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(least.values()))
    assert kept.where("doc_id IS NULL").count() == 2


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints.near_duplicates(docs).count() == fingerprints.keep_one(docs).count() == 0


def vectors(spark):
    """Clusters around random directions, copies, and vectors that cannot be compared."""
    random = np.random.default_rng(6)
    rows = [random.normal(size=16).astype(np.float32) for _ in range(80)]
    rows += [r + random.normal(size=16).astype(np.float32) * 0.12 for r in rows[:40] for _ in range(4)] + rows[:3] * 5
    values = [[float(x) for x in r] for r in rows]
    values += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return values, spark.createDataFrame([(i, v, i) for i, v in enumerate(values)], "vec_id bigint, embedding array<float>, links int")


def test_near_vectors(spark, monkeypatch):
    values, table = vectors(spark)
    monkeypatch.setattr(near_vectors, "BLOCK", 8)  # so that buckets are cut into several blocks
    found = {r.vec_id: r for r in near_vectors.near_vectors(table, 0.9, recall=0.999999).collect()}
    unit = {i: np.array(v, np.float64) / np.linalg.norm(v) for i, v in enumerate(values[:-8])}
    unit |= {i: np.array(values[i]) / np.linalg.norm(values[i]) for i in (len(values) - 2, len(values) - 1)}
    close = {(a, b) for a in unit for b in unit if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9}
    least = least_reachable(list(unit), lambda a, b: (a, b) in close)
    assert len(found) == len(values)
    for i in range(len(values)):
        links = sum(a == i for a, _ in close)
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, least.get(i, i), least.get(i, i) == i)


def test_near_vectors_finds_links_in_vectors_of_any_length():
    """The share of pairs at the threshold that meet in a bucket, with the rotations of tables small and large."""
    random = np.random.default_rng(8)
    for size, count in ((64, 10**5), (64, 10**9), (384, 10**5), (768, 10**5)):
        per_key, tables = near_vectors.shape(size, count, 0.9, 0.95)
        assert per_key == (3 if count == 10**9 else 2)
        pairs = [np.linalg.qr(random.normal(size=(size, 2)))[0].T for _ in range(400)]
        a = np.stack([p[0] for p in pairs])
        b = np.stack([0.9 * p[0] + np.sqrt(0.19) * p[1] for p in pairs])
        met = np.zeros(len(a), bool)
        turns = near_vectors.rotations(size, 1 + per_key * tables, near_vectors.SEED)[1:]
        for table in range(tables):
            same = np.ones(len(a), bool)
            for turn in turns[table * per_key : (table + 1) * per_key]:
                x, y = a @ turn, b @ turn
                at = np.abs(x).argmax(axis=1)
                rows = np.arange(len(a))
                same &= (at == np.abs(y).argmax(axis=1)) & (x[rows, at] * y[rows, at] > 0)
            met |= same
        assert met.mean() >= 0.9


def test_top_scores(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_scores, "STRETCH", 16 * 50)
    monkeypatch.setattr(top_scores, "KNOWN", 30)
    monkeypatch.setattr(top_scores, "ANNULUS", 16)
    values, table = vectors(spark)
    whole = table.where("vec_id != 243").withColumn("embedding", F.expr("transform(embedding, x -> CASE WHEN isnan(x) OR abs(x) > 1e9 THEN NULL ELSE CAST(floor(x * 8) AS bigint) END)"))
    rows = {r.vec_id: r.embedding for r in whole.collect() if r.embedding and None not in r.embedding}
    got = {}
    for r in top_scores.top_scores(whole, whole.where("vec_id % 5 = 0"), k=4, pivots=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query, vector in rows.items():
        if query % 5 == 0:
            scores = sorted((-sum(map(int.__mul__, vector, v)), i) for i, v in rows.items() if i != query and len(v) == len(vector))
            assert got.pop(query, []) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert not got
    assert top_scores.top_scores(whole.limit(0), whole).count() == top_scores.top_scores(whole, whole.limit(0)).count() == 0


URLS = [None, "", "no scheme", "http://A.Example.NET/en/x?q=/de/", "https://example.net/e", "ftp://net", "http://net/", "x://sub.example.com/de/#a",
        "http://notexample.com/de/", "http://example.com/de", "http://a.org/fr/1", "http://org:80/fr/", "http:///en/", "http://..../", "a://b.net/c://d.org/fr/"]
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_url_rules(spark):
    urls = URLS + [f"http://h{i}.example.{'net com org'.split()[i % 3]}/{'de en fr'.split()[i % 7 % 3]}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for r in pages.select("url", *url_rules.judge(pages, rules)).collect():
        rest = (r.url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert pages.limit(0).select(*url_rules.judge(pages.limit(0), rules)).count() == 0
    assert {r.verdict for r in pages.select(*url_rules.judge(pages, rules.limit(0))).collect()} == {"allow"}


@pytest.mark.parametrize("piece_bits", [url_rules.PIECE_BITS, 256])
def test_cascade_is_exact(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(url_rules, "PIECE_BITS", piece_bits)  # the smaller one cuts filters into several pieces
    universe = spark.range(5000).selectExpr("concat('key', id) AS key")
    listed = universe.where("key LIKE '%7'")
    filters = url_rules.cascade(listed, universe)
    assert len(filters) > 1
    wrong = universe.where(url_rules.is_listed(filters, F.col("key")) != F.col("key").like("%7"))
    assert wrong.count() == 0
