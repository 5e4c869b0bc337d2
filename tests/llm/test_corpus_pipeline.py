"""The corpus pipeline and the queries over whole tables, on documents and pages made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import corpus, queries

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "label string, labelled_id bigint, kept_id bigint, repeated_id bigint, id bigint, fingerprint string"
)
SECRET = 'password = "hunter22hunter22"'  # made up for the test


def prose(rng, n):
    return " ".join("".join(rng.choices(["ba", "lo", "mi", "ne", "tur", "sa"], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every sixth document is toxic and every fifth of poor quality; some are copies, and some ids and texts are odd."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        text, toxic, good = prose(rng, rng.randint(20, 60)), i % 6 == 0, i % 5 > 0
        text += " grumpfish sourwort grumpfish" * toxic
        rows.append((i, text if good else text.replace(" ", "%% ")))
        labels.append((i, int(good), int(toxic)))
    clean = next(t for i, t in rows if i % 6 and i % 5)
    rows += [(1000, clean), (1001, clean + " " + SECRET), (1002, prose(rng, 50) + " " + SECRET), (1003, None), (1004, ""), (None, prose(rng, 40))]
    rows += [(1005, "one text " * 30 + prose(rng, 30))] * 2
    root = str(tmp_path_factory.mktemp("corpus"))
    whole = [(i, t, "en", "web", len(t or ""), "x", 1, 2, 3, 4, "f") for i, t in rows]
    spark.createDataFrame(whole, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage(spark, folder):
    docs = corpus.read(spark, folder, "documents")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "quality", "near_duplicates", "secrets", "packing"]
    kept = {}
    for name in ("toxicity", "quality", "near_duplicates", "secrets"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns
        kept[name] = found.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    labelled = range(400)
    assert {i for i in ids["toxicity"] if i in labelled} == {i for i in labelled if i % 6}
    assert {i for i in ids["quality"] if i in labelled} == {i for i in labelled if i % 5}
    near = ids["near_duplicates"]
    assert 1000 not in near and near.count(1005) == 1 and None in near and set(labelled) <= set(near) and len([i for i in near if i in (1003, 1004)]) == 1
    texts = {r.doc_id: r.text for r in kept["secrets"]}
    assert len(kept["secrets"]) == docs.count() and "hunter22" not in "".join(filter(None, texts.values())) and texts[1003] is None
    assert {r.doc_id for r in stages["packing"](spark, docs, folder).collect()} == {r.doc_id for r in docs.collect()}


def test_the_whole_pipeline(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in packed if i is not None and i < 400} == {i for i in range(400) if i % 6 and i % 5}
    assert 1000 not in packed and 1002 in packed


def test_an_empty_corpus(spark, folder, tmp_path):
    corpus.read(spark, folder, "documents").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    corpus.read(spark, folder, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_queries_over_documents(spark, folder):
    texts = {r.doc_id: r.text or "" for r in corpus.read(spark, folder, "documents").collect()}
    words = Tokenizer.from_file(corpus.tokenizer_file("word_bpe_49k.json"))
    ids = {i: words.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for r in queries.pack_documents(spark, folder).collect():
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part), len(ids[r.doc_id]))

    pieces = sentencepiece.SentencePieceProcessor(model_file=corpus.tokenizer_file("piece_bpe_32k.model"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in queries.encode_sentence_pieces(spark, folder).collect():
        found = pieces.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(found), digest(",".join(map(str, found))), digest(pieces.decode(found)))

    prints = {i: plain_simhash(t) for i, t in texts.items()}
    for r in queries.near_duplicate_documents(spark, folder).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id is None or r.component_id <= (r.doc_id or 10**9)

    for r in queries.find_secrets(spark, folder).collect():
        found = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(r'password = "[A-Za-z0-9]+', texts[r.doc_id])]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (len(found), 0, 0, digest(",".join(found)))

    for query, folds, fold in ((queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1)):
        for r in query(spark, folder).collect():
            assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_queries_over_vectors_and_pages(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(320, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 1024).astype(np.int64)
    wanted = []
    for q in range(0, 320, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(320) if i != q)[:10]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.top_scoring_vectors(spark, str(tmp_path)).collect())) == wanted

    pages = [(1, "https://a.net/x", "<article>A &amp; \U0001f600</article>"), (2, None, None), (3, "http://EXAMPLE.net/en/?q", "")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {r.page_id: (r.text, r.n_chars) for r in queries.extract_main_text(spark, str(tmp_path)).collect()}
    assert texts == {1: ("A & \U0001f600", 5), 2: ("", 0), 3: ("", 0)}
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judge_urls(spark, str(tmp_path)).collect()}
    assert judged[1] == ("a.net", "/x", "net/", "block") and judged[3] == ("example.net", "/en/", "example.net/en/", "allow")
    assert judged[2][:3] == ("", "", None)
