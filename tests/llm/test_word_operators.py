"""Best-fit packing, spelling variants and collocations against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import best_fit, corpus, phrases, queries, spelling

SCHEMA = "doc_id bigint, text string, lang string, word string, n bigint, phrase string"


def table(spark, texts, langs=("en",)):
    """Documents with columns named like those the operators make."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def plain_best_fit(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(capacity - size)
    return sorted(capacity - r for r in rooms)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing(capacity):
    random.seed(capacity)
    sizes = [random.randint(1, capacity) for _ in range(300)]
    packed = best_fit.best_fit(sizes, capacity)
    assert sorted(i for items in packed for i in items) == list(range(300))
    assert sorted(sum(sizes[i] for i in items) for items in packed) == plain_best_fit(sizes, capacity)
    assert best_fit.best_fit([], capacity) == []


def test_packing_whole_documents(spark):
    random.seed(4)
    texts = [None, "", "a b c", "TEDAVİSİ, x"] + [" ".join(random.choices(["the", "fox,", "naïve"], k=random.randint(1, 90))) for _ in range(150)]
    path = corpus.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    wanted = {i: plain.encode(t or "", add_special_tokens=False).ids + [7] for i, t in enumerate(texts)}
    for group in (16_000_000, 500):
        rows = best_fit.pack_whole(table(spark, texts).repartition(2), path, 7, capacity=64, group_tokens=group).collect()
        got, sequences = defaultdict(list), defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == len(got[r.doc_id]) == 64 * r.piece
            got[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
            assert r.length == min(64, len(wanted[r.doc_id]) - r.start)
            sequences[r.sequence_id].append((r.offset, r.length))
        assert got == wanted
        for pieces in sequences.values():
            pieces.sort()
            assert [0, *(a + n for a, n in pieces)][:-1] == [a for a, _ in pieces] and sum(n for _, n in pieces) <= 64
        least = sum(map(len, wanted.values())) / 64
        assert len(sequences) <= 1.1 * least + 2
    assert best_fit.pack_whole(table(spark, []), path, 7).count() == 0


def plain_variants(texts, misspelt):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % misspelt == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in words for c in w}

    def near(w):
        found = {w[:i] + w[i + 1 :] for i in range(len(w))}
        found |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        return {x for x in found if x in words and x != w}

    rows, forms = {}, {}
    for w, n in words.items():
        around = near(w)
        best = min(around, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 5 * n:
            forms[w] = best
        rows[w] = (n, len(around))
    out = set()
    for w, (n, n_near) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, n_near, words.get(forms.get(w))))
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    random.seed(9)
    pool = ["".join(random.choices("abÉé÷", k=random.randint(5, 9))) for _ in range(1500)]
    weights = [random.choice([1, 1, 1, 30, 400]) for _ in pool]
    texts = [None, "", "日本 ß", "y" * 3000 + " " + "y" * 2999, *(["Xyzzyabc" + "q" * 2500] * 6), *(["xyzzyabc" + "q" * 2499] * 5)]
    texts += ["vvvvvvv " * 9 + "vvvvvvw " * 80 + "vvvvvww " * 900]
    texts += [random.choice([" ", ", ", "1", "日"]).join(random.choices(pool, weights, k=800)) for _ in range(60)]
    rows = spelling.spelling_variants(table(spark, texts).repartition(3), misspelt_one_in=19).collect()
    wanted = plain_variants(texts, 19)
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted
    assert any(root != form for _, form, root, *_ in wanted if form)


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(table(spark, [])).count() == 0
    assert spelling.spelling_variants(table(spark, [None, "short words"] * 9)).count() == 0
    (row,) = spelling.spelling_variants(table(spark, ["Single word"] * 5)).collect()
    assert tuple(row) == ("single", None, "single", 5, 0, None)


def plain_collocations(texts, langs, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)]
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[j : j + size]) for j in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for j in range(len(p) - size + 1):
                    if 100 * a >= 80 * f[p[j : j + size]]:
                        covered.add(p[j : j + size])
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(phrases, "HELD_PATHS", 400)
    random.seed(2)
    stock = ["New York", "new york city", "of the", "the", "É\x1f\xa0é", "a", "x\x00y", "to be or not", "b. C", "u;v", "one\ttwo", "a a a", "\x0b", "p\rq"]
    langs = ("en", "fr", None, "en", "")
    texts = [None, "", " .", "w " * 3000] + [random.choice([" ", "  "]).join(random.choices(stock, k=random.randint(1, 60))) for _ in range(250)]
    for top in (2000, 5):
        rows = phrases.collocations(table(spark, texts, langs).repartition(3), min_count=8, top=top).collect()
        assert sorted(map(tuple, rows)) == plain_collocations(texts, langs, 8, top)
    assert phrases.collocations(table(spark, [])).count() == 0
    assert phrases.collocations(table(spark, [None, "a b"])).count() == 0


def test_automata_survive_their_arcs():
    random.seed(6)
    words = [b"", *(b"w%d" % i for i in range(300))]
    labels = [np.array([random.choice([0, 1, 2, 299]) for _ in range(50)]) for _ in range(4)]
    whole = phrases.Automaton.union([phrases.Automaton.of_labels(labels, np.full(50, 10**12))])
    numbers = {w: i for i, w in enumerate(words)}
    again = phrases.Automaton.of_arcs(*whole.arcs(words, slice(None)), numbers)
    assert [a.tolist() for a in again.labels()] == [a.tolist() for a in whole.labels()]
    assert again.weights.tolist() == whole.weights.tolist() and sum(whole.weights) == 50 * 10**12


def test_queries_over_a_folder(spark, tmp_path):
    texts = ["Lovely weather " * 8 + "lovley", None, "lovely weather"] * 12
    docs = table(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.pack_whole_documents(spark, str(tmp_path)).collect()
    ids = Tokenizer.from_file(corpus.tokenizer_file("word_bpe_49k.json")).encode(texts[0], add_special_tokens=False).ids + [0]
    assert {r.ids_crc32 for r in packed if r.doc_id == 0} == {zlib.crc32(np.array(ids, "<u4").tobytes())}
    assert {tuple(r) for r in queries.group_spelling_variants(spark, str(tmp_path)).collect()} == plain_variants(texts, 199)
    assert sorted(map(tuple, queries.mine_collocations(spark, str(tmp_path)).collect())) == plain_collocations(texts, ("en",), 30, 2000)
