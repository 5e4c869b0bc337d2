"""Groups of spelling variants: words one letter apart, led by the far more frequent one.

Two words one inserted, deleted or replaced letter apart share the first or the
second half of the shorter one. Words meet in blocks of such a half and of
adjacent lengths. In a block, the Gram matrix of the words' letter counts gives
all squared distances between them: 2 for a replaced letter and 1 for an
inserted one. Only pairs at these distances are compared letter by letter.

All letters are from Latin-1, so a word is held as one byte a letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import remembered
from cohortlens.plans.storage import materialize

#: Words that a task counts before it sends the counts on.
COUNTED_WORDS = 400_000
#: Words of one block that a task compares with each other; larger blocks are dealt to several tasks.
BLOCK_WORDS = 8192
#: Side of the square of words whose Gram matrix is computed at a time.
TILE = 512


def word_counts(docs: DataFrame, min_length: int, misspelt_one_in: int, id_column: str, text_column: str) -> DataFrame:
    """How often each ``word`` of at least ``min_length`` letters occurs in all texts, ``n``.

    Where ``misspelt_one_in`` divides the CRC-32 of ``<id>:<word>``, the word
    loses the letter at that number modulo its length; 0 leaves all words alone.
    """
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("spelling")
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            made = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Characters beyond Latin-1 become "?", which parts words as they do.
                found = letters.findall((text.as_py() or "").encode("latin-1", "replace").lower())
                if not misspelt_one_in:
                    counts.update(found)
                else:
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word, n in Counter(found).items():
                        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if h % misspelt_one_in == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < min_length:
                                continue
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    rows = docs.select(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    return rows.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(word: Column, min_length: int) -> Column:
    """The blocks of a word: both halves of it, and of a word one letter shorter, each with that word's length."""

    def of(length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        name = F.lpad(length.cast("string"), 9, "0")
        return F.array(
            F.concat(name, F.lit("<"), F.substr(word, F.lit(1), half)),
            F.concat(name, F.lit(">"), F.right(word, length - half)),
        )

    n = F.length(word)
    return F.when(n > min_length, F.concat(of(n), of(n - 1))).otherwise(of(n))


def _cells(words: DataFrame, min_length: int) -> DataFrame:
    """Each word in all its blocks, as (cell, apart, chunk, word, n).

    A block is one cell. If it has more than BLOCK_WORDS words it is dealt in
    chunks, and every two chunks meet in a cell of their own (``apart``).
    """
    rows = words.select(F.explode(_blocks(F.col("word"), min_length)).alias("block"), "word", "n")
    large = rows.groupBy("block").count().where(F.col("count") > BLOCK_WORDS)
    chunks = F.coalesce(F.ceil(F.col("count") / BLOCK_WORDS), F.lit(1)).cast("int")
    dealt = rows.join(large, "block", "left").select("block", "word", "n", chunks.alias("chunks"))
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    both = F.concat_ws("|", "block", F.least("chunk", "other"), F.greatest("chunk", "other"))
    cell = F.when(F.col("chunks") > 1, both).otherwise(F.col("block"))
    return dealt.select(cell.alias("cell"), (F.col("chunk") != F.col("other")).alias("apart"), "chunk", "word", "n")


def near_pairs(cells: np.ndarray, shorter: np.ndarray, apart: np.ndarray, chunks: np.ndarray, words: list[bytes]) -> Iterator[np.ndarray]:
    """Pairs of rows, as arrays (2, pairs), whose words are one letter apart and share a cell.

    Rows are sorted by the number of their cell. One word of a pair has the
    length ``shorter`` that the cell stands for. Where two chunks meet
    (``apart``), only words of different ones are compared.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    letters = np.where(flat >= 0xC0, flat - (0xC0 - 26), flat - 97).astype(np.int64)
    exact = np.float32 if lengths.max(initial=0) < 2000 else np.float64  # sums of squares below 2^24 fit
    short = lengths == shorter
    for top in range(0, len(words), TILE):
        bottom = min(top + TILE, len(words))
        last = int(np.searchsorted(cells, cells[bottom - 1], "right"))
        rows = _letter_counts(letters, starts, lengths, top, bottom, exact)
        for left in range(top, last, TILE):
            right = min(left + TILE, last)
            columns = rows if left == top else _letter_counts(letters, starts, lengths, left, right, exact)
            squares = (rows**2).sum(1)[:, None] + (columns**2).sum(1)[None, :] - 2 * rows @ columns.T
            longer = np.abs(lengths[None, left:right] - lengths[top:bottom, None])
            a, b = np.nonzero((squares == 2 - longer) & (cells[top:bottom, None] == cells[None, left:right]))
            a, b = a + top, b + left
            kept = (a < b) & (short[a] | short[b]) & (~apart[a] | (chunks[a] != chunks[b]))
            a, b = a[kept], b[kept]
            swap = lengths[a] > lengths[b]
            yield from _one_letter_apart(np.where(swap, b, a), np.where(swap, a, b), flat, starts, lengths)


def _letter_counts(letters, starts, lengths, top, bottom, exact) -> np.ndarray:
    """How often each of the 90 letters occurs in the words of the rows from ``top`` to ``bottom``."""
    part = letters[starts[top] : starts[bottom - 1] + lengths[bottom - 1]]
    row = np.repeat(np.arange(bottom - top), lengths[top:bottom])
    return np.bincount(row * 90 + part, minlength=90 * (bottom - top)).reshape(-1, 90).astype(exact)


def _one_letter_apart(a, b, flat, starts, lengths) -> Iterator[np.ndarray]:
    """The candidates (a, b) with exactly one letter inserted or replaced; ``a`` is not the longer one."""
    for length in np.unique(lengths[a]):
        for more in (0, 1):
            of = np.flatnonzero((lengths[a] == length) & (lengths[b] == length + more))
            step = max(1, (1 << 22) // int(length))
            for at in range(0, len(of), step):
                i, j = a[of[at : at + step]], b[of[at : at + step]]
                one = flat[starts[i][:, None] + np.arange(length)]
                other = flat[starts[j][:, None] + np.arange(length)]
                if more:
                    behind = flat[starts[j][:, None] + np.arange(1, length + 1)]
                    same = np.logical_and.accumulate(one == other, axis=1).sum(1)
                    same += np.logical_and.accumulate((one == behind)[:, ::-1], axis=1).sum(1)
                    found = same >= length
                else:
                    found = (one != other).sum(1) == 1
                yield np.stack([i[found], j[found]])


def _compare(table: pa.Table) -> pa.RecordBatch:
    """For each word in whole cells, its near words there: how many, and the most frequent one with its count."""
    words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
    cells = table.column("cell").combine_chunks().dictionary_encode()
    names, cells = cells.dictionary.to_pylist(), cells.indices.to_numpy()
    shorter = np.array([int(name[:9]) for name in names])[cells]
    second = np.array([name[9] == ">" for name in names])[cells]
    apart, chunk, n = (table.column(c).to_numpy() for c in ("apart", "chunk", "n"))
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *near_pairs(cells, shorter, apart, chunk, words)], axis=1)
    # Words with equal first halves have met by these already.
    new = [not s or words[i][: h // 2] != words[j][: h // 2] for i, j, s, h in zip(a.tolist(), b.tolist(), second[a], shorter[a])]
    a, b = a[np.array(new, bool)], b[np.array(new, bool)]
    source, near = np.r_[a, b], np.r_[b, a]
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(table.column("word")).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], source))
    source, near = source[order], near[order]
    first = np.flatnonzero(np.diff(source, prepend=-1))
    text = table.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays(
        [text.take(pa.array(source[first])), pa.array(np.diff(np.r_[first, len(source)])), text.take(pa.array(near[first])), pa.array(n[near[first]])],
        ["word", "n_near", "best", "best_n"],
    )


def _near_words(cells: DataFrame) -> DataFrame:
    """Per word and group of cells, ``n_near`` near words and the most frequent of them (``best``, ``best_n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("spelling")
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            table = pa.Table.from_batches(rest)
            if not len(table):
                continue
            cell = table.column("cell")
            # The last cell may go on in the next batch.
            whole = pc.index(cell, cell[-1]).as_py()
            if whole:
                yield _compare(table.slice(0, whole))
                rest = table.slice(whole).to_batches()
        if rest and sum(map(len, rest)):
            yield _compare(pa.Table.from_batches(rest))

    placed = cells.repartition("cell").sortWithinPartitions("cell")
    return placed.mapInArrow(run, "word string, n_near bigint, best string, best_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` of ``forms`` (word, form), the ``root`` that following the forms ends at.

    A form is much more frequent than its word, so no chain runs in a circle;
    each round doubles the stretch followed.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if reached.where("further IS NOT NULL").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(
    docs: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    times: int = 5,
    misspelt_one_in: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The frequent words of all texts with their usual spelling: word, form, root, n, n_near, form_n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case, of ``min_length`` letters or more that occur ``min_count`` times or
    more (``n``). ``n_near`` counts the words one inserted, deleted or replaced
    letter away. The most frequent of them, or the first of equals, is the
    word's ``form`` if it is at least ``times`` as frequent, else null. ``root`` is
    where following the forms ends, the word itself if it has none. Null texts
    have no words; ids matter only to ``misspelt_one_in`` (see ``word_counts``),
    which plants misspellings to test against. Other columns are not read.
    """
    words = materialize(word_counts(docs, min_length, misspelt_one_in, id_column, text_column).where(F.col("n") >= min_count))
    found = _near_words(_cells(words, min_length)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("form"))).alias("best")
    )
    joined = words.join(found, "word", "left")
    frequent = -F.col("best")["less"] >= times * F.col("n")
    led = materialize(
        joined.select(
            "word",
            F.when(frequent, F.col("best")["form"]).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(frequent, -F.col("best")["less"]).alias("form_n"),
        )
    )
    roots = _roots(led.where("form IS NOT NULL"))
    return led.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
