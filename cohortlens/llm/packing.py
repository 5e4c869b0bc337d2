"""Packing tokenised documents into training sequences of one fixed length.

Each task tokenises its documents and cuts off every full sequence at once.
What is left of the documents is gathered in groups that hold a whole number
of sequences, and multiway differencing (after Karmarkar and Karp) spreads a
group over its windows: partial partitions are merged so that the fullest
window of one meets the emptiest of the other, which leaves all windows nearly
equal. The few tokens by which a window still exceeds the capacity move to
windows with room, since documents may be cut anywhere. The last, incomplete
group of a task is cut at powers of two, the lengths that need no padding.

No task waits for another: a sequence holds documents of one task, and its id
starts with the task's partition number.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.corpus import remembered

PIECES = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
#: Sequence ids leave this many bits to the sequences of one partition.
SEQUENCE_BITS = 36
#: Words whose ids a worker remembers at a time, and the characters they may have in all.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 1_000_000, 16_000_000


class WordTokens:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space, ignore case and never join letters
    with punctuation, a text's ids are those of its blank-separated words one
    after another, and a word's are those of its letters and of the punctuation
    behind them. Each of these is encoded once and then remembered.
    """

    PUNCTUATION = ".,;:!?%&$#*|"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.characters = 0
        #: Whether an id ends a word, for tokenizers whose ids tell.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        ids = self.tokenizer.get_vocab() if suffix else {}
        self.ends = np.zeros(max(ids.values(), default=-1) + 1, bool)
        self.ends[[i for token, i in ids.items() if token.endswith(suffix)]] = True

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {"": b""}, 0
        known = self.known
        if new := set(words).difference(known):
            parts = [(word, *self.split(word)) for word in new]
            self.learn({part for _, *both in parts for part in both}.difference(known))
            for word, letters, mark in parts:
                known[word] = known[letters] + known[mark]
                self.characters += len(word)
        return b"".join(map(known.__getitem__, words))

    def learn(self, parts: set[str]) -> None:
        """Encode ``parts``: words of letters alone in one go, cut where an id ends a word, the others one by one."""
        plain = [p for p in parts if p.lower().isalpha()] if len(self.ends) else []
        encode = self.tokenizer.encode_batch_fast
        if plain:
            ids = np.array(encode([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) == len(plain):
                joined = ids.tobytes()
                self.known.update(zip(plain, (joined[a:b] for a, b in zip([0, *ends], ends))))
            else:  # the tokenizer parts one of them
                plain = []
        rest = list(parts.difference(plain))
        for part, found in zip(rest, encode(rest, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()

    def split(self, word: str) -> tuple[str, str]:
        """The letters of a word in lower case and the punctuation behind them, where they can be told apart."""
        letters = word.rstrip(self.PUNCTUATION)
        if letters.isascii():
            return (letters.lower(), word[len(letters) :]) if not letters or letters[-1].isalnum() else (word, "")
        # In lower case a letter may end in a mark, which the tokenizer joins with the punctuation.
        last = unicodedata.normalize("NFC", letters).lower()[-1]
        return (letters, word[len(letters) :]) if last.isalnum() else (word, "")


def word_tokens(path: str) -> WordTokens:
    """The worker's tokenizer for a file, with the words it remembers."""
    return remembered(f"word tokens {path}", lambda: WordTokens(path))


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` windows of nearly equal total size; gives each window's item numbers.

    Every item starts as a partition of its own with one filled window. The two
    partitions of the largest spread are merged, fullest against emptiest, until
    one is left.
    """
    heap = [(-size, i, [(0, ())] * (windows - 1) + [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted(((x[0] + y[0], x[1] + y[1]) for x, y in zip(a, reversed(b))), key=lambda w: w[0])
        low = merged[0][0]
        heapq.heappush(heap, (low - merged[-1][0], order, merged))
    return [list(items) for _, items in heap[0][2]] if heap else [[] for _ in range(windows)]


def balance(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Pack pieces (document, start, length) into the fewest windows of at most ``capacity`` tokens.

    The total gives the number of windows. What differencing leaves over a
    window's capacity is cut off and fills the windows with room, since one more
    window would leave all of them partly empty.
    """
    total = sum(p[2] for p in pieces)
    windows = -(-total // capacity)
    packed, over = [], []
    for items in difference([p[2] for p in pieces], windows):
        window = [pieces[i] for i in items]
        excess = sum(p[2] for p in window) - capacity
        while excess > 0:
            doc, start, length = window.pop()
            cut = min(excess, length)
            over.append((doc, start + length - cut, cut))
            if cut < length:
                window.append((doc, start, length - cut))
            excess -= cut
        packed.append(window)
    for window in packed:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and over:
            doc, start, length = over.pop()
            cut = min(room, length)
            window.append((doc, start, cut))
            if cut < length:
                over.append((doc, start + cut, length - cut))
            room -= cut
    return packed


def cut_off(pieces: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Split a list of pieces after ``length`` tokens."""
    first = []
    for i, (doc, start, size) in enumerate(pieces):
        if size > length:
            return first + ([(doc, start, length)] if length else []), [(doc, start + length, size - length), *pieces[i + 1 :]]
        first.append((doc, start, size))
        length -= size
    return first, []


class Packer:
    """Packs the documents of one task; ``add`` and ``finish`` give finished windows of pieces."""

    def __init__(self, capacity: int, group_windows: int):
        self.capacity, self.group = capacity, capacity * group_windows
        self.rest: list[tuple] = []
        self.waiting = 0

    def add(self, doc, tokens: int) -> Iterator[list[tuple]]:
        full = tokens // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            yield [(doc, start, self.capacity)]
        if tokens > full:
            self.rest.append((doc, full, tokens - full))
            self.waiting += tokens - full
        if self.waiting >= self.group:
            group, self.rest = cut_off(self.rest, self.group)
            self.waiting -= self.group
            yield from balance(group, self.capacity)

    def finish(self) -> Iterator[list[tuple]]:
        group, last = cut_off(self.rest, self.waiting // self.capacity * self.capacity)
        yield from balance(group, self.capacity)
        left = self.waiting % self.capacity
        while left:
            size = 1 << left.bit_length() - 1
            window, last = cut_off(last, size)
            yield window
            left -= size
        self.rest, self.waiting = [], 0


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_windows: int = 48,
) -> DataFrame:
    """Pack the whole texts of ``docs`` into sequences of at most ``capacity`` tokens, one row a piece.

    A document is its token ids followed by ``end_id``; null and empty texts are
    that id alone. A piece gives the document, where it starts there, its length
    and ids (little-endian unsigned 32-bit), the document's length, and the
    sequence and the offset in it. Rows with equal or null ids are separate
    documents. Other columns are not read. ``capacity`` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema(
        [(n, pa.binary() if n == "token_ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_tokens(tokenizer_file), Packer(capacity, group_windows)
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        rows: list[tuple] = []
        size = 0

        def place(windows):
            nonlocal sequence, size
            for window in windows:
                offset = 0
                for (doc_id, ids), start, length in window:
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, part, len(ids) // 4, sequence, offset))
                    offset += length
                    size += len(part)
                sequence += 1

        def batch() -> pa.RecordBatch:
            nonlocal size
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            size = 0
            return made

        for texts in batches:
            for doc_id, text in zip(texts.column(0), texts.column(1)):
                ids = encode(text.as_py() or "") + end
                place(packer.add((doc_id.as_py(), ids), len(ids) // 4))
                if size > 16 << 20:
                    yield batch()
        place(packer.finish())
        if rows:
            yield batch()

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string")).mapInArrow(run, PIECES)
