"""Packing whole documents into as few training sequences as best-fit decreasing needs.

Documents are placed from the longest to the shortest, each in the open
sequence that it fills most tightly. Open sequences hang in a segment tree over
the room they have left, so the tightest one is found in logarithmic time. Only
documents longer than a sequence are cut.

A task packs its documents in groups of bounded size. Sequences that a group
leaves with much room are opened again for the next one, so that only the last
few sequences of a task stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.packing import SEQUENCE_BITS, word_tokens

PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, sequence_id bigint, offset bigint"
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class OpenSequences:
    """Open sequences by the room left in them: a segment tree whose nodes count the sequences below."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room for ``size`` tokens and give it with its room; None if there is none."""
        node = self.leaves + size
        while not self.counts[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items of 1 to ``capacity`` tokens by best-fit decreasing; gives the item numbers in each sequence."""
    tree, sequences = OpenSequences(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        sequence, room = tree.take_tightest(size) or (len(sequences), capacity)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(item)
        if room > size:
            tree.add(sequence, room - size)
    return sequences


def pack_whole(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack the whole texts of ``docs`` into few sequences of at most ``capacity`` tokens, one row a piece.

    A document is its token ids followed by ``end_id``; null and empty texts are
    that id alone. One that is longer than a sequence is cut into pieces of
    ``capacity`` tokens, of which the last may be shorter; all others are one
    piece. A piece gives its document, its number and start there, its length and
    ids (little-endian unsigned 32-bit), and the sequence and the offset in it.
    Rows with equal or null ids are separate documents. Other columns are not
    read. A task holds ``group_tokens`` tokens at a time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer_file)
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        waiting: list[tuple] = []  # document, piece, ids
        tokens = 0

        def rows(packed: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            made = []
            for pieces in packed:
                offset = 0
                for doc_id, piece, ids in pieces:
                    made.append((doc_id, piece, piece * capacity, len(ids) // 4, ids, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
                if len(made) > 8000:
                    yield batch(made)
                    made = []
            if made:
                yield batch(made)

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens
            packed = [[waiting[i] for i in items] for items in best_fit([len(w[2]) // 4 for w in waiting], capacity)]
            filled = [sum(len(ids) for *_, ids in pieces) // 4 for pieces in packed]
            # The emptiest sequences, at most half of the group, wait for shorter documents of the next one.
            by_room = sorted(range(len(packed)), key=filled.__getitem__)
            again = [] if last else [i for i in by_room[: len(packed) // 2] if filled[i] < 0.99 * capacity]
            waiting, tokens = [w for i in again for w in packed[i]], sum(filled[i] for i in again)
            opened = set(again)
            yield from rows([pieces for i, pieces in enumerate(packed) if i not in opened])

        for texts in batches:
            for doc_id, text in zip(texts.column(0).to_pylist(), texts.column(1)):
                ids = encode(text.as_py() or "") + end
                whole = []
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = (doc_id, piece, ids[at : at + 4 * capacity])
                    if len(part[2]) == 4 * capacity:
                        whole.append([part])
                    else:
                        waiting.append(part)
                        tokens += len(part[2]) // 4
                if whole:
                    yield from rows(whole)
                if tokens >= group_tokens:
                    yield from pack(last=False)
        yield from pack(last=True)

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string")).mapInArrow(run, PIECES)


def batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)
