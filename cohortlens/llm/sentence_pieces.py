"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A model rewrites text before it cuts it into pieces: the longest prefix found
in its character map is replaced, white space is trimmed, merged and escaped,
and a blank may be put in front. ``Normaliser`` repeats these rewrites while
recording which original byte each normalised byte came from, and the pieces,
whose lengths are known from the vocabulary, are then projected back through
that record.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁".encode()
ENCODED = "ids array<int>, starts array<bigint>, ends array<bigint>, decoded string"
NAMES = ["id", "ids", "starts", "ends", "decoded"]
#: Bytes of text that are encoded at a time; their pieces take some ten times the space.
PORTION = 2 << 20


def _fields(message: bytes):
    """The (field number, value) pairs of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings and the texts that replace them."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.texts = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``, if any."""
        found, node = None, 0
        if not self.units:
            return None
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[start : self.texts.index(0, start)]
        return found


class Normaliser:
    """Rewrites text as the model in ``path`` does, with the original byte offset of every byte it gives."""

    def __init__(self, model: bytes):
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.dummy_prefix, self.merge_spaces, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))

    def align(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and the original offset of each of them and of the end."""
        space = SPACE if self.escape else b" "
        if not self.map.units and not self.merge_spaces:
            return self._spaces_only(text, space)
        out, source, at = bytearray(), [], 0
        chunks = []
        while at < len(text):
            size, new = self.map.longest(text, at) or self._character(text, at)
            chunks.append((at, new))
            at += size
        end = len(text)
        if self.merge_spaces:
            while chunks and not chunks[0][1].strip(b" "):
                chunks.pop(0)
            while chunks and not chunks[-1][1].strip(b" "):
                end = chunks.pop()[0]
        if self.dummy_prefix and chunks:
            out += space
            source += [chunks[0][0]] * len(space)
        blank = self.merge_spaces
        for start, new in chunks:
            for byte in new:
                if byte == 32:
                    if not (blank and self.merge_spaces):
                        out += space
                        source += [start] * len(space)
                else:
                    out.append(byte)
                    source.append(start)
                blank = byte == 32
        return bytes(out), np.array([*source, end], np.int64)

    @staticmethod
    def _character(text: bytes, at: int) -> tuple[int, bytes]:
        size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return size, text[at : at + size]

    def _spaces_only(self, text: bytes, space: bytes) -> tuple[bytes, np.ndarray]:
        """``align`` for models whose only rewrite is to escape blanks."""
        raw = np.frombuffer(text, np.uint8)
        sizes = np.where(raw == 32, len(space), 1)
        source = np.repeat(np.arange(len(raw)), sizes)
        out = text.replace(b" ", space)
        if self.dummy_prefix and text:
            out, source = space + out, np.concatenate([np.zeros(len(space), np.int64), source])
        return out, np.append(source, len(raw))


class Encoder:
    """Encodes and decodes whole texts with the model in ``path``."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.normaliser = Normaliser(f.read())
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        #: Bytes that a piece takes of the normalised text; 0 where that depends on the text (unknown pieces).
        self.sizes = np.array(
            [0 if self.model.is_unknown(i) else 1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode()) for i in ids]
        )

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each piece, in bytes of the original text."""
        normal, source = self.normaliser.align(text.encode())
        sizes = self.sizes[ids]
        if sizes.sum() != len(normal) or not sizes.all():
            return self._spans_with_unknown(text)
        ends = np.cumsum(sizes)
        return source[ends - sizes], source[ends]

    def _spans_with_unknown(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Spans where a piece of no fixed length occurs, as the library reports them."""
        pieces = self.model.encode(text, return_type="proto").pieces
        return np.array([p.begin for p in pieces], np.int64), np.array([p.end for p in pieces], np.int64)

    def columns(self, texts: list[str]) -> list[pa.Array]:
        """Ids, starts, ends and decoded texts."""
        ids = self.model.encode(texts, num_threads=1)
        decoded = self.model.decode(ids, num_threads=1)
        arrays = [np.asarray(i, np.int32) for i in ids]
        spans = [self.spans(t, i) if len(i) else (np.zeros(0, np.int64),) * 2 for t, i in zip(texts, arrays)]
        offsets = pa.array(np.cumsum([0, *map(len, arrays)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c))) for c in (arrays, *zip(*spans))]
        return [*lists, pa.array(decoded, pa.string())]


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and model."""
    return Encoder(path)


def encode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text: ``ids``, the original bytes of every piece (``starts``, ``ends``), and ``decoded`` text.

    The ids are those of the sentencepiece library, without begin and end ids;
    ``decoded`` is what it makes of them again. There is one row for each row of
    ``docs``, under its id, which may be null or repeated. Null and empty texts
    give empty arrays and an empty decoded text. Other columns are not read.
    ``model_file`` must exist on every executor.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model_file)
        for batch in batches:
            for at in portions(batch.column(1)):
                part = batch.slice(*at)
                yield pa.RecordBatch.from_arrays([part.column(0), *coder.columns([t or "" for t in part.column(1).to_pylist()])], names=NAMES)

    found = docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(run, f"id {id_type}, {ENCODED}")
    return found.withColumnRenamed("id", id_column)


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of ``texts`` of about PORTION bytes, a longer text being one by itself."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for i, n in enumerate(sizes):
        if i > start and size + n > PORTION:
            yield start, i - start
            start, size = i, 0
        size += n
    if start < len(sizes):
        yield start, len(sizes) - start
