"""Training sequences packed along a space-filling curve.

Each document's hashed byte runs are projected to a few dimensions; a Hilbert curve
through that space gives one key per document, and documents with neighbouring
keys have similar texts.  The table is range-partitioned and sorted by key, and
each partition cuts its stream of tokens into full sequences, so neighbours
share a sequence and hardly any padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.byte_bpe import load_encoder
from haplospark.llm.texts import id_and_text, in_slices, load_tiktoken, text_bytes

SEQUENCE_TOKENS = 2048
CURVE_DIMENSIONS = 4
CURVE_BITS = 12
GRAM_BUCKETS = 4096
PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_DIRECTIONS = np.random.default_rng(7).standard_normal((GRAM_BUCKETS, CURVE_DIMENSIONS))


def project(text: bytes) -> np.ndarray:
    """The text's point in curve space, as whole numbers of CURVE_BITS bits.

    Every run of four bytes is hashed into one of GRAM_BUCKETS counts.  The
    vector of counts, scaled to length 1, is projected onto random directions,
    where texts that share many runs come close to each other.
    """
    if len(text) < 4:
        return np.zeros(CURVE_DIMENSIONS, np.int64)
    grams = np.ndarray(len(text) - 3, "<u4", text, strides=(1,))
    counts = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=GRAM_BUCKETS).astype(np.float64)
    point = counts @ _DIRECTIONS / np.sqrt(counts @ counts)
    return np.clip((point + 4) / 8 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position of each row of ``points`` along the Hilbert curve (Skilling's transform)."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[n - 1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def with_curve_key(docs: DataFrame) -> DataFrame:
    """doc_id, text and curve_key of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            points = [project(text) for text in text_bytes(batch.column("text"))]
            keys = hilbert_keys(np.array(points)) if points else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["doc_id", "text", "curve_key"])

    return (id_and_text(docs)
            .mapInArrow(run, "doc_id long, text string, curve_key long"))


class _Packer:
    """Cuts documents into sequences in the order in which they come."""

    def __init__(self, first_id: int, size: int):
        self.sequence, self.size, self.filled = first_id, size, 0
        self.open: list[list] = []  # pieces of the sequence being filled

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list]:
        total, start = len(ids) // 4, 0
        while start < total:
            length = min(total - start, self.size - self.filled)
            self.open.append([doc_id, start, length, total, self.sequence, self.filled,
                              ids[4 * start:4 * (start + length)]])
            self.filled += length
            start += length
            if self.filled == self.size:
                yield from self.open
                self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def close(self) -> Iterator[list]:
        """The last, unfilled sequence, cut into sequences whose lengths are powers of two."""
        rest, self.open, left = self.open, [], self.filled
        while left:
            self.size, self.filled = 1 << (left.bit_length() - 1), 0
            left -= self.size
            room = self.size
            while room:
                doc_id, start, length, total, _, _, ids = rest.pop(0)
                taken = min(length, room)
                yield [doc_id, start, taken, total, self.sequence, self.size - room, ids[:4 * taken]]
                room -= taken
                if taken < length:
                    rest.insert(0, [doc_id, start + taken, length - taken, total, 0, 0, ids[4 * taken:]])
            self.sequence += 1


def _token_ids(text: str, rank_path: str) -> bytes:
    """Ids of a text.  The fast encoder gives up on very long runs of white space, which the library's own one reads."""
    try:
        return load_tiktoken(rank_path).encode_to_numpy(text, disallowed_special=()).tobytes()
    except ValueError:
        return load_encoder(rank_path).encode([text])[0]


def _piece_batch(pieces: list[list]) -> pa.RecordBatch:
    columns = list(zip(*pieces, strict=True)) if pieces else [[]] * 7
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, rank_path: str, end_id: int = 1,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    Every document is encoded whole, followed by ``end_id``, and each of its ids
    lies in exactly one piece, at ``offset`` of sequence ``sequence_id``; ``ids``
    holds them as little-endian 32-bit integers.  Sequences are filled to
    ``size`` tokens.  What is left at the end of a partition is cut into
    sequences whose lengths are powers of two, which need no padding.  Null and
    empty texts consist of ``end_id`` alone.  Equal texts share a key and are
    ordered by id, so any number of them spreads over partitions.
    ``rank_path`` names the vocabulary's rank file and must be readable on every
    executor; special tokens' strings in a text are ordinary text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in in_slices(batches):
            packer = packer or _Packer(batch.column("part")[0].as_py() << 40, size)
            texts = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            yield _piece_batch([piece for doc_id, text in texts for piece in packer.add(
                doc_id, _token_ids(text or "", rank_path) + end)])
        if packer:
            yield _piece_batch(list(packer.close()))

    order = ["curve_key", "doc_id"]
    return (with_curve_key(docs).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(run, PIECE_COLUMNS))
