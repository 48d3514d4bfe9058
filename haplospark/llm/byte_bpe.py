"""Byte-level BPE encoding and decoding with a rank file.

Merges are picked from a queue made for very long pre-tokens: each merge rank
has a bucket of positions in the linked list of parts, and three levels of
64-bit maps tell which buckets hold something.  Finding the next rank takes
three find-first-set steps however long the text is; positions whose pair has
changed since are skipped when they come up.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.texts import SPLIT_PATTERN, id_and_text, in_slices, read_ranks

# Pre-tokens whose ids a Python worker remembers.
REMEMBERED_TOKENS = 600_000
_LEARNED_AT_ONCE = 20_000
_BARRIER = b"\xff"  # never part of UTF-8 text, nor of a longer token


class RankQueue:
    """Buckets of positions by merge rank, with maps that find the first bucket in three steps."""

    def __init__(self, ranks: int):
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, position: int) -> None:
        """Add a bucket that holds one position."""
        self.buckets[rank] = [position]
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def first(self) -> int:
        """The lowest rank that has a bucket."""
        i = (self.top & -self.top).bit_length() - 1
        word = self.middle[i]
        j = i << 6 | (word & -word).bit_length() - 1
        word = self.low[j]
        return j << 6 | (word & -word).bit_length() - 1

    def close(self, rank: int) -> None:
        """Remove an empty bucket."""
        del self.buckets[rank]
        self.low[rank >> 6] ^= 1 << (rank & 63)
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self.middle[rank >> 12]:
                self.top ^= 1 << (rank >> 12)


class BytePairEncoder(dict):
    """Maps a pre-token to its ids, as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        if any(_BARRIER in token for token in ranks if len(token) > 1):
            raise ValueError("a token of this vocabulary cannot be part of UTF-8 text")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def learn(self, tokens: list[str]) -> None:
        """Encode pre-tokens in one go: joined by a byte that no text holds, they make one long list of parts."""
        pieces = [token.encode() for token in tokens]
        ids = array("I", self.merge(_BARRIER.join(pieces)))
        barrier, start = self.ranks[_BARRIER], 0
        for token in tokens[:-1]:
            end = ids.index(barrier, start)
            self[token] = ids[start:end].tobytes()
            start = end + 1
        self[tokens[-1]] = ids[start:].tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of ``piece`` after merging the pair of lowest rank, leftmost first, until none is left."""
        ranks, queue, size = self.ranks, self.queue, len(piece)
        rank_of, buckets = ranks.get, queue.buckets
        after = list(range(1, size + 2))  # where the part that starts here ends
        before = list(range(-1, size))
        current = [rank_of(piece[i:i + 2]) for i in range(size - 1)]  # rank of the part's pair with the next one
        current += (None, None)
        for at, rank in enumerate(current):
            if rank in buckets:
                buckets[rank].append(at)
            elif rank is not None:
                queue.open(rank, at)
        while queue.top:
            best = queue.first()
            bucket, lower = buckets[best], False
            while bucket and not lower:
                at = heappop(bucket)
                if current[at] != best:
                    continue
                gone = after[at]
                current[gone] = None
                end = after[at] = after[gone]
                before[end] = at
                changed = [(at, piece[at:after[end]])] if end < size else []
                current[at] = None
                if at:
                    changed.append((before[at], piece[before[at]:end]))
                for place, pair in changed:
                    current[place] = rank = rank_of(pair)
                    if rank in buckets:
                        heappush(buckets[rank], place)
                        lower |= rank < best
                    elif rank is not None:
                        queue.open(rank, place)
                        lower |= rank < best
            if not bucket:
                queue.close(best)
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.split(text) for text in texts]
        new = list(set().union(*cut).difference(self))
        if len(self) + len(new) > REMEMBERED_TOKENS:
            self.clear()
            new = list(set().union(*cut))
        for start in range(0, len(new), _LEARNED_AT_ONCE):
            self.learn(new[start:start + _LEARNED_AT_ONCE])
        return [b"".join(map(self.__getitem__, tokens)) for tokens in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@cache
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(path))


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """One row per document: doc_id and ids (little-endian 32-bit integers) of its whole text.

    Special tokens' strings are ordinary text.  Null and empty texts have no
    ids.  ``rank_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(rank_path)
        for batch in in_slices(batches):
            ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return (id_and_text(docs)
            .mapInArrow(run, "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, ids and the bytes (``decoded``) that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(rank_path)
        for batch in in_slices(batches):
            texts = [encoder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
