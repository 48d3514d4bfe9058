"""Helpers for text columns inside Arrow tasks, and for joining small results back.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), which is how ``bytes.split()``
cuts UTF-8 text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words a Python worker remembers the hash of; further words are hashed anew.
REMEMBERED_WORDS = 150_000
SLICE_ROWS = 512
ARROW_ROWS = 1024
# Largest side, in bytes of its rows, that a join may broadcast.
BROADCAST_MAX_BYTES = 32 << 20

# How texts are cut before byte-level merges; pairs never merge across these matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ARROW_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class _WordHashes(dict):
    """64-bit hash of a word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


_WORD_HASHES = _WordHashes()


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, text and further columns, for tasks that run Python on whole texts.

    Texts are long, so the session sends at most ARROW_ROWS of them to Python at
    a time from here on; the default of 10,000 rows fills executors with buffers.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_ARROW_SETTING)) <= ARROW_ROWS:
        conf.set(_ARROW_SETTING, str(ARROW_ROWS))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more)


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS, so that a task holds few unpacked texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` words; fewer words make one window, none makes none."""
    size = min(width, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    windows = np.full(last, size, np.uint64)
    for i in range(size):
        windows = windows * _ODD + hashes[i:i + last]
    return mix(windows)


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks, which are also token ids, from a file of lines "base64 token, space, rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_tiktoken(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file, without special tokens."""
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def broadcast_if_under(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``max_bytes``, else unchanged.

    Pass a staged table: it is read once to add up its size.  Above the bound
    the join shuffles both sides on their keys.
    """
    width = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("binary", "string"):
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
        elif kind.startswith("array"):
            width = width + F.greatest(F.size(name), F.lit(0)) * (56 if "struct" in kind else 4 if kind == "array<int>" else 8)
    total = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
