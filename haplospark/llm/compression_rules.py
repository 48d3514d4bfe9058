"""Quality rules for whole texts: counts of repeated words, and compression bands.

Repetitive text compresses better than prose and random text hardly at all.
Zstandard ratios are taken over the whole document and over chunks of fixed
size, because a short text cannot reach the ratio of a long one: each length
has a band of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.texts import id_and_text, in_slices, text_bytes

CHUNK_BYTES = 4096
# Compressed share of the bytes that a document may have: (from this many bytes on, at least, at most).
DOCUMENT_BANDS = ((0, 0.30, 1.60), (128, 0.40, 1.05), (256, 0.50, 0.95), (512, 0.47, 0.90), (1024, 0.44, 0.85),
                  (2048, 0.42, 0.80), (4096, 0.40, 0.78), (8192, 0.39, 0.76), (16384, 0.37, 0.75), (65536, 0.34, 0.75))
# The same for each full chunk; a document fails if half of its chunks do.
CHUNK_BAND = (0.42, 0.78)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_SPACES = " \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_bytes long, ratio double, bad_chunks double")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words which occurs more than once in the text."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    code = word = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    for i in range(1, window):  # number the distinct windows of i + 1 words, so codes stay small
        _, code = np.unique(code[:len(words) - i] * len(numbers) + word[i:], return_inverse=True)
    repeated = np.bincount(code)[code] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:starts] += repeated
    edge[window:] -= repeated
    return int(np.count_nonzero(np.cumsum(edge)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The whole text's ratio, and the share of its full chunks that lie outside CHUNK_BAND."""
    if not text:
        return 1.0, 0.0
    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    low, high = CHUNK_BAND
    bad = sum(not low <= len(compressor.compress(chunk)) / CHUNK_BYTES <= high for chunk in chunks)
    return len(compressor.compress(text)) / len(text), bad / max(1, len(chunks))


def _in_band(size: F.Column, ratio: F.Column) -> F.Column:
    inside = F.lit(False)
    for least, low, high in DOCUMENT_BANDS:
        inside = F.when(size >= least, ratio.between(low, high)).otherwise(inside)
    return inside


def judge_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, counts, compression figures, base_failed and kept.

    ``base_failed`` marks texts of under MIN_WORDS words and texts of which more
    than MAX_REPEATED_PERCENT percent of the words lie in repeated windows; null
    and blank texts have no words and fail.  Other documents are kept if their
    ratio lies in the band for their length, and more than half of their full
    chunks in CHUNK_BAND.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in in_slices(batches):
            rows = []
            for text in text_bytes(batch.column("text")):
                words = text.split()
                characters = len(text.decode())
                rows.append((len(words), characters - sum(text.count(s.encode()) for s in _SPACES),
                             sum(text.count(bytes([s])) for s in _SYMBOLS), duplicate_lines(text),
                             repeated_words(words), len(text), *compression(text, compressor)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:6]),
                 *(pa.array(c, pa.float64()) for c in columns[6:])],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes",
                 "ratio", "bad_chunks"])

    counted = (id_and_text(docs)
               .mapInArrow(run, _COLUMNS))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    sound = _in_band(F.col("n_bytes"), F.col("ratio")) & (F.col("bad_chunks") < 0.5)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & sound)
