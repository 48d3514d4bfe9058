"""Lines that repeat across documents, removed from all documents but one.

Only hashes travel: every long line becomes a row (hash, document, position).
The rows are range-partitioned and sorted by hash, document (largest id first)
and position, so a line that sits in a third of all documents spreads over many
partitions.  Each partition streams its rows once, lets the first document of a
hash keep its lines and marks the others.  The result is one compressed bitmap
of kept lines per document, which is then applied to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.texts import broadcast_if_under, id_and_text, in_slices, text_bytes
from haplospark.session import stage

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_LINE_COLUMNS = "key_high long, key_low long, doc_id long, text_key long, line int"
_KEY = ("key_high", "key_low")


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The line without white space at its ends and with A-Z lower-cased; None if it is short."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return key


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its 128-bit key hash and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            digests, rows, lines = [], [], []
            for row, text in enumerate(text_bytes(batch.column("text"))):
                for i, line in enumerate(text.split(b"\n")):
                    key = line_key(line, min_chars)
                    if key is not None:
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        lines.append(i)
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            place = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), batch.column("doc_id").take(place),
                 batch.column("text_key").take(place), pa.array(lines, pa.int32())],
                ["key_high", "key_low", "doc_id", "text_key", "line"])

    # A hash of the text tells apart rows that share an id.
    return (id_and_text(docs, F.xxhash64("text").alias("text_key"))
            .mapInArrow(run, _LINE_COLUMNS))


def _split_keys(rows: DataFrame, min_documents: int) -> dict[tuple[int, int], tuple[bool, int | None]]:
    """For hashes at the ends of partitions: whether they repeat enough, and the largest doc_id.

    There are at most two of them per partition, and their rows may go on in
    the next one, where a stream alone cannot know how often they occurred.
    """
    key = F.struct(*_KEY)
    ends = (rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
            .select(F.explode(F.array("low", "high")).alias("key")).distinct().select("key.*"))
    found = (rows.join(F.broadcast(ends), list(_KEY)).groupBy(*_KEY, "doc_id").count()
             .groupBy(*_KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("largest")))
    return {(r.key_high, r.key_low): (r.documents >= min_documents, r.largest) for r in found.collect()}


def _repeats(table: pa.Table, min_documents: int, first_known: bool) -> tuple[np.ndarray, int, bool]:
    """Which rows repeat an earlier document's line, where the last hash starts, and whether it is settled.

    ``first_known``: the first hash is known to occur in enough documents, and
    its first document has passed already.
    """
    high, low = (table.column(c).to_numpy() for c in _KEY)
    doc = table.column("doc_id")
    named = pc.is_valid(doc).to_numpy(zero_copy_only=False)
    doc = pc.fill_null(doc, 0).to_numpy()
    new_key = np.ones(len(high), bool)
    new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_doc = new_key.copy()
    new_doc[1:] |= (doc[1:] != doc[:-1]) | (named[1:] != named[:-1])
    starts = np.flatnonzero(new_key)
    run = np.cumsum(new_key) - 1
    rank = np.cumsum(new_doc)
    rank -= rank[starts][run]  # 0 for the first document of a hash
    documents = np.maximum.reduceat(rank, starts) + 1
    settled = documents >= min_documents
    repeats = settled[run] & (rank > 0)
    if first_known:
        repeats |= run == 0
        settled[0] = True
    return repeats, int(starts[-1]), bool(settled[-1])


def repeated_lines(rows: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id, text_key and line of each line to drop.

    A line is dropped if its hash occurs in at least ``min_documents`` documents
    and another of them has a larger id.
    """
    order = [*_KEY, F.col("doc_id").desc_nulls_last(), "text_key", "line"]
    rows = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    split_keys = _split_keys(rows, min_documents)
    split_high = pa.array([k[0] for k in split_keys], pa.int64())

    def decided(table: pa.Table, repeats: np.ndarray) -> pa.RecordBatch:
        """The repeated lines, judged by the whole table's counts where a hash may cross partitions."""
        high, low = (table.column(c).to_numpy() for c in _KEY)
        crossing = pc.is_in(table.column("key_high"), value_set=split_high).to_numpy()
        for key in set(zip(high[crossing].tolist(), low[crossing].tolist(), strict=True)) & split_keys.keys():
            repeated, largest = split_keys[key]
            stays = pc.fill_null(pc.equal(table.column("doc_id"), pa.scalar(largest, pa.int64())), False).to_numpy()
            mine = (high == key[0]) & (low == key[1])
            repeats[mine] = repeated & ~stays[mine]
        return pa.RecordBatch.from_struct_array(
            table.select(["doc_id", "text_key", "line"]).filter(pa.array(repeats)).to_struct_array().combine_chunks())

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, settled_key = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            key = (table.column("key_high")[0].as_py(), table.column("key_low")[0].as_py())
            repeats, last, settled = _repeats(table, min_documents, key == settled_key)
            end = table.num_rows if settled else last
            settled_key = (table.column("key_high")[-1].as_py(), table.column("key_low")[-1].as_py()) if settled else None
            held = None if settled else table.slice(last)  # rows of fewer than min_documents documents
            yield decided(table.slice(0, end), repeats[:end])
        if held is not None:
            yield decided(held, np.zeros(held.num_rows, bool))

    return rows.mapInArrow(stream, "doc_id long, text_key long, line int")


def pack_bitmap(lines: np.ndarray) -> bytes:
    """Compressed bitmap, up to the last dropped line, with a 1 for each line that stays."""
    bits = np.ones((int(lines.max()) // 8 + 1) * 8, np.uint8)
    bits[lines] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """One flag per line; lines beyond the bitmap stay."""
    kept = np.ones(n_lines, bool)
    if bitmap is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        kept[:len(bits)] = bits
    return kept


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """doc_id, text_key, keep_bitmap for each document that loses lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            maps = [pack_bitmap(np.asarray(lines, np.int64)) for lines in batch.column("lines").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"),
                                              pa.array(maps, pa.binary())], ["doc_id", "text_key", "keep_bitmap"])

    return (dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(run, "doc_id long, text_key long, keep_bitmap binary"))


def with_lines_dropped(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns n_lines and n_dropped.

    Texts are split at line feeds.  Lines are compared without white space at
    their ends and without regard to the case of A-Z.  A line of at least
    ``min_chars`` characters that occurs in at least ``min_documents`` documents
    stays only in the one with the largest id, wherever it stands there; other
    lines are untouched.  A null or empty text is one empty line, and stays as
    it is.  Rows that share an id count as one document; a missing id counts as
    the smallest.
    """
    maps = stage(keep_bitmaps(repeated_lines(line_hashes(docs, min_chars), min_documents)))

    def apply(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bitmap in zip(texts, bitmaps, strict=True):
            lines = (text or "").split("\n")
            if bitmap is None:
                rows.append((text, len(lines), 0))
            else:
                kept = kept_lines(bitmap, len(lines))
                rows.append(("\n".join(x for x, k in zip(lines, kept, strict=True) if k), len(lines),
                             len(lines) - int(kept.sum())))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    cut = F.pandas_udf(apply, "text string, n_lines long, n_dropped long")
    held = id_and_text(docs, F.xxhash64("text").alias("text_key"),
                       F.struct("*").alias("row")).alias("d")
    same = F.expr("d.doc_id <=> m.doc_id AND d.text_key = m.text_key")
    found = held.join(broadcast_if_under(maps).alias("m"), same, "left").select("row", cut("text", "keep_bitmap").alias("cut"))
    counts = {"text", "n_lines", "n_dropped"}
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in counts), "cut.*")
