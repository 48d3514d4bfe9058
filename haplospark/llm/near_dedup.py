"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document is the set of its word shingles.  Its sketch has one coordinate per
bin.  In each round every shingle is hashed into a bin, which keeps the
smallest value; earlier rounds win, and rounds go on until no bin is empty, so
even short documents fill all coordinates and the share of equal coordinates
stays close to the Jaccard similarity.  Sketches that agree on a whole band
make two documents candidates.  Candidates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.components import connected_components
from haplospark.llm.texts import broadcast_if_under, id_and_text, in_slices, mix, shingle_hashes, text_bytes, word_hashes
from haplospark.session import stage

# Two documents of similarity 0.85 share none of 30 bands of 7 coordinates with
# a probability of 1 in 100,000; at 0.8 it is 1 in 1,000.
BANDS = 30
BAND_ROWS = 7
SHINGLE_WORDS = 5
# Shingles and documents that one comparison task takes from each of two blocks.
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 1_000

_VALUE_BITS = 40
_COLUMNS_AT_ONCE = 4_096


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased (A-Z) word shingles."""
    return np.unique(shingle_hashes(word_hashes(text.lower().split()), width))


def similarity_sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes, ``bins`` coordinates long.

    The first ``bins`` rounds throw each element into a random bin; after them,
    round ``bins + i`` puts all elements into bin ``i``, so no bin stays empty.
    """
    sketch = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < 2 * bins and sketch.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(2 * bins, done + 1 + 6 * bins // len(elements)), dtype=np.uint64)[:, None]
        thrown = mix(elements[None, :] ^ mix(rounds + np.uint64(1)))
        random_bin = (thrown >> np.uint64(_VALUE_BITS)) % np.uint64(bins)
        target = np.where(rounds < bins, random_bin, rounds % np.uint64(bins))
        value = (rounds << np.uint64(_VALUE_BITS)) | (thrown & np.uint64((1 << _VALUE_BITS) - 1))
        np.minimum.at(sketch, target.ravel().astype(np.int64), value.ravel())
        done += len(rounds)
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring coordinates."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        keys = mix(keys ^ column) + keys
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS, bands: int = BANDS,
               band_rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the whole set, null if empty), bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, keys, found = [], [], []
            for text in text_bytes(batch.column("text")):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                if len(shingles):
                    keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    found.append(band_keys(similarity_sketch(shingles, bands * band_rows), bands))
                else:
                    keys.append(None)
                    found.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return (id_and_text(docs)
            .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>"))


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component): sets connected by shared bands, without comparing them yet."""
    buckets = sets.select("set_key", F.explode("bands").alias("band"))
    first = (buckets.groupBy("band").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last"))
             .where("first < last").select("band", "first"))
    return connected_components(buckets.join(first, "band").where("set_key != first").select("set_key", "first"))


def linked_sets(lists: pa.ListArray, similarity: float) -> np.ndarray:
    """For each set, the first set it is connected to by links of at least ``similarity``."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count > 1  # an element of one set alone adds to no intersection
    column = np.cumsum(shared) - 1
    mine = shared[code]
    owner, code = owner[mine], column[code[mine]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sizes), len(sizes)), np.float64)
    for start in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        low, high = np.searchsorted(code, (start, start + _COLUMNS_AT_ONCE))
        width = int(code[high - 1]) - start + 1
        held = np.zeros((len(sizes), width), np.float32)
        held[owner[low:high], code[low:high] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = 10_000 * common >= round(10_000 * similarity) * either
    np.fill_diagonal(linked, True)
    label = np.arange(len(sizes))
    while True:
        lower = np.where(linked, label[None, :], len(label)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _verified_links(docs: DataFrame, members: DataFrame, width: int, similarity: float) -> DataFrame:
    """(node, other): links that connect each group's sets, confirmed on the full sets.

    A large group is cut into blocks, and each pair of blocks is one unit of
    work, so no task holds a whole group; it returns at most one link per set.
    """

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows, found = [], []
            for i, (text, key) in enumerate(zip(text_bytes(batch.column("text")),
                                                batch.column("set_key").to_pylist(), strict=True)):
                shingles = shingle_set(text, width)
                if xxhash.xxh3_128_digest(shingles.tobytes()) == key:  # an id may come with several texts
                    rows.append(i)
                    found.append(shingles.view(np.int64))
            kept = batch.select(["component", "blocks", "set_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.list_(pa.int64()))],
                                             ["component", "blocks", "set_key", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        first = linked_sets(table.column("shingles").combine_chunks(), similarity)
        pairs = [(key, keys[j]) for key, j in zip(keys, first, strict=True) if key != keys[j]]
        return pa.table({"node": pa.array([p[0] for p in pairs], pa.binary()),
                         "other": pa.array([p[1] for p in pairs], pa.binary())})

    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    sets = (id_and_text(docs)
            .join(broadcast_if_under(members), "doc_id")
            .select("text", "component", "blocks", "set_key")
            .mapInArrow(full_sets, "component binary, blocks long, set_key binary, shingles array<long>")
            .withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (sets.groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .applyInArrow(compare, "node binary, other binary"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = SHINGLE_WORDS,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``similarity`` are linked; ``component_id`` is the smallest doc_id reachable
    over links, and that document is kept.  Equal sets are compared once, so
    groups of copies may have any size.  A null or blank text has an empty set
    and is linked with nothing.  Rows that repeat an id and text share one
    verdict; a row without an id is kept unless its set has a named document.
    Other columns are ignored.
    """
    signed = stage(signatures(docs, width, bands, band_rows))
    sets = stage(signed.where("n_shingles > 0").groupBy("set_key")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                      F.first("bands").alias("bands")))
    groups = stage(_candidate_groups(sets).join(sets.drop("bands"), F.col("node") == F.col("set_key")).drop("node"))
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("blocks"))
    members = stage(groups.join(blocks, "component").select("doc_id", "set_key", "component", "blocks"))
    links = connected_components(_verified_links(docs, members, width, similarity))
    labelled = (sets.select("set_key", "doc_id")
                .join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
                .withColumn("component", F.coalesce("component", "set_key")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = labelled.join(smallest, "component").select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(found, "set_key", "left")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose document stands for its group, with all their columns.

    Rows without an id cannot be told apart by it and stay.
    """
    dropped = near_duplicates(docs, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(broadcast_if_under(stage(dropped)), "doc_id", "left_anti").select(*docs.columns)
