"""Passages that repeat across documents, removed from all documents but one.

A shared passage may start anywhere, so paragraphs are not taken from the
layout: every run of PASSAGE_WORDS words counts as one.  Its MinHash, the
smallest hash of its sequences of ANCHOR_WORDS words, is its band key.  A band
of one value finds every equal paragraph, wherever it stands, and neighbouring
paragraphs mostly have the same value, so a text has one key in about nine words.
The place of that value is called an anchor here.

Paragraphs that collide are joined and compared word by word: each one with the
smallest id that holds the same paragraph.  Runs that agree are followed to both
ends, and joined with the runs next to them if the passage as a whole has the
Jaccard similarity asked for.  The passages found are clustered by connected
components; the smallest id of a cluster never loses its text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.components import connected_components
from haplospark.llm.texts import (
    broadcast_if_under,
    id_and_text,
    in_slices,
    mix,
    shingle_hashes,
    text_bytes,
    word_hashes,
)
from haplospark.session import stage

SHINGLE_WORDS = 5
# Shortest passage.  One that has a Jaccard similarity of 0.8 holds an exact run of this length: each changed
# word costs five shingles, so there is at most one in 45 words.
PASSAGE_WORDS = 24
ANCHOR_WORDS = 8
# Words on each side of an anchor that are compared; the next anchor of a run is always nearer.
AROUND = 40
# Surroundings of one anchor that a comparison takes from each of two blocks.
BLOCK_PLACES = 4_000
# Equal surroundings in more places than this are joined with them apart from the rest.
FREQUENT_PLACES = 500

_WINDOW = PASSAGE_WORDS - ANCHOR_WORDS + 1
_WIDTH = 2 * AROUND + ANCHOR_WORDS
_WEIGHTS = mix(np.arange(1, _WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
_PAIRS_AT_ONCE = 1_000
_ROWS_AT_ONCE = 30_000


def anchor_starts(sequences: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each window; a text shorter than a passage has none."""
    if len(sequences) < _WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(sequences, _WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def surroundings(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of 32-bit word hashes per anchor, with zeros beyond the ends of the text."""
    padded = np.zeros(len(words) + 2 * AROUND, np.uint32)
    padded[AROUND:AROUND + len(words)] = (words >> np.uint64(32)) | np.uint64(1)
    return np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[starts]


def surrounding_hashes(around: np.ndarray, weights: np.ndarray = _WEIGHTS) -> np.ndarray:
    """One hash per row of ``surroundings``, or of some of its columns."""
    return mix((around * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _words(text: bytes) -> np.ndarray:
    return word_hashes(text.lower().split())


def document_anchors(docs: DataFrame) -> DataFrame:
    """One row per document with anchors: doc_id, n_words, their starts (in words), hashes and hashes of their surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows, sizes, starts, anchors, contexts = [], [], [], [], []
            for row, text in enumerate(text_bytes(batch.column("text"))):
                words = _words(text)
                if len(words) >= PASSAGE_WORDS:
                    sequences = shingle_hashes(words, ANCHOR_WORDS)
                    found = anchor_starts(sequences)
                    rows.append(row)
                    sizes.append(len(words))
                    starts.append(found.astype(np.int32))
                    anchors.append(sequences[found].view(np.int64))
                    contexts.append(surrounding_hashes(surroundings(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int32()),
                 pa.array(starts, pa.list_(pa.int32())), pa.array(anchors, pa.list_(pa.int64())), pa.array(contexts, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "start", "anchor", "context"])

    return (id_and_text(docs).where("doc_id IS NOT NULL")
            .mapInArrow(run, "doc_id long, n_words int, start array<int>, anchor array<long>, context array<long>"))


def _with_surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """doc_id, start, anchor, context and the words around it for each of ``places`` (doc_id, start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            words: list[bytes] = []
            for doc_id, text, starts in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                            batch.column("starts"), strict=True):
                hashes = _words(text)
                first = starts.values.to_numpy()
                first = first[first <= len(hashes) - ANCHOR_WORDS]  # an id may come with several texts
                if len(first):
                    around = surroundings(hashes, first)
                    anchors = shingle_hashes(hashes, ANCHOR_WORDS)[first].view(np.int64)
                    for column, values in zip(columns, (np.full(len(first), doc_id), first, anchors,
                                                        surrounding_hashes(around)), strict=True):
                        column.append(values)
                    words.extend(x.tobytes() for x in around)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate(c), kind) for c, kind in
                   zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)),
                 pa.array(words, pa.binary())], ["doc_id", "start", "anchor", "context", "words"])

    wanted = stage(places.groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    return (id_and_text(docs).join(broadcast_if_under(wanted), "doc_id").select("doc_id", "text", "starts")
            .mapInArrow(run, "doc_id long, start int, anchor long, context long, words binary"))


def window_leaders(group: np.ndarray, doc_ids: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (row, leader): the smallest id that has the same PASSAGE_WORDS words at the same place of the group's anchor.

    A row has one leader for each window of PASSAGE_WORDS words that holds the
    whole anchor, so the work grows with the rows, not with their pairs.
    """
    by_id = np.argsort(doc_ids, kind="stable")
    ids, held = doc_ids[by_id], around[by_id]
    groups = mix(group[by_id].astype(np.uint64) + np.uint64(1))
    pairs = [np.zeros(0, np.int64)]
    for start in range(AROUND - PASSAGE_WORDS + ANCHOR_WORDS, AROUND + 1):
        window = held[:, start:start + PASSAGE_WORDS]
        rows = np.flatnonzero((window[:, 0] != 0) & (window[:, -1] != 0))
        if len(rows):
            keys = surrounding_hashes(window[rows], _WEIGHTS[:PASSAGE_WORDS]).view(np.uint64) ^ groups[rows]
            _, first, key = np.unique(keys, return_index=True, return_inverse=True)
            leader = rows[first[key]]
            later = ids[leader] < ids[rows]
            pairs.append(rows[later] * len(group) + leader[later])
    row, leader = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(group)))
    return by_id[row], by_id[leader]


def best_links(group: np.ndarray, doc_ids: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compare the rows of each group with their leaders: per row, the row to link to (or -1), agreeing words, and words left and right.

    The leader with the most agreeing words is returned, and how far the
    longest runs reach to each side of the anchor's start.  Every window of a
    shared run is compared at one of its anchors, so together they cover the run.
    """
    link = np.full(len(group), -1)
    agreeing, left, right = np.zeros((3, len(group)), np.int32)
    rows, leaders = window_leaders(group, doc_ids, around)
    if not len(rows):
        return link, agreeing, left, right
    same, back, ahead = np.zeros((3, len(rows)), np.int32)
    for begin in range(0, len(rows), _PAIRS_AT_ONCE):
        part = slice(begin, begin + _PAIRS_AT_ONCE)
        one = around[rows[part]]
        differ = (one != around[leaders[part]]) | (one == 0)
        before, after = differ[:, AROUND - 1::-1], differ[:, AROUND:]
        back[part] = np.where(before.any(axis=1), before.argmax(axis=1), before.shape[1])
        ahead[part] = np.where(after.any(axis=1), after.argmax(axis=1), after.shape[1])
        same[part] = _WIDTH - np.count_nonzero(differ, axis=1)
    best = np.lexsort((doc_ids[leaders], -same, rows))
    row, first = np.unique(rows[best], return_index=True)
    link[row], agreeing[row] = leaders[best][first], same[best][first]
    left[row], right[row] = np.maximum.reduceat(back[best], first), np.maximum.reduceat(ahead[best], first)
    return link, agreeing, left, right


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the rows of each (anchor, i, j), which follow each other."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        keys = np.stack([table.column(k).to_numpy() for k in ("anchor", "i", "j")])
        group = np.cumsum(np.concatenate([[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        around = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32).reshape(-1, _WIDTH)
        doc_ids = table.column("doc_id").to_numpy()
        link, agreeing, left, right = best_links(group, doc_ids, around)
        rows = np.flatnonzero(link >= 0)
        link = link[rows]
        agree = np.packbits((around[rows] == around[link]) & (around[rows] != 0), axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[0][rows]), pa.array(table.column("context").to_numpy()[rows]), pa.array(agreeing[rows]),
             pa.array(doc_ids[link]), pa.array(table.column("start").to_numpy()[link]),
             pa.array([x.tobytes() for x in agree], pa.binary()), pa.array(left[rows]), pa.array(right[rows])],
            ["anchor", "context", "agreeing", "keep_doc_id", "keep_start", "agree", "left", "right"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= _ROWS_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            keys = np.stack([table.column(k).to_numpy() for k in ("anchor", "i", "j")])
            other = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            whole = int(other[-1]) + 1 if len(other) else 0  # the last group may go on in the next batch
            if whole:
                yield compared(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
    if sum(x.num_rows for x in waiting):
        yield compared(pa.Table.from_batches(waiting))


def shared_places(docs: DataFrame) -> DataFrame:
    """Anchors whose surroundings agree with a document of a smaller id.

    Columns: doc_id, n_words, start, context, keep_doc_id, keep_start, agree (one bit for
    each word around the anchor, null if all agree), left and right (words that
    agree without a gap before and from the anchor's start).
    """
    held = stage(document_anchors(docs))
    places = (held.select("doc_id", "n_words", F.explode(F.arrays_zip("start", "anchor", "context")).alias("p"))
              .select("doc_id", "n_words", "p.*"))
    shared = stage(places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low < high").select("anchor"))
    repeated = stage(places.join(broadcast_if_under(shared), "anchor", "left_semi"))

    # Equal surroundings are compared once, for the smallest id that has them.
    distinct = stage(repeated.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                                                 F.count("*").alias("places")))
    sizes = stage(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    large = sizes.where(F.col("n") > BLOCK_PLACES).select("anchor", F.ceil(F.col("n") / BLOCK_PLACES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("context"), F.col("blocks")).cast("int")
    varied = distinct.join(broadcast_if_under(sizes), "anchor", "left_semi").select("first.*")
    compared = (_with_surroundings(docs, varied)
                .join(broadcast_if_under(large), "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                .withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                        "doc_id", "start", "context", "words")
                .repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
                .mapInArrow(_compare, "anchor long, context long, agreeing int, keep_doc_id long, keep_start int, "
                                      "agree binary, left int, right int"))
    best = F.max(F.struct("agreeing", F.bitwise_not("keep_doc_id").alias("id_bits"), "keep_start", "agree"))
    links = compared.groupBy("anchor", "context").agg(best.alias("best"), F.max("left").alias("left"),
                                                      F.max("right").alias("right"))
    # A text may have any number of copies: their places meet the few frequent rows without a shuffle on the key.
    frequent = distinct.where(F.col("places") > FREQUENT_PLACES).select("anchor", "context", F.col("first").alias("of"))
    tagged = repeated.join(broadcast_if_under(frequent), ["anchor", "context"], "left")
    copied = F.col("of").isNotNull() & (F.col("doc_id") != F.col("of.doc_id"))
    known = distinct.drop("places").join(links, ["anchor", "context"], "left")
    copy = F.col("doc_id") != F.col("first.doc_id")
    place = ["doc_id", "n_words", "start", "context"]

    of_frequent = tagged.where(copied).select(
        *place, F.col("of.doc_id").alias("keep_doc_id"), F.col("of.start").alias("keep_start"),
        F.lit(None).cast("binary").alias("agree"), F.lit(AROUND).alias("left"), F.lit(AROUND + ANCHOR_WORDS).alias("right"))
    others = (tagged.where(~copied).join(known, ["anchor", "context"]).where(copy | F.col("best").isNotNull())
              .select(*place,
                      F.when(copy, F.col("first.doc_id")).otherwise(F.bitwise_not("best.id_bits")).alias("keep_doc_id"),
                      F.when(copy, F.col("first.start")).otherwise(F.col("best.keep_start")).alias("keep_start"),
                      F.when(~copy, F.col("best.agree")).alias("agree"),
                      F.when(copy, AROUND).otherwise(F.col("left")).alias("left"),
                      F.when(copy, AROUND + ANCHOR_WORDS).otherwise(F.col("right")).alias("right")))
    return of_frequent.unionByName(others)


def _word_ends(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes."""
    letters = np.frombuffer(text, np.uint8)
    return _true_runs(~((letters == 32) | ((letters >= 9) & (letters <= 13))))


def _joined(runs: list[tuple[int, int, int]], similarity: float) -> list[tuple[int, int]]:
    """Passages (start, end) made of runs (start, end, shift to the other text) that are similar enough as a whole."""
    passages: list[tuple[int, int, int, int, int]] = []
    pieces = [(a, b, a + shift, b + shift, b - a - SHINGLE_WORDS + 1) for a, b, shift in sorted(runs)]
    while len(passages) != len(pieces):
        passages, pieces = pieces, []
        for piece in passages:
            while pieces:
                a, b, other_a, other_b, common = pieces[-1]
                whole = (a, max(b, piece[1]), other_a, max(other_b, piece[3]), common + piece[4])
                either = whole[1] - a + whole[3] - other_a - 2 * (SHINGLE_WORDS - 1) - whole[4]
                if piece[0] < b or piece[2] < other_b or 10_000 * whole[4] < round(10_000 * similarity) * either:
                    break
                pieces.pop()
                piece = whole
            pieces.append(piece)
    return [(a, b) for a, b, *_ in passages if b - a >= PASSAGE_WORDS]


def _true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


class Place(NamedTuple):
    """Text from ``start`` on that agrees with another document, as ``shared_places`` gives it; ``until`` is its last anchor."""

    start: int
    until: int
    right: int
    left: int
    context: int
    keep_doc_id: int
    keep_start: int
    agree: bytes | None


def joined_places(column: pa.ListArray) -> list[list[Place]]:
    """The places of each document, with neighbouring copies from one stretch of text made one long place."""
    flat = column.flatten()
    fields = dict(zip((f.name for f in flat.type), flat.flatten(), strict=True))
    agree = fields.pop("agree")
    held = {name: values.to_numpy(zero_copy_only=False).astype(np.int64) for name, values in fields.items()}
    doc = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    copy = agree.is_null().to_numpy(zero_copy_only=False)
    order = np.lexsort((held["start"], held["keep_start"] - held["start"], held["keep_doc_id"], copy, doc))
    keys = np.stack([doc, held["keep_doc_id"], held["keep_start"] - held["start"], copy])[:, order]
    start = held["start"][order]
    apart = (keys[:, 1:] != keys[:, :-1]).any(axis=0) | ~copy[order][1:] | (np.diff(start) > AROUND)
    first = np.flatnonzero(np.concatenate([[True], apart])[:len(order)])
    last = np.append(first[1:], len(order))[:len(first)] - 1
    right = held["right"][order[last]] + start[last] - start[first]
    rows = list(map(Place, start[first].tolist(), start[last].tolist(), right.tolist(),
                    *(held[name][order[first]].tolist() for name in ("left", "context", "keep_doc_id", "keep_start")),
                    agree.take(pa.array(order[first])).to_pylist()))
    ends = np.searchsorted(doc[order[first]], np.arange(len(column) + 1)).tolist()
    return [rows[i:j] for i, j in pairwise(ends)]


def word_spans(n_words: int, places: list[Place], similarity: float) -> list[tuple[int, ...]]:
    """(start, end, keep_doc_id, a shared word's place there, anchor's start, its context) of the passages to remove, overlapping ones merged."""
    found: set[tuple[int, ...]] = set()
    agreeing: defaultdict[int, dict[int, np.ndarray]] = defaultdict(dict)
    for p in places:
        found.add((max(0, p.start - p.left), min(n_words, p.start + p.right), p.keep_doc_id, p.keep_start, p.start, p.context))
        lines = agreeing[p.keep_doc_id]
        shift = p.keep_start - p.start
        if shift not in lines:
            lines[shift] = np.zeros(n_words + 2 * AROUND, bool)
        if p.agree is None:
            lines[shift][p.start:p.until + _WIDTH] = True
        else:
            lines[shift][p.start:p.start + _WIDTH] |= np.unpackbits(np.frombuffer(p.agree, np.uint8), count=_WIDTH).view(bool)
    witness = (places[0].start, places[0].context)
    for keep, lines in agreeing.items():
        runs = [(a, b, shift) for shift, line in lines.items()
                for a, b in zip(*(x.tolist() for x in _true_runs(line[AROUND:AROUND + n_words])), strict=True)
                if b - a >= SHINGLE_WORDS]
        shifts = {a: shift for a, _, shift in runs}
        found.update((a, b, keep, a + shifts[a], *witness) for a, b in _joined(runs, similarity))
    merged: list[tuple[int, ...]] = []
    for a, b, *more in sorted(found, key=lambda x: (x[0], -x[1], x[2])):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], b), *merged[-1][2:])
        else:
            merged.append((a, b, *more))
    return merged


def _spans(text: bytes, removed: list[dict]) -> list[tuple[int, ...]]:
    """(start byte, end byte, first word, words, keep_doc_id, a shared word's place there) of the passages to remove.

    Passages that are not in this text are left out: another text may have the same id.
    """
    if not removed:
        return []
    words = _words(text)
    starts, ends = _word_ends(text)
    own = [r for r in removed if r["end"] <= len(words) and r["anchor_start"] <= len(words) - ANCHOR_WORDS]
    if not own:
        return []
    contexts = surrounding_hashes(surroundings(words, np.array([r["anchor_start"] for r in own]))).tolist()
    merged: list[list[int]] = []
    for a, b, *kept in sorted((r["start"], r["end"], r["keep_doc_id"], r["keep_word"])
                             for r, context in zip(own, contexts, strict=True) if context == r["context"]):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b, *kept])
    return [(int(starts[a]), int(ends[b - 1]), a, b - a, *kept) for a, b, *kept in merged]


def _with_removed(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` and, where a document loses text, the list of its passages in order."""
    names = ("start", "end", "keep_doc_id", "keep_word", "anchor_start", "context")
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            spans = [[dict(zip(names, span, strict=True)) for span in word_spans(n, places, similarity)]
                     for n, places in zip(batch.column("n_words").to_pylist(), joined_places(batch.column("places")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "removed"])

    shared = shared_places(docs)
    places = F.collect_set(F.struct(*(c for c in shared.columns if c not in ("doc_id", "n_words")))).alias("places")
    # Texts that share an id are told apart by their length here and by the anchor's surroundings later.
    spans = (shared.groupBy("doc_id", "n_words").agg(places)
             .mapInArrow(run, f"doc_id long, removed array<struct<{', '.join(f'{n}: long' for n in names)}>>"))
    removed = stage(spans.groupBy("doc_id").agg(F.flatten(F.collect_list("removed")).alias("removed")))
    return docs.join(broadcast_if_under(removed), "doc_id", "left")


def _clusters(passages: DataFrame) -> DataFrame:
    """(doc_id, first_word, keep_doc_id): the document that keeps the text of each passage's cluster.

    A passage is linked to the passage it agrees with in ``keep_doc_id``, or to that document if it loses nothing there.
    """
    there = broadcast_if_under(passages.select(F.col("doc_id").alias("holder"), F.col("first_word").alias("low"),
                                               (F.col("first_word") + F.col("n_words")).alias("high")).distinct())
    inside = (F.col("keep_doc_id") == F.col("holder")) & (F.col("keep_word") >= F.col("low")) & (F.col("keep_word") < F.col("high"))
    links = passages.join(there, inside, "left").select(
        F.array("doc_id", "first_word").alias("passage"),
        F.array("keep_doc_id", F.coalesce("low", F.lit(-1).cast("long"))).alias("kept"))
    return connected_components(links).where(F.col("node")[1] >= 0).select(
        F.col("node")[0].alias("doc_id"), F.col("node")[1].alias("first_word"), F.col("component")[0].alias("keep_doc_id"))


def repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per removed passage: doc_id, keep_doc_id, start_char, n_chars, n_words.

    A passage is text that agrees with documents of smaller ids: exact runs of
    at least PASSAGE_WORDS words from end to end, and runs around changed words
    if the whole has a Jaccard similarity of at least ``similarity``.
    Passages are clustered by the documents they agree with, and ``keep_doc_id``
    is the document of the cluster that keeps its text.  Documents without
    repeated passages, texts of under PASSAGE_WORDS words, null texts and rows
    without an id give no rows.  Text that repeats within one document stays.
    """

    names = ["doc_id", "start_char", "n_chars", "first_word", "n_words", "keep_doc_id", "keep_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for doc_id, text, removed in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                             batch.column("removed").to_pylist(), strict=True):
                for start, end, *more in _spans(text, removed):
                    rows.append((doc_id, len(text[:start].decode()), len(text[start:end].decode()), *more))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    chosen = id_and_text(docs)
    found = stage(_with_removed(chosen, similarity).where("removed IS NOT NULL")
                  .mapInArrow(run, ", ".join(f"{n} long" for n in names)))
    return (found.drop("keep_doc_id").join(_clusters(found), ["doc_id", "first_word"])
            .select("doc_id", "keep_doc_id", "start_char", "n_chars", "n_words"))


def drop_repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the passages that ``repeated_passages`` lists cut out of ``text``."""

    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        rest = []
        for text, places in zip(texts, removed, strict=True):
            if text is not None and places is not None:
                raw = text.encode()
                for start, end, *_ in reversed(_spans(raw, list(places))):
                    raw = raw[:start].rstrip(b" ") + raw[end:]
                text = raw.decode()
            rest.append(text)
        return pd.Series(rest, dtype=object)

    held = id_and_text(docs, F.struct("*").alias("row"))
    without = F.pandas_udf(cut, "string")("text", "removed")
    return _with_removed(held, similarity).select("row", without.alias("rest")).select(
        *(F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
