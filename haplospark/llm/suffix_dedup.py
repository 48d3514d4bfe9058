"""Byte strings that documents share, removed from all documents but the first.

A string of ``min_bytes`` bytes goes wherever a document with a smaller id holds
it too.  Strings are found in suffix order: suffixes are sorted, and intervals of
suffixes with a common prefix are extended to the left through the Burrows-Wheeler
transform, all prefixes of one length before the next longer ones.  Extension
stops at ``min_bytes``, so suffixes that are still together then share that much.

No task could sort the suffixes of a whole corpus, so the texts are dealt out first:

1. Rows with equal texts are one text, which belongs to the smallest id.
2. Every window of ``min_bytes`` bytes has a key, the smallest hash of the 16-byte
   strings inside it.  Neighbouring windows mostly share their key and travel as
   one piece of text.  Equal windows have equal keys.
3. Keys alone are compared first.  Pieces are cut only where another document has
   the key too, and go to the partition of their key.
4. Each partition collapses equal pieces, sorts the suffixes of the others in blocks
   and finds the shared windows.

A key that very many pieces have (around a passage that a third of all documents
quote) is left out of step 3; its windows travel singly, each under a hash of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.texts import broadcast_if_under, id_and_text, in_slices, mix, text_bytes
from haplospark.session import stage

MIN_BYTES = 50
GRAM = 16
# Text that a task works on at a time, and the most windows in a piece.
SLICE_BYTES = 4 << 20
PIECE_WINDOWS = 256
# Bytes of text whose keys share a partition.
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 32
# Bytes whose suffixes are sorted together; only a key with more text than that makes a larger block.
POSITION_BITS = 21
# A key is frequent if it has this many pieces and this share of all; at most 1 / FREQUENT_SHARE keys are.
FREQUENT_PIECES = 5000
FREQUENT_SHARE = 1e-6
# Keys that a task compares at a time.
KEY_CHUNK = 8 << 20

SEPARATOR = 0xFF  # occurs in no UTF-8 text
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)


# ---- suffixes of one block ----

def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, ordered by their first ``depth`` bytes."""
    n = len(text)
    packed = n <= 1 << POSITION_BITS  # two ranks and a position fit into one number
    bits = POSITION_BITS if packed else 31
    place = np.arange(n)
    known = min(5, depth)
    padded = np.concatenate([text, np.zeros(known, np.uint8)])
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = key << 8 | padded[i:i + n]
    while True:
        if packed:
            key = np.sort(key << bits | place)
            order = key & (1 << bits) - 1
            key >>= bits
        else:
            order = np.argsort(key)
            key = key[order]
        if known == depth:
            return order
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        step = min(known, depth - known)
        later = np.zeros(n, np.int64)
        later[:max(n - step, 0)] = rank[step:]
        key = rank << bits | later
        known += step


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Marks each suffix in ``order`` that shares fewer than ``length`` bytes with the one before it.

    Starts from the intervals of suffixes with equal first bytes.  In each round
    the intervals of strings of one length are extended to the left by every byte
    that precedes them: two neighbouring occurrences of a byte in the transform part
    where a border lies between them.  Borders are thus found in order of the length
    of the common prefix; the search ends at ``length``, or when a round finds none.
    """
    transform = text[order - 1]
    before = np.argsort(transform, kind="stable")  # where each suffix without its first byte stands
    first = transform[before]
    border = np.append(True, first[1:] != first[:-1])
    found, together = np.flatnonzero(border), np.flatnonzero(~border)
    low, high = before[together - 1], before[together]
    # Where the two occurrences are neighbours, only the border between them matters.
    close = high - low == 1
    after = np.full(len(text), -1)
    after[high[close]] = together[close]
    together, low, high = together[~close], low[~close], high[~close]
    for _ in range(length - 1):
        passed = np.zeros(len(text), np.int32)
        passed[found] = 1
        np.cumsum(passed, out=passed)
        parted = passed[low] != passed[high]
        found = after[found]
        found = np.concatenate([found[found >= 0], together[parted]])
        if not len(found):
            break
        border[found] = True
        together, low, high = together[~parted], low[~parted], high[~parted]
    return border


def repeated_windows(text: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Start positions whose next ``length`` bytes also start at a position with a smaller ``owner``.

    ``text`` ends with a SEPARATOR, and no string with a SEPARATOR counts.
    """
    order = suffix_order(text, length)
    border = shared_prefixes(text, order, length)
    starts = np.flatnonzero(border)
    mine = owner[order]
    least = np.minimum.reduceat(mine, starts)[np.cumsum(border) - 1]
    repeated = np.zeros(len(text), bool)
    repeated[order] = mine > least
    # Positions with a separator, or the end, in their window.
    bars = np.cumsum(np.concatenate([[0], text == SEPARATOR, np.ones(length, np.int64)]))
    return repeated & (bars[length:length + len(text)] == bars[:len(text)])


# ---- windows of many texts ----

@dataclass
class Slice:
    """Texts, or parts of long ones, joined to one buffer."""
    data: np.ndarray
    start: np.ndarray  # of each part in the buffer
    end: np.ndarray
    base: np.ndarray   # of each part in its text
    row: np.ndarray    # which row of the batch it comes from


def in_buffers(texts: list[bytes], length: int) -> Iterator[Slice]:
    """All windows of ``length`` bytes, each in one part; parts of a long text overlap."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        for base in range(0, max(len(text) - length + 1, 0), SLICE_BYTES):
            part = text[base:base + SLICE_BYTES + length - 1]
            if size + len(part) > SLICE_BYTES and parts:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((part, base, row))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> Slice:
    end = np.cumsum([len(p[0]) for p in parts])
    start = np.concatenate([[0], end[:-1]])
    return Slice(np.frombuffer(b"".join(p[0] for p in parts), np.uint8), start, end,
                 np.array([p[1] for p in parts]), np.array([p[2] for p in parts]))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    values = words[:-8] * _ODD
    values += words[8:] * _ODD_2
    values ^= values >> np.uint64(32)
    values *= _ODD
    return values


@dataclass
class Pieces:
    """Runs of neighbouring windows with one key."""
    start: np.ndarray    # of the first window in the buffer
    windows: np.ndarray
    key: np.ndarray
    part: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Pieces:
        return Pieces(self.start[which], self.windows[which], self.key[which], self.part[which])

    def __add__(self, other: Pieces) -> Pieces:
        return Pieces(*(np.concatenate([getattr(self, c), getattr(other, c)]) for c in ("start", "windows", "key", "part")))


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each item repeated ``counts`` times, and the number of each repetition."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def keyed_pieces(part: Slice, length: int) -> tuple[Pieces, np.ndarray]:
    """The pieces of a slice, and the hashes of all 16-byte strings in it."""
    hashes = _gram_hashes(part.data)
    low, width, wanted = hashes, 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    ends = part.end - length + 1  # behind the last window of each part
    breaks = np.concatenate([np.flatnonzero(low[1:] != low[:-1]) + 1, part.start, ends])
    breaks = np.unique(breaks[breaks < len(low)])
    windows = np.diff(np.append(breaks, len(low)))
    owner = np.searchsorted(part.start, breaks, "right") - 1
    whole = breaks < ends[owner]
    found = Pieces(breaks[whole], windows[whole], low[breaks[whole]], owner[whole])
    # Long runs, such as those of blanks, are cut into pieces of equal length.
    item, number = _repeat(-(-found.windows // PIECE_WINDOWS))
    pieces = found[item]
    pieces.start = pieces.start + number * PIECE_WINDOWS
    pieces.windows = np.minimum(pieces.windows - number * PIECE_WINDOWS, PIECE_WINDOWS)
    return pieces, hashes


def single_windows(pieces: Pieces, hashes: np.ndarray, length: int) -> Pieces:
    """Every window as a piece of its own, with a hash of all its bytes as key."""
    item, number = _repeat(pieces.windows)
    start = pieces.start[item] + number
    key = np.zeros(len(start), np.uint64)
    for offset in [*range(0, length - GRAM, GRAM), length - GRAM]:
        key = mix(key * _ODD + hashes[start + offset])
    return Pieces(start, np.ones(len(start), np.int64), key, pieces.part[item])


def _tags(key: np.ndarray) -> np.ndarray:
    return (mix(key) >> np.uint64(32)).astype(np.uint32)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _slices_of(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, starts)[1:]]


# ---- keys that several documents have ----

def _key_messages(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """The tags of all pieces, by bucket, with the texts they come from (doc_id, text_key, number of tags)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = _names(batch)
            for part in in_buffers(text_bytes(batch.column("text")), length):
                pieces, _ = keyed_pieces(part, length)
                tag = _tags(pieces.key)
                order = np.argsort((tag % buckets).astype(np.int32), kind="stable")
                tag, row = tag[order], part.row[pieces.part[order]]
                bucket = (tag % buckets).astype(np.int32)
                texts_at = _starts(bucket, row)
                holders = np.column_stack([names[row[texts_at]], np.diff(np.append(texts_at, len(row)))])
                at = _starts(bucket)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[at]), pa.array(_slices_of(tag, at), pa.binary()),
                     pa.array(_slices_of(holders, _starts(bucket[texts_at])), pa.binary())],
                    ["bucket", "tags", "holders"])

    return texts.mapInArrow(run, "bucket int, tags binary, holders binary")


def _names(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key")])


def _compared(tag: np.ndarray, holder: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each tag has holders with different ids or is ``known``; the distinct tags that do; all tags' counts."""
    order = np.argsort(tag)
    tags, ids = tag[order], holder[order, 0]
    starts = _starts(tags)
    if not len(starts):
        return np.zeros(0, bool), known, np.zeros((0, 2), np.int64)
    counts = np.diff(np.append(starts, len(tags)))
    shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    shared |= np.isin(tags[starts], known)
    out = np.empty(len(tag), bool)
    out[order] = np.repeat(shared, counts)
    return out, np.union1d(known, tags[starts][shared]), np.column_stack([tags[starts], counts])


def shared_keys(texts: DataFrame, length: int, buckets: int, frequent: int) -> DataFrame:
    """doc_id, text_key and tags (a list of packed arrays) of the keys that another document has too.

    One more row, with null for doc_id and text_key, lists the tags of ``frequent``
    or more pieces.
    """

    def rows(names: np.ndarray, tags: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(tags, pa.binary())],
                                          ["doc_id", "text_key", "tags"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint32)
        tag, holder = known, np.zeros((0, 2), np.int64)
        waiting, size = [], 0

        def settle() -> Iterator[pa.RecordBatch]:
            nonlocal known, tag, holder
            tag = np.concatenate([tag, *(t for t, _ in waiting)])
            holder = np.concatenate([holder, *(h for _, h in waiting)])
            shared, known, counts = _compared(tag, holder, known)
            mine, whose = tag[shared], holder[shared]
            order = np.lexsort((whose[:, 1], whose[:, 0]))
            mine, whose = mine[order], whose[order]
            starts = _starts(whose[:, 0], whose[:, 1])
            yield rows(whose[starts], _slices_of(mine, starts))
            many = counts[counts[:, 1] >= frequent, 0].astype(np.uint32)
            if len(many):
                yield pa.RecordBatch.from_pylist([{"doc_id": None, "text_key": None, "tags": many.tobytes()}],
                                                 pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()),
                                                            ("tags", pa.binary())]))
            tag, holder = tag[~shared], holder[~shared]  # later ones may share them

        for batch in batches:
            for tags, holders in zip(batch.column("tags").to_pylist(), batch.column("holders").to_pylist(), strict=True):
                held = np.frombuffer(holders, np.int64).reshape(-1, 3)
                waiting.append((np.frombuffer(tags, np.uint32), np.repeat(held[:, :2], held[:, 2], axis=0)))
                size += len(waiting[-1][0])
                if size >= KEY_CHUNK:
                    yield from settle()
                    waiting, size = [], 0
        yield from settle()

    return (_key_messages(texts, length, buckets).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(compare, "doc_id long, text_key long, tags binary")
            .groupBy("doc_id", "text_key").agg(F.collect_list("tags").alias("tags")))


# ---- pieces of text under shared keys ----

# A piece on its way: which of the message's texts it is from, where it starts there,
# its windows and tag; ``taken`` if a smaller id has the same piece, which then goes without its text.
_PIECE = np.dtype([("text", "<i4"), ("start", "<i4"), ("windows", "<i2"), ("taken", "?"), ("tag", "<u4")])
_COMPRESSOR = zstandard.ZstdCompressor(level=1)


def _strings(data: bytes | np.ndarray, size: np.ndarray) -> pa.LargeBinaryArray:
    """``data`` cut into byte strings of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _first_holders(strings: pa.LargeBinaryArray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct string, and whether its holder has the smallest id of all its holders."""
    number = strings.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    least = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, number, doc_id)
    return number, doc_id == least[number]


def _piece_messages(texts: DataFrame, length: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Pieces under shared keys, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = _names(batch)
            tags = [np.frombuffer(b"".join(t), np.uint32) for t in batch.column("tags").to_pylist()]
            wanted = np.repeat(np.arange(len(tags), dtype=np.uint64), list(map(len, tags))) << np.uint64(32)
            wanted |= np.concatenate([np.zeros(0, np.uint32), *tags])
            for part in in_buffers(text_bytes(batch.column("text")), length):
                pieces, hashes = keyed_pieces(part, length)
                tag = _tags(pieces.key)
                place = part.row[pieces.part].astype(np.uint64) << np.uint64(32)
                pieces, tag = (x[np.isin(place | tag, wanted)] for x in (pieces, tag))
                many = np.isin(tag, frequent)
                if many.any():
                    single = single_windows(pieces[many], hashes, length)
                    pieces, tag = pieces[~many] + single, np.concatenate([tag[~many], _tags(single.key)])
                yield from _packed(part, pieces, tag, names, length, buckets)

    return texts.mapInArrow(run, "bucket int, pieces binary, texts binary, data binary")


def _packed(part: Slice, pieces: Pieces, tag: np.ndarray, names: np.ndarray, length: int,
            buckets: int) -> Iterator[pa.RecordBatch]:
    order = np.argsort((tag % buckets).astype(np.int32), kind="stable")
    pieces, tag = pieces[order], tag[order]
    row = part.row[pieces.part]
    size = pieces.windows + length - 1
    item, number = _repeat(size)
    strings = _strings(part.data[pieces.start[item] + number], size)
    _, first = _first_holders(strings, names[row, 0])
    record = np.zeros(len(tag), _PIECE)
    record["start"] = pieces.start - part.start[pieces.part] + part.base[pieces.part]
    record["windows"], record["taken"], record["tag"] = pieces.windows, ~first, tag
    bucket = (tag % buckets).astype(np.int32)
    out = []
    starts = _starts(bucket)
    for i, j in zip(starts, [*starts[1:], len(tag)], strict=True):
        used, record["text"][i:j] = np.unique(row[i:j], return_inverse=True)
        kept = strings[i:j].filter(pa.array(first[i:j]))
        data = _COMPRESSOR.compress(b"".join(kept.to_pylist()))
        out.append((bucket[i], record[i:j].tobytes(), names[used].tobytes(), data))
    if out:
        columns = list(zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                         ["bucket", "pieces", "texts", "data"])


def _blocks(tag: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of pieces, sorted by tag, whose texts fit into a block; a tag's pieces stay together."""
    bounds = np.append(_starts(tag), len(tag))
    total = np.concatenate([[0], np.cumsum(size)])[bounds]
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(total, total[i] + (1 << POSITION_BITS), "right")) - 1)
        yield int(bounds[i]), int(bounds[j])
        i = j


def repeated_ranges(data: np.ndarray, start: np.ndarray, size: np.ndarray, tag: np.ndarray, doc_id: np.ndarray,
                    length: int) -> np.ndarray:
    """Rows (string, from, to): bytes in windows that a string of a smaller doc_id has too.

    The strings lie in ``data``; those with equal windows have equal tags, so a
    string that has its tag alone is not searched.
    """
    order = np.argsort(tag, kind="stable")
    together = np.diff(np.append(_starts(tag[order]), len(tag)))
    order = order[np.repeat(together > 1, together)]
    found = [np.zeros((0, 3), np.int64)]
    for i, j in _blocks(tag[order], size[order] + 1):
        mine = order[i:j]
        item, number = _repeat(size[mine] + 1)
        last = number == size[mine][item]
        text = data[start[mine][item] + number - last]
        text[last] = SEPARATOR
        flags = np.concatenate([[False], repeated_windows(text, doc_id[mine][item], length), [False]])
        begin, end = np.flatnonzero(flags[1:] & ~flags[:-1]), np.flatnonzero(~flags[1:] & flags[:-1])
        found.append(np.column_stack([mine[item[begin]], number[begin], number[end - 1] + length]))
    return np.concatenate(found)


def _texts(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``names``, sorted, and which of them each row is."""
    order = np.lexsort((names[:, 1], names[:, 0]))
    starts = _starts(names[order, 0], names[order, 1])
    group = np.empty(len(names), np.int64)
    group[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(names))))
    return names[order[starts]], group


def united(spans: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans (start, end) of each group as one, sorted by group and start."""
    order = np.lexsort((spans[:, 0], group))
    spans, group = spans[order], group[order]
    if not len(spans):
        return spans, group
    # With each group shifted behind the one before, one running maximum serves all.
    shift = group * (int(spans.max()) + 2)
    reach = np.maximum.accumulate(spans[:, 1] + shift)
    starts = np.flatnonzero(np.append(True, spans[1:, 0] + shift[1:] > reach[:-1]))
    ends = np.append(starts[1:], len(spans)) - 1
    return np.column_stack([spans[starts, 0], (reach - shift)[ends]]), group[starts]


def _span_rows(names: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    """One row per text with its spans, packed as 64-bit pairs."""
    texts, group = _texts(names)
    spans, group = united(spans, group)
    return pa.RecordBatch.from_arrays([pa.array(texts[:, 0]), pa.array(texts[:, 1]),
                                       pa.array(_slices_of(spans, _starts(group)), pa.binary())],
                                      ["doc_id", "text_key", "spans"])


def repeated_spans(texts: DataFrame, length: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """doc_id, text_key and spans of the bytes to remove from texts that have ``tags`` of shared keys."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, names, data = [np.zeros(0, _PIECE)], [np.zeros((0, 2), np.int64)], []
        for batch in batches:
            for record, holders, text in zip(*(batch.column(c).to_pylist() for c in ("pieces", "texts", "data")), strict=True):
                records.append(np.frombuffer(record, _PIECE))
                names.append(np.frombuffer(holders, np.int64).reshape(-1, 2)[records[-1]["text"]])
                data.append(zstandard.decompress(text))
        record, names, data = np.concatenate(records), np.concatenate(names), b"".join(data)
        at = record["start"].astype(np.int64)
        size = record["windows"].astype(np.int64) + length - 1

        sent = np.flatnonzero(~record["taken"])
        string, first = _first_holders(_strings(data, size[sent]), names[sent, 0])
        whole = np.concatenate([np.flatnonzero(record["taken"]), sent[~first]])
        holder = np.flatnonzero(first)
        one = np.zeros(string.max(initial=-1) + 1, np.int64)
        one[string[holder]] = holder
        ranges = repeated_ranges(np.frombuffer(data, np.uint8), (np.cumsum(size[sent]) - size[sent])[one], size[sent[one]],
                                 record["tag"][sent[one]], names[sent[one], 0], length)
        # What was found in a string holds for all pieces of the smallest id that has it.
        ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
        count = np.bincount(ranges[:, 0], minlength=len(one))
        item, number = _repeat(count[string[holder]])
        found = ranges[(np.cumsum(count) - count)[string[holder[item]]] + number, 1:]
        mine = sent[holder[item]]
        yield _span_rows(names[np.concatenate([whole, mine])],
                         np.concatenate([np.column_stack([at[whole], at[whole] + size[whole]]), at[mine, None] + found]))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(b"".join(s), np.int64).reshape(-1, 2) for s in batch.column("parts").to_pylist()]
            names = np.repeat(_names(batch), list(map(len, parts)), axis=0)
            yield _span_rows(names, np.concatenate([np.zeros((0, 2), np.int64), *parts]))

    schema = "doc_id long, text_key long, spans binary"
    return (_piece_messages(texts, length, buckets, frequent).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(judge, schema).groupBy("doc_id", "text_key").agg(F.collect_list("spans").alias("parts"))
            .mapInArrow(unite, schema))


# ---- whole corpora ----

def without_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (start, end of each removed run) and kept (the other bytes).

    Texts are UTF-8 bytes, so a span may start or end inside a character.  A byte is
    removed if it lies in a string of ``min_bytes`` bytes that also starts in a
    document with a smaller id, whatever else is removed.  Null and empty texts have
    no bytes.  Rows that share an id count as one document, and a missing id as the
    smallest.  Other columns are ignored.
    """
    if min_bytes < GRAM:
        raise ValueError(f"min_bytes must be at least {GRAM}")
    texts = id_and_text(docs, F.xxhash64("text").alias("text_key"),
                        F.xxhash64(F.lit(1), "text").alias("text_key_2"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    texts = texts.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.lit(-1 << 63)))
    copied = broadcast_if_under(stage(
        texts.filter(F.col("n_bytes") >= min_bytes).groupBy("text_key", "text_key_2")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
        .filter("first_id < last_id").select("text_key", "text_key_2", "first_id")))
    texts = (texts.join(copied, ["text_key", "text_key_2"], "left")
             .withColumn("is_copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))))
    judged = texts.filter((F.col("n_bytes") >= min_bytes) & ~F.col("is_copy")).select("doc_id", "text_key", "text")

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, total // BUCKET_BYTES)
    pieces = total / ((min_bytes - GRAM + 2) / 2)
    keys = stage(shared_keys(judged, min_bytes, buckets, int(max(FREQUENT_PIECES, FREQUENT_SHARE * pieces))))
    listed = keys.filter("text_key IS NULL").first()
    frequent = np.unique(np.frombuffer(b"".join(listed.tags), np.uint32)) if listed else np.zeros(0, np.uint32)
    # The lists of keys grow with the texts, so this join shuffles both at every size.
    keyed = judged.join(keys.filter("text_key IS NOT NULL").hint("merge"), ["doc_id", "text_key"])
    spans = stage(repeated_spans(keyed, min_bytes, buckets, frequent))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            removed, kept = [], []
            for text, packed, is_copy in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist(),
                                             batch.column("is_copy").to_pylist(), strict=True):
                ranges = [[0, len(text)]] if is_copy else np.frombuffer(packed or b"", np.int64).reshape(-1, 2).tolist()
                ends = [0, *(end for _, end in ranges)]
                kept.append(b"".join(text[i:j] for i, j in zip(ends, [*(start for start, _ in ranges), len(text)], strict=True)))
                removed.append([{"start": i, "end": j} for i, j in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column("given_id"), batch.column("n_bytes"),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(broadcast_if_under(spans), ["doc_id", "text_key"], "left")
            .select("given_id", "n_bytes", "text", "is_copy", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
