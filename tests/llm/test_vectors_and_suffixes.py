"""Vector codes, clusters and shared byte strings, compared with brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from haplospark.llm import orchard_clusters, suffix_dedup, vector_codes

VECTORS = "vec_id long, label int, embedding array<double>, components string, code int"  # two names clash


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def vector_rows():
    """Made-up vectors: clusters, copies, ties, and odd rows that have to be dropped."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 8))
    rows = [(i, int(i % 3) if i % 7 else None, (middles[i % 5] + rng.normal(size=8) / 8).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(400)] + [(5, 0, rows[5][2])] * 3 + [(2000, 2, [0.0] * 8)]
    rows += [(3000, 1, None), (3001, 1, [1.0] * 7), (3002, None, [None] + [1.0] * 7), (3003, 1, [float("nan")] * 8),
             (3004, 1, [float("-inf")] + [0.0] * 7), (3005, 1, [])]
    return [(*row, "x", 0) for row in rows]


def kept(rows, scale):
    rows = [r for r in rows if r[2] is not None and len(r[2]) == 8 and all(x is not None and np.isfinite(x) for x in r[2])]
    return rows, np.floor(scale * np.array([r[2] for r in rows])).astype(np.int64)


def lloyd(points, entries, rounds):
    for left in range(rounds, -1, -1):
        away = ((points[:, None] - entries[None]) ** 2).sum(axis=-1)
        nearest = away.argmin(axis=1)
        if left:
            entries = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else e
                                for k, e in enumerate(entries)])
    return nearest, away.min(axis=1), entries


def test_vector_codes_match_lloyd_over_all_points(spark, vector_rows):
    rows, points = kept(vector_rows, 100)
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:6]
    parts = [lloyd(points[:, i:i + 4], points[first, i:i + 4], 4) for i in (0, 4)]
    table = spark.createDataFrame(vector_rows, VECTORS).repartition(3)
    coded, books = vector_codes.encode_vectors(table, parts=2, entries=6, rounds=4, scale=100, dimensions=8)
    assert np.array_equal(books, [p[2] for p in parts])
    expected = [(r[0], r[1], bytes([a, b]), int(x + y)) for r, a, b, x, y
                in zip(rows, parts[0][0], parts[1][0], parts[0][1], parts[1][1], strict=True)]
    assert sorted((str(r.label), r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == sorted(
        (str(label), i, code, error) for i, label, code, error in expected)
    by_label = defaultdict(int)
    for _, label, _, error in expected:
        by_label[label] += error
    found = vector_codes.with_label_error(coded, books).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == sorted(
        (i, code.hex(), error, by_label[label]) for i, label, code, error in expected)


def test_clusters_match_lloyd_over_all_centroids(spark, vector_rows):
    rows, points = kept(vector_rows, 50)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:9]
    nearest, away, centroids = lloyd(points, points[first], 3)
    table = spark.createDataFrame(vector_rows, VECTORS).repartition(3)
    assigned, found = orchard_clusters.cluster_vectors(table, clusters=9, rounds=3, scale=50, dimensions=8)
    assert np.array_equal(found, centroids)
    expected = sorted(zip([r[0] for r in rows], nearest.tolist(), away.tolist(), strict=True))
    assert sorted(map(tuple, assigned.collect())) == expected
    summed = orchard_clusters.with_inertia(assigned, found).collect()
    assert {(r.cluster, r.cluster_inertia, r.inertia) for r in summed} == {
        (int(c), int(away[nearest == c].sum()), int(away.sum())) for c in set(nearest)}


def test_vector_jobs_on_few_and_no_vectors(spark, vector_rows):
    for rows in (vector_rows[:2], []):
        table = spark.createDataFrame(rows, VECTORS)
        coded = vector_codes.encode_vectors(table, parts=2, dimensions=8)
        assert [r.error for r in vector_codes.with_label_error(*coded).collect()] == [0] * len(rows)
        clusters = orchard_clusters.cluster_vectors(table, dimensions=8)
        assert [r.distance for r in orchard_clusters.with_inertia(*clusters).collect()] == [0] * len(rows)


def without_strings(rows, length):
    """Every string of every text, looked up one by one."""
    ids = [-1 << 63 if r[0] is None else r[0] for r in rows]
    texts = [(r[1] or "").encode() for r in rows]
    first = {}
    for doc_id, text in zip(ids, texts, strict=True):
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(first.get(text[i:i + length], doc_id), doc_id)
    for row, doc_id, text in zip(rows, ids, texts, strict=True):
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc_id:
                gone[i + 1:i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        yield row[0], len(text), edges, bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)


@pytest.mark.parametrize("frequent", [5000, 3])
def test_repeated_strings_match_all_strings(spark, monkeypatch, frequent):
    """Also with keys that count as frequent, whose windows travel singly."""
    monkeypatch.setattr(suffix_dedup, "FREQUENT_PIECES", frequent)
    rng = random.Random(4)
    passages = [words(rng, 14) for _ in range(5)]
    texts = []
    for _ in range(90):
        text = words(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(passages)[rng.randint(0, 6):] + text[at:]
        texts.append(text)
    texts += texts[:5] + [None, "", "x" * 49, "x" * 50, "x" * 400, " " * 3000, "é" * 40, "é" * 60] + passages[:1] * 3
    rows = [(None if i == 3 else i, text, i) for i, text in enumerate(texts)] + [(7, texts[9], 0), (7, texts[7], 0)]
    found = suffix_dedup.without_repeated_strings(
        spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(5)).collect()
    assert sorted(((r.doc_id, r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in found), key=str) == sorted(
        without_strings(rows, 50), key=str)


def test_repeated_strings_in_very_long_texts(spark, monkeypatch):
    """Texts longer than what a task works on at a time, and an empty table."""
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 1000)
    rng = random.Random(5)
    shared = words(rng, 900)
    rows = [(1, words(rng, 300) + shared), (2, words(rng, 70) + shared + words(rng, 40)), (3, "z" * 5000), (4, "z" * 70)]
    schema = "doc_id long, text string"
    found = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in found) == sorted(
        without_strings(rows, 50))
    assert suffix_dedup.without_repeated_strings(spark.createDataFrame([], schema)).collect() == []


def test_suffix_order_of_blocks_beyond_the_packed_size(monkeypatch):
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[999::1000] = suffix_dedup.SEPARATOR
    small = suffix_dedup.repeated_windows(text, np.arange(3000) // 100, 9)
    monkeypatch.setattr(suffix_dedup, "POSITION_BITS", 4)
    assert np.array_equal(small, suffix_dedup.repeated_windows(text, np.arange(3000) // 100, 9))


def test_strings_without_another_of_their_key_are_not_sorted(monkeypatch):
    sorted_bytes = []
    search = suffix_dedup.repeated_windows
    monkeypatch.setattr(suffix_dedup, "repeated_windows",
                        lambda text, *rest: sorted_bytes.append(bytes(text)) or search(text, *rest))
    data = np.frombuffer(b"abcdefgh" + b"12345" + b"x2345", np.uint8)
    found = suffix_dedup.repeated_ranges(data, np.array([0, 8, 13]), np.array([8, 5, 5]), np.array([7, 9, 9]),
                                         np.array([1, 2, 3]), 4)
    assert found.tolist() == [[2, 1, 5]]
    assert sorted_bytes == [b"12345\xffx2345\xff"]
