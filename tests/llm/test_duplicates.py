"""Duplicate search over small made-up documents, compared with brute-force versions."""

from __future__ import annotations

import hashlib
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest

from haplospark.llm import digest_index, line_dedup, near_dedup, substring_dedup
from haplospark.llm.components import connected_components

SCHEMA = "doc_id long, text string, removed int"  # the extra column clashes with a name used inside


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: originals, near copies, exact copies, shared lines and passages, odd rows."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = prose(rng, rng.randint(60, 260))
        texts.append(" ".join(words))
        for edits in (1, 3, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    line, passage = " ".join(prose(rng, 9)), " ".join(prose(rng, 55))
    for i in range(7):
        words = prose(rng, 80)
        texts.append(" ".join(words[:40]) + f"\n {line.upper() if i % 2 else line}\t\n" + " ".join(words[40:]))
        words = prose(rng, 90)
        texts.append(" ".join(words[:31 + i] + [passage] + words[31 + i:]))
    texts += [texts[0]] * 9 + [None, "", " \n ", "one two", "ONE two", "längere Zeile über zwanzig\n" * 3]
    rng.shuffle(texts)
    return [(i, text, i) for i, text in enumerate(texts)]


def sets(rows):
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        yield doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, rows):
    known = dict(sets(rows))
    root = {d: d for d in known}
    for _ in known:
        for a in known:
            for b in known:
                if known[a] and known[b] and 100 * len(known[a] & known[b]) >= 85 * len(known[a] | known[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(s), root[d], root[d] == d) for d, s in known.items()}


def test_blocks_of_a_large_group_give_the_same_components(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_sketch_fills_and_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 5, 2000):
        both = rng.integers(0, 2**63, size, dtype=np.uint64)
        assert near_dedup.similarity_sketch(both, 210).max() < np.iinfo(np.uint64).max
    a, b = (np.concatenate([both, rng.integers(0, 2**63, 500, dtype=np.uint64)]) for _ in range(2))
    equal = (near_dedup.similarity_sketch(a, 2048) == near_dedup.similarity_sketch(b, 2048)).mean()
    assert abs(equal - 2000 / 3000) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_digest_index_keeps_the_largest_id(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    digests = digest_index.text_digests(spark.createDataFrame(rows, SCHEMA))
    index = digest_index.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=3)
    digest_index.add_newest_first(index, digests)
    found = index.matches(digests).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found} == {
        (d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for d in g}
    later = digest_index.text_digests(spark.createDataFrame([(900, rows[0][1], 0), (901, "new text", 0)], SCHEMA))
    index.add(later)
    assert index.entries().count() == len(groups) + 1
    spark.sql(f"DROP TABLE {index.table}")


def test_repeated_lines_match_brute_force(spark, rows):
    def key(line):
        found = line.strip(" \t\n\v\f\r").encode().lower().decode()
        return found if len(found) >= 20 else None

    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text, extra in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept), extra)
    found = line_dedup.with_lines_dropped(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped, r.removed) for r in found} == expected


def test_a_line_in_most_documents_crosses_partitions(spark):
    rows = [(i, "the very same line in every document\nown " + str(i), 0) for i in range(4000)]
    found = line_dedup.with_lines_dropped(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert [r.doc_id for r in found.where("n_dropped = 0").collect()] == [3999]


def test_shared_passages_are_cut_from_all_documents_but_one(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    windows = defaultdict(set)
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        for i in range(len(words) - 49):
            windows[tuple(words[i:i + 50])].add(doc_id)
    due = set().union(*(held - {min(held)} for held in windows.values()))
    passages = substring_dedup.repeated_passages(docs).collect()
    assert due <= {r.doc_id for r in passages}
    texts = {d: t for d, t, _ in rows}
    rest = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs).collect()}
    for r in passages:
        cut = texts[r.doc_id][r.start_char:r.start_char + r.n_chars]
        assert len(cut.split()) == r.n_words and cut not in rest[r.doc_id].text
    untouched = texts.keys() - {r.doc_id for r in passages}
    assert all(rest[d].text == texts[d] and rest[d].removed == d for d in untouched)


def passage_rest(spark, texts):
    """What is left of each text, by its place in the list."""
    docs = spark.createDataFrame([(i, " ".join(words), i) for i, words in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.text.split() for r in substring_dedup.drop_repeated_passages(docs).collect()}


def test_no_word_of_a_shared_passage_is_left_in_a_later_document(spark):
    rng = random.Random(11)
    texts, own = [], []
    for n in [24, 30] + [50] * 20 + [120, 300]:
        passage = prose(rng, n)
        for _ in range(3):
            before, after = prose(rng, rng.randint(0, 70)), prose(rng, rng.randint(0, 70))
            own.append(before + after)
            texts.append(before + passage + after)
    assert passage_rest(spark, texts) == {i: words if i % 3 == 0 else own[i] for i, words in enumerate(texts)}


def test_passages_that_differ_in_a_few_words_are_cut_whole(spark):
    rng = random.Random(12)
    texts, own = [], []
    for n, changes in [(60, (30,)), (60, (12,)), (100, (30, 64)), (150, (40, 75, 110)), (200, (40, 80, 120, 160))] * 4:
        passage = prose(rng, n)
        changed = ["changed" if i in changes else word for i, word in enumerate(passage)]
        for words in (passage, changed):
            before, after = prose(rng, 40), prose(rng, 40)
            own.append(before + after)
            texts.append(before + words + after)
    assert passage_rest(spark, texts) == {i: own[i] if i % 2 else words for i, words in enumerate(texts)}


def test_passages_of_one_cluster_name_the_document_that_keeps_it(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT_PLACES", 3)
    rng = random.Random(14)
    first, second = prose(rng, 40), prose(rng, 40)
    # 0 holds one half, 1 both, and the rest only the other half: they agree with 1, which loses the half it has from 0.
    texts = [prose(rng, 30) + first, first + second] + [prose(rng, 9) + second + prose(rng, i) for i in range(6)]
    docs = spark.createDataFrame([(i, " ".join(words), i) for i, words in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.keep_doc_id, r.n_words) for r in substring_dedup.repeated_passages(docs).collect()}
    assert found == {1: (0, 40)} | {i: (1, 40) for i in range(2, 8)}


def test_window_leaders_cover_what_all_pairs_share():
    rng = np.random.default_rng(3)
    width, anchor = 2 * substring_dedup.AROUND + substring_dedup.ANCHOR_WORDS, substring_dedup.AROUND
    around = np.repeat(rng.integers(1, 2**32, (6, width), dtype=np.uint32), 50, axis=0)
    changed = rng.random(around.shape) < 0.04
    changed[:, anchor:anchor + substring_dedup.ANCHOR_WORDS] = False
    around[changed] = rng.integers(1, 2**32, changed.sum(), dtype=np.uint32)
    group, ids = np.repeat(np.arange(6), 50), rng.permutation(300)
    link, _, left, right = substring_dedup.best_links(group, ids, around)
    near = substring_dedup.PASSAGE_WORDS - substring_dedup.ANCHOR_WORDS
    for row in range(300):
        reach = [0, 0]
        for other in np.flatnonzero((group == group[row]) & (ids < ids[row])):
            differ = np.concatenate([[True], around[row] != around[other], [True]])
            back, ahead = differ[anchor::-1].argmax(), differ[anchor + 1:].argmax()
            if back + ahead >= substring_dedup.PASSAGE_WORDS:
                reach = [max(reach[0], back), max(reach[1], ahead)]
        assert (link[row] >= 0) == (max(reach) > 0)
        # Further words are found at the next anchors.
        assert left[row] >= min(reach[0], near) and right[row] >= min(reach[1], near + substring_dedup.ANCHOR_WORDS)


@pytest.mark.parametrize("block", [1000, 3])
def test_passages_behind_a_common_opening_are_compared_with_each_other(spark, monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_PLACES", block)
    rng = random.Random(13)
    opening = prose(rng, 14)
    endings = [prose(rng, 16) for _ in range(20)]
    texts = [opening + endings[i % 20] + prose(rng, 30) for i in range(40)]
    assert passage_rest(spark, texts) == {i: words[30:] if i >= 20 else words for i, words in enumerate(texts)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(none).isEmpty()
    assert line_dedup.with_lines_dropped(none).isEmpty()
    assert substring_dedup.drop_repeated_passages(none).isEmpty()


def test_rows_without_an_id(spark):
    rows = [(None, "a b c d e f", 0), (None, "other words are in this one", 0), (4, "a b c d e f", 0), (4, "a b c d e f", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()), key=str)
    assert found == [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True)]
    assert line_dedup.with_lines_dropped(docs).count() == 4
    assert substring_dedup.drop_repeated_passages(docs).count() == 4
