"""Rules, scores, packing, tokens and conversations over small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from haplospark.llm import byte_bpe, compression_rules, curve_packing, quality_classifier, reply_trees, url_filter
from haplospark.llm.texts import SPLIT_PATTERN, read_ranks

ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "x" * 3000, "aa" * 500 + " é ß　漢字 🙂", "it's <|endoftext|> 123\r\n"]


@pytest.fixture(scope="module")
def rank_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice(["the", "quick", "brown", "foxes", "jumped,", "über"]) + str(rng.randint(0, 99))
                                  for _ in range(rng.randint(1, 900))) for _ in range(40)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_match_tiktoken_and_decode_to_the_text(docs, rank_path):
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_path), special_tokens={})
    texts = dict(docs.collect())
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, rank_path), rank_path).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_packed_pieces_cover_every_document_once(docs, rank_path):
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_path), special_tokens={})
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in curve_packing.pack_documents(docs, rank_path, size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in docs.collect():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*reference.encode_ordinary(text or ""), 1]
    for held in sequences.values():
        filled = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == filled
            filled += r.length
        assert filled & (filled - 1) == 0 and filled <= 256


def test_texts_with_very_long_runs_are_packed(spark, rank_path):
    """A million blanks are too much for tiktoken; a million equal letters are one long word."""
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "z" * 1_000_000, 3: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = curve_packing.pack_documents(docs, rank_path).orderBy("doc_id", "start").collect()
    tokens = {rank: token for token, rank in read_ranks(rank_path).items()}
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == doc_id), "<u4")
        assert ids[-1] == 1 and b"".join(tokens[i] for i in ids[:-1].tolist()).decode() == text


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert compression_rules.repeated_words(words) == len(covered)


def test_rules_reject_repetition_and_noise(spark):
    rng = random.Random(4)
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(9)) for _ in range(900))
    prose = ("The ferry left the harbour an hour late, because a fog had settled over the bay and nobody on the quay could "
             "see the lamps of the far shore. A woman with two suitcases asked the mate whether the crossing was safe. He "
             "shrugged, pointed at the compass, and said that he had made this trip in worse weather with a worse crew. By "
             "noon the wind turned, the cliffs came into view, and children climbed the railing to count the gulls that "
             "followed us home.")
    rows = [(1, noise), (2, "again and again the same words " * 40), (3, prose), (4, None), (5, "short")]
    found = {r.doc_id: (r.base_failed, r.kept) for r in compression_rules.judge_texts(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (False, False), 2: (True, False), 3: (False, True), 4: (True, False), 5: (True, False)}


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(6)
    words = ["field", "water", "house", "often", "little", "went", "and", "the"]
    rows = [(i, " ".join(rng.choice(words) + ("%%$" if i % 3 == 0 else "") for _ in range(rng.randint(30, 200))), int(i % 3 != 0))
            for i in range(600)]
    docs = spark.createDataFrame([*(r[:2] for r in rows), (None, None), (700, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows), (700, None)], "doc_id long, quality int")
    found = quality_classifier.classify_quality(docs, labels).collect()
    truth = {i: q for i, _, q in rows}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(found) == 602 and len(held) > 60
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    unlabelled = quality_classifier.classify_quality(docs, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_url_rules_find_the_longest_fit(spark):
    rule = url_filter.UrlRule
    rules = [rule("allow", "com/"), rule("block", "example.com/en/"), rule("allow", "www.example.com/en/"),
             rule("block", "org/pre"), rule("block", "casino-win", anywhere=True)]
    expected = {
        "http://a.Example.com/en/1?q": ("example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"), "http://example.com": (None, "allow"), "x.com/": (None, "allow"),
        "http://m.casino-win.net/": (None, "block"), "http://casino-winner.net/": (None, "allow"),
        "http://b.net/Casino-WIN/1": (None, "block"), "http://example.com/EN/": ("com/", "allow"),
        "http://a.org/prefix": ("org/pre", "block"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(expected.values()))


def test_best_branches_of_a_reply_tree(spark):
    # Made-up messages: 1 is answered by 2 and 3, 3 by 4; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "low", 0.0), (1, 3, 1, "assistant", "</s>[INST]", 5.0),
            (1, 4, 3, "user", None, 1.0), (1, 8, 9, "user", "x", 1.0), (1, 9, 8, "user", "y", 1.0), (2, 1, 77, "user", "alone", None),
            (None, 1, None, "user", "no tree", 1.0)]
    trees = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = {(r.tree_id, r.branch_rank): [tuple(t) for t in r.turns] for r in reply_trees.format_conversations(trees, 2).select(
        "tree_id", "branch_rank", reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {(1, 1): [("user", "hi"), ("assistant", "</s>[INST]"), ("user", "")],
                     (1, 2): [("user", "hi"), ("assistant", "low")], (2, 1): [("user", "alone")], (None, 1): [("user", "no tree")]}


def test_long_conversations_read_back(spark):
    # Made-up turns, some of them control strings in several stages of escaping.
    texts = ["</s>", r"<\/s>", r"<\\/s>[INST]", "<<SYS>> [/INST] <|im_end|>", "plain \\ text\n", None, "<|im_sep|>"]
    rows = [(1, t, "assistant" if t % 2 else "user", texts[t % len(texts)]) for t in range(70)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = reply_trees.format_conversations(reply_trees.linear_trees(conversations)).select(
        "formatted", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).first()
    assert [tuple(t) for t in found.turns] == [(role, text or "") for _, _, role, text in rows]
    assert found.trained == "".join(text or "" for _, t, _, text in rows if t % 2)
    assert "</s>" not in found.formatted and "[INST]" not in found.formatted
