"""Marker lines turned into haplotype vectors, against a plain transpose."""

from __future__ import annotations

import random

from haplospark.operators import tiles


def test_tiles_give_the_plain_transpose(spark, monkeypatch):
    """Made-up lines: missing calls, other letters, multi-letter alleles, short lines, features without a line."""
    monkeypatch.setattr(tiles, "TILE_HAPLOTYPES", 7)
    monkeypatch.setattr(tiles, "TILE_MARKERS", 4)
    rng, width = random.Random(2), 30
    rows, expected = [], {}
    for gene, n in (("g1", 25), ("g2", 3)):
        for i in range(n):
            ref, alt = ("A", "G") if i % 3 else ("T", "TA")
            tokens = [rng.choice([ref, alt, "0", "?", "C"]) for _ in range(width - (i % 5 == 0) * rng.randint(1, 9))]
            body = None if i % 11 == 3 else " ".join(["M", f"m{i}", *tokens, *["A"] * (i % 7 == 1)])
            rows.append((gene, i, ref, alt, body))
            for hap in range(width):
                token = tokens[hap] if body and hap < len(tokens) else None
                expected.setdefault((gene, hap), []).append({ref: 0, alt: 1}.get(token))
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, "gene string, feature_idx int, ref string, alt string, body string").repartition(3)
    found = tiles.haplotype_vectors(lines, width).collect()
    assert {(r.gene, r.hap): r.x for r in found} == expected and len(found) == len(expected)


def test_blocks_of_many_features_hold_a_bounded_number_of_calls(spark, monkeypatch):
    """Made-up lines of 40 features and 30 haplotypes: blocks of 3 haplotypes give every vector, in order."""
    monkeypatch.setattr(tiles, "BLOCK_CALLS", 120)
    tokens = [["AG"[(i * hap) % 3 == 1] for hap in range(30)] for i in range(40)]
    lines = spark.createDataFrame([("g", i, "A", "G", " ".join(["M", f"m{i}", *t])) for i, t in enumerate(tokens)],
                                  "gene string, feature_idx int, ref string, alt string, body string")
    assert {r.block: len(r.calls) for r in tiles._tiles(lines.coalesce(1), 30, tiles.block_height(40)).collect()} \
        == dict.fromkeys(range(10), 120)
    found = tiles.haplotype_vectors(lines, 30).collect()
    assert {r.hap: r.x for r in found} == {hap: [int(t[hap] == "G") for t in tokens] for hap in range(30)}
