"""Longest matches around a gene, against a walk over every pair of haplotypes."""

from __future__ import annotations

import random

import pytest

from haplospark.operators import haplotype_matches
from haplospark.sources.phased import line_heads

LINES = "file string, ord long, line string"


def walk(a, b, order):
    n = 0
    for m in order:
        if a[m] in "AG" and b[m] in "AG":
            if a[m] != b[m]:
                break
            n += 1
    return n


@pytest.mark.parametrize("block", [256, 4])
def test_matches_equal_a_walk_over_all_pairs(spark, monkeypatch, block):
    """Made-up haplotypes with missing calls, repeated lines, two markers at one position, and a gene beyond all markers."""
    monkeypatch.setattr(haplotype_matches, "BLOCK_HAPLOTYPES", block)
    rng = random.Random(5)
    n_target, n_panel, n = 6, 10, 40
    panel = [[rng.choice("AAGG0") for _ in range(n)] for _ in range(n_panel)]
    target = [[c if rng.random() < 0.93 else "G" for c in panel[rng.randrange(n_panel)]] for _ in range(n_target)]
    target[5] = ["?"] * n
    positions = [10 * (i - (i == 21)) for i in range(n)]
    names = [f"chr6:{p}:A:G" if i != 21 else f"6:{p}:A:G" for i, p in enumerate(positions)]
    lines = {"p": [], "t": []}
    for i, name in enumerate(names):
        for side, haps in (("p", panel), ("t", target)):
            place = i if side == "p" else n - i  # the target's lines lie in another order
            lines[side].append((f"{side}_chr6", place, f"M {name} " + " ".join(h[i] for h in haps)))
        if i % 7 == 0:
            lines["p"].append(("p_chr6", 100 + i, f"M {name} " + " ".join("G" * n_panel)))
    lines["p"].append(("p_chr6", 300, "M chr6:55:A:G " + " ".join("A" * n_panel)))
    heads = {side: line_heads(spark.createDataFrame(rows, LINES).repartition(3)) for side, rows in lines.items()}
    anchors = {"X": 200, "Y": 5000, "Z": -1}
    labels = {"X": {h: "ab"[h % 2] for h in range(n_panel)}, "Y": {h: "c" for h in range(2, 8)}, "Z": {h: "def"[h % 3] for h in range(4)}}

    expected = set()
    for gene, anchor in anchors.items():
        down = [i for i in reversed(range(n)) if positions[i] <= anchor]
        up = [i for i in range(n) if positions[i] > anchor]
        for t in range(n_target):
            found = sorted((-walk(target[t], panel[p], down) - walk(target[t], panel[p], up), p, allele)
                           for p, allele in labels[gene].items())
            less, hap, allele = found[0]
            other = [-f[0] for f in found if f[2] != allele]
            if less:
                expected.add((gene, t, hap, allele, -less, max(other) if other else None))

    label_rows = [(g, h, a) for g, of_gene in labels.items() for h, a in of_gene.items()]
    found = haplotype_matches.longest_matches(
        heads["t"], heads["p"], n_target, n_panel, spark.createDataFrame(label_rows, "gene string, hap long, allele string"),
        spark.createDataFrame(list(anchors.items()), "gene string, anchor long")).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
