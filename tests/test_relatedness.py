"""The closest panel person of each target person, against a count over all pairs."""

from __future__ import annotations

import random

import pytest

from haplospark.operators import relatedness
from haplospark.sources.phased import line_heads

LINES = "file string, ord long, line string"


@pytest.mark.parametrize("block", [256, 3])
def test_closest_persons_match_all_pairs(spark, monkeypatch, block):
    """Made-up cohorts with a shared person, missing calls, short and repeated lines, and a person without calls."""
    monkeypatch.setattr(relatedness, "BLOCK_PERSONS", block)
    monkeypatch.setattr(relatedness, "BLOCK_MARKERS", 16)
    monkeypatch.setattr(relatedness, "HELD_PAIRS", 2)
    rng = random.Random(8)
    n_target, n_panel = 5, 8
    tables, lines = {"t": {}, "p": {}}, {"t": [], "p": []}
    for i in range(60):
        panel = [rng.choice("AAGG0") for _ in range(2 * n_panel)]
        target = [rng.choice("AAG?") for _ in range(2 * n_target)]
        target[2:4] = panel[11], panel[10]  # target person 1 is panel person 5, with exchanged copies
        target[8:] = "00"
        for name, calls in (("t", target), ("p", panel)):
            calls = calls[:len(calls) - 2 * (i % 9 == 4)]
            if i % 13 != (5 if name == "t" else 6):
                tables[name][i] = calls
                lines[name].append((f"{name}_chr{i % 3}.bgl.phased", i, f"M chr1:{i}:A:G " + " ".join(calls)))
                if i % 10 == 0:
                    lines[name].append((f"{name}_chr{i % 3}.bgl.phased", 100 + i, f"M chr1:{i}:A:G " + "G " * 9 + "G"))
    lines["p"].append(("p_chr6.bgl.phased", 900, "M HLA_A_01:01 T A"))

    def genotype(calls, person):
        pair = calls[2 * person:2 * person + 2]
        return pair.count("G") if len(pair) == 2 and set(pair) <= {"A", "G"} else None

    expected = []
    for t in range(n_target):
        shares = []
        for p in range(n_panel):
            both = [(genotype(tables["t"][i], t), genotype(tables["p"][i], p)) for i in tables["t"].keys() & tables["p"].keys()]
            both = [(a, b) for a, b in both if a is not None and b is not None]
            if both:
                same = sum(a == b for a, b in both)
                shares.append((-same / len(both), p, len(both), same))
        if shares:
            share, p, n, same = min(shares)
            expected.append((t, p, n, same, -share))
    heads = [line_heads(spark.createDataFrame(lines[name], LINES).repartition(3)) for name in ("t", "p")]
    found = relatedness.closest_persons(*heads, n_target, n_panel).collect()
    assert sorted(map(tuple, found)) == expected
    assert len(expected) == 4 and expected[1][1] == 5 and expected[1][4] == 1.0
