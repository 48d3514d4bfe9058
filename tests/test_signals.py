"""Stepwise selection of alleles, against plain searches for the highest likelihood.  All calls are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from haplospark.operators.association import haplotype_traits
from haplospark.operators.signals import independent_signals
from haplospark.sources.phased import line_heads

LINES = "file string, ord long, line string"


def best_fit(columns, cases):
    """Highest log-likelihood by a search along one coefficient after another; needs calls that no coefficient can separate."""
    beta = [0.0] * (len(columns) + 1)

    def value(i, b):
        trial = [*beta[:i], b, *beta[i + 1:]]
        total = 0.0
        for p, case in enumerate(cases):
            odds = trial[0] + sum(t * c[p] for t, c in zip(trial[1:], columns, strict=True))
            total -= math.log1p(math.exp(-odds if case else odds))
        return total

    for _ in range(40):
        for i in range(len(beta)):
            low, high = -30.0, 30.0
            while high - low > 1e-5:
                a, b = low + (high - low) / 3, high - (high - low) / 3
                low, high = (a, high) if value(i, a) < value(i, b) else (low, b)
            beta[i] = (low + high) / 2
    return value(0, beta[0])


@pytest.mark.parametrize("exchanged", [False, True])
def test_steps_match_a_plain_search(spark, exchanged):
    rng = random.Random(3)
    n = 60
    cause = [rng.choice("TAA") for _ in range(2 * n)]
    alleles = {"HLA_A_01:01": cause,
               "HLA_B_08:01": [c if rng.random() < 0.7 else rng.choice("TA") for c in cause],  # travels with the cause
               "HLA_B_07:02": [rng.choice("TAAA?") for _ in range(2 * n)],
               "HLA_C_01:02": ["A"] * (2 * n)}
    cases = [rng.random() < (0.15, 0.7, 0.95)[cause[2 * p:2 * p + 2].count("T")] for p in range(n)]
    marks = ["12"[c != exchanged] for c in cases for _ in range(2)]
    marks[0], marks[2:4] = "0", ["1", "2"]  # persons 0 and 1 have no trait
    rows = ["C gender " + " ".join(marks), *(f"M {a} " + " ".join(t) for a, t in alleles.items()),
            "M HLA_B_07:02 " + " ".join("T" * 2 * n), "M chr6:5:A:T " + " ".join("T" * 2 * n)]
    heads = line_heads(spark.createDataFrame([("p_chr6", i, r) for i, r in enumerate(rows)], LINES).repartition(3))
    found = independent_signals(heads, haplotype_traits(heads)).collect()

    copies = {a: [t[2 * p:2 * p + 2].count("T") for p in range(2, n)] for a, t in alleles.items()}
    chosen, expected = [], []
    while len(expected) < len(copies):
        before = best_fit([copies[a] for a in chosen], cases[2:])
        chi2, allele = max((2 * (best_fit([copies[a] for a in [*chosen, b]], cases[2:]) - before), b) for b in copies if b not in chosen)
        expected.append((allele, chi2))
        chosen.append(allele)
        if math.erfc(math.sqrt(chi2 / 2)) >= 0.01:
            break
    assert [(r["allele"], r["chi2"]) for r in found] == [(a, pytest.approx(c, abs=1e-5)) for a, c in expected]
    assert [r["selected"] for r in found] == [True] * (len(found) - 1) + [False] and len(found) >= 2


def test_separated_cases_and_a_tie(spark):
    """Both alleles tell cases from controls without fault; the first in byte order wins, and nothing is left to explain."""
    rows = ["C gender 2 2 2 2 1 1 1 1 1 1 2 2", "M HLA_B_01:01 T A T A A A A A A A A T", "M HLA_A_01:01 T A T A A A A A A A A T"]
    heads = line_heads(spark.createDataFrame([("p_chr6", i, r) for i, r in enumerate(rows)], LINES))
    first, second = independent_signals(heads, haplotype_traits(heads)).collect()
    assert tuple(first)[:2] == (1, "HLA_A_01:01") and first["chi2"] == pytest.approx(12 * math.log(2), abs=1e-6) and first["selected"]
    assert tuple(second)[:2] == (2, "HLA_B_01:01") and second["chi2"] == pytest.approx(0, abs=1e-6) and not second["selected"]
