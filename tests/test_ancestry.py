"""Principal components of a panel, against a decomposition of the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from haplospark.operators import ancestry
from haplospark.sources.phased import line_heads

LINES = "file string, ord long, line string"


def expected_scores(panel, target, k):
    """Scores and shares from a singular value decomposition; NaN is a missing dosage."""
    with np.errstate(all="ignore"):
        mean = np.array([np.nanmean(row) if np.isfinite(row).any() else np.nan for row in panel])
    keep = (mean > 0) & (mean < 2)
    mean = mean[keep, None]
    x, y = (np.nan_to_num((m[keep] - mean) / np.sqrt(2 * mean / 2 * (1 - mean / 2))) for m in (panel, target))
    weights, lengths, _ = np.linalg.svd(x, full_matrices=False)
    scores = [m.T @ weights[:, :k] for m in (x, y)]
    sign = np.where(scores[0][0] < 0, -1, 1)
    return scores[0] * sign, scores[1] * sign, lengths[:k] ** 2 / (x ** 2).sum()


@pytest.mark.parametrize("block, step", [(256, 64), (7, 4)])
def test_scores_match_a_whole_decomposition(spark, monkeypatch, block, step):
    """Two made-up populations, with missing calls, repeated lines, and markers that one cohort lacks or that do not vary."""
    monkeypatch.setattr(ancestry, "BLOCK_PERSONS", block)
    monkeypatch.setattr(ancestry, "BLOCK_MARKERS", 16)
    monkeypatch.setattr(ancestry, "HELD_PAIRS", 3)
    monkeypatch.setattr(ancestry, "STEP_COLUMNS", step)
    rng = np.random.default_rng(4)
    sizes, lines, dosages = {"p": 20, "t": 9}, {"p": [], "t": []}, {"p": [], "t": []}
    for i in range(150):
        rates = rng.uniform(0.05, 0.95, 2) if i != 8 else (0.0, 0.0)
        for name, n in sizes.items():
            calls = rng.random(2 * n) < np.repeat(np.where(np.arange(n) < n // 2, rates[0], rates[1]), 2)
            tokens = np.where(rng.random(2 * n) < 0.03, "?", np.where(calls, "G", "A"))
            pairs = tokens.reshape(-1, 2)
            dosages[name].append(np.where((pairs == "?").any(axis=1), np.nan, (pairs == "G").sum(axis=1)))
            lines[name].append((f"{name}_chr1", i, f"M chr1:{i}:A:G " + " ".join(tokens) + "\r" * (i % 5 == 0)))
            if i % 20 == 3:
                lines[name].append((f"{name}_chr1", 500 + i, f"M chr1:{i}:A:G " + " ".join("G" * 2 * n)))
    lines["p"].append(("p_chr1", 900, "M chr1:900:A:G " + "A G " * 19 + "A G"))
    lines["p"].append(("p_chr1", 901, "M HLA_A_01:01 " + "A T " * 19 + "A T"))
    heads = {name: line_heads(spark.createDataFrame(rows, LINES).repartition(3)) for name, rows in lines.items()}
    found = ancestry.ancestry_scores(heads["t"], heads["p"], sizes["t"], sizes["p"], k=5).collect()

    panel, target, shares = expected_scores(np.array(dosages["p"]), np.array(dosages["t"]), 5)
    assert len(found) == 5 * (20 + 9)
    for r in found:
        wanted = (panel if r["cohort"] == "panel" else target)[r["person"], r["component"] - 1]
        assert r["score"] == pytest.approx(wanted, abs=1e-4 * np.abs(panel[:, r["component"] - 1]).max())
        assert r["share"] == pytest.approx(shares[r["component"] - 1])


def test_eigenvectors_settle_before_the_basis_spans_everything(monkeypatch):
    monkeypatch.setattr(ancestry, "STEP_COLUMNS", 8)
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.r_[1000 / np.arange(1, 7), np.full(294, 1.0)]
    steps = []

    def times(narrow):
        steps.append(narrow.shape[1])
        return q @ (values[:, None] * (q.T @ narrow))

    found, vectors = ancestry.leading_eigenvectors(times, 300, 4)
    assert found == pytest.approx(values[:4])
    assert np.abs((vectors * q[:, :4]).sum(axis=0)) == pytest.approx(np.ones(4))
    assert sum(steps) < 100


def test_no_shared_marker_gives_no_rows(spark):
    heads = [line_heads(spark.createDataFrame([("f", 0, f"M chr1:{i}:A:G A G A G")], LINES)) for i in (1, 2)]
    assert ancestry.ancestry_scores(*heads, 2, 2).collect() == []
