"""Readers on hand-built odd lines, header checks and the trial store."""

from __future__ import annotations

import tempfile

import pytest
from haplospark.sources import bim, phased

LINES = "file string, ord long, line string"


def test_bim_parsing_handles_separators_and_skips_bad_lines(spark):
    raw = spark.createDataFrame([
        ("a.bim", 1, "6\tchr6:100:A:G\t0\t100\tA\tG"),
        ("a.bim", 2, "chr6  chr6:200:C:T \t 0.5  200 C T  \r"),
        ("a.bim", 3, "6 rs123 0 300 A G"),
        ("a.bim", 4, "6 chr6:400:A:G 0 4x0 A G"),        # position is not an integer
        ("a.bim", 5, "6 chr6:500:A:G 0 500 A"),           # five fields
        ("a.bim", 6, "6 chr6:600:A:G nan? 600 A G"),      # distance is not a number
    ], LINES)
    rows = {r["ord"]: r for r in bim.parse_bim(raw).collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert rows[2]["chr"] == "chr6" and rows[2]["chrom"] == "6" and rows[2]["dist"] == 0.5
    assert rows[2]["a2"] == "T" and rows[6]["dist"] is None
    assert bim.skipped_lines(raw).collect()[0]["skipped"] == 2


def test_phased_lines_short_lines_and_carriage_returns(spark):
    raw = spark.createDataFrame([
        ("x_chr6.bgl.phased", 0, "I id s1 s1 s2 s2"),
        ("x_chr6.bgl.phased", 1, "M chr6:1:A:G A G 0 ?\r"),
        ("x_chr6.bgl.phased", 2, "M chr6:2:C:T C T"),                # two tokens short
        ("x_chr6.bgl.phased", 3, "M HLA_A_01:01 T A A T"),
    ], LINES)
    heads = phased.line_heads(raw)
    calls = phased.calls(phased.with_tokens(phased.marker_lines(heads))).collect()
    by_line = {}
    for c in calls:
        by_line.setdefault(c["ord"], []).append((c["hap"], c["token"]))
    assert by_line[1] == [(0, "A"), (1, "G"), (2, "0"), (3, "?")]
    assert by_line[2] == [(0, "C"), (1, "T")]
    haps = phased.panel_haplotypes(heads).collect()
    assert [(h["hap"], h["person"], h["sample_id"]) for h in haps] == [
        (0, 0, "s1"), (1, 0, "s1"), (2, 1, "s2"), (3, 1, "s2")]


def test_target_header_must_be_pedigree_or_id(spark):
    good = spark.createDataFrame([("c_chr1.bgl.phased", 0, "P pedigree F1 F1"),
                                  ("c_chr1.bgl.phased", 1, "M chr1:5:A:C A C")], LINES)
    ids = phased.target_haplotypes(phased.line_heads(good)).collect()
    assert [(r["hap"], r["sample_id"], r["header"]) for r in ids] == [(0, "F1", "P"), (1, "F1", "P")]
    bad = spark.createDataFrame([("c_chr2.bgl.phased", 0, "M chr2:5:A:C A C")], LINES)
    with pytest.raises(ValueError, match="c_chr2"):
        phased.target_haplotypes(phased.line_heads(bad))


def _trial(run, trial, target):
    return (run, "HLA_A", trial, target, 20.0, 2.0, 0.8, 0.1, 0.1, 0.8, 1.0, 60.0)
