"""Tag SNPs of a few hand-worked marker lines."""

from __future__ import annotations

import pyarrow as pa

from haplospark.operators.association import allele_tags


def test_a_group_of_lines_returns_only_the_best_snps():
    lines = pa.table({
        "gene": ["G"] * 5, "marker": ["m1", "m2", "m3", "m2", "m4"], "ord": [1, 5, 3, 2, 4],
        "ref": ["A"] * 5, "alt": ["C"] * 5,
        "body": ["M m1 A A A C", "M m2 A A A A", "M m3 C C A A", "M m2 A A C C", "M m4 A A A A"]})
    labels = pa.table({"gene": ["G"] * 4, "hap": [0, 1, 2, 3], "allele": ["x", "x", "y", "y"]})
    found = sorted(tuple(r.values()) for r in allele_tags(lines, labels).to_pylist())
    assert found == [("G", "x", "m2", 2, "A", 4, 1.0), ("G", "x", "m3", 3, "C", 4, 1.0),
                     ("G", "y", "m2", 2, "C", 4, 1.0), ("G", "y", "m3", 3, "A", 4, 1.0)]
    assert len(allele_tags(lines.slice(0, 0), labels)) == len(allele_tags(lines, labels.slice(0, 0))) == 0
