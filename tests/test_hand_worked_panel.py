"""Preparation and marker statistics on a small panel worked out by hand.  All genotypes are made up for the tests."""

from __future__ import annotations

import math

import pytest

from haplospark.operators import association, harmonize
from haplospark.operators.features import target_feature_matrix
from haplospark.plans.prepare import PrepareOptions, prepare
from haplospark.queries import quality
from haplospark.sources.bim import parse_bim
from haplospark.sources.phased import line_heads, target_haplotypes

LINES = "file string, ord long, line string"
PANEL_BIM = """6 chr6:29443150:A:G 0 29443150 A G
6 chr6:29900000:A:G 0 29900000 A G
6 chr6:29910000:C:T 0 29910000 C T
6 chr6:29920000:G:A 0 29920000 G A
6 chr6:29930000:T:TA 0 29930000 T TA
6 chr6:29940000:C:G 0 29940000 C G
6 HLA_A_01:01:01 0 29943150 T A
6 HLA_A_01:01:02 0 29943150 T A
6 HLA_A_02:01:01 0 29943150 T A"""
# On the window's edge, a match, swapped alleles, other alleles, an indel, a match; then a match on another chromosome.
SAMPLE_BIM = """6 chr6:29443150:A:G 0 29443150 A G
6 chr6:29900000:A:G 0 29900000 A G
6 chr6:29910000:T:C 0 29910000 T C
6 chr6:29920000:G:C 0 29920000 G C
6 chr6:29930000:T:TA 0 29930000 T TA
6 chr6:29940000:C:G 0 29940000 C G
7 chr7:29920000:G:A 0 29920000 G A"""
PHASED = """P pedigree s1 s1 s2 s2 s3 s3
I id s1 s1 s2 s2 s3 s3
fID father 0 0 0 0 0 0
mID mother 0 0 0 0 0 0
C gender 1 1 2 2 1 1
M chr6:29443150:A:G A G A G A G
M chr6:29900000:A:G A G A A G G
M chr6:29910000:C:T C T T C C C
M chr6:29920000:G:A G A G G A A
M chr6:29930000:T:TA T TA T T T T
M chr6:29940000:C:G C C C C G C
M HLA_A_01:01:01 T A A T A A
M HLA_A_01:01:02 A A T A A A
M HLA_A_02:01:01 A T A A A T"""
TARGET = """I id t1 t1
M chr6:29910000:C:T T C
M chr6:29990000:A:C A A"""


def lines(spark, file, text):
    return spark.createDataFrame([(file, i, line) for i, line in enumerate(text.split("\n"))], LINES)


def prepared(spark, **options):
    loci = spark.createDataFrame([("HLA_A", "grch38", "6", 29943150)], "gene string, build string, chr string, anchor long")
    return prepare(lines(spark, "ref_chr6.bgl.phased", PHASED), lines(spark, "ref_chr6.bim", PANEL_BIM),
                   lines(spark, "array.bim", SAMPLE_BIM), loci, PrepareOptions(**options))


def test_training_set(spark):
    ts = prepared(spark)
    assert {r["pos"] for r in ts.concordant.collect()} == {29900000, 29910000, 29940000}
    assert [r["marker"] for r in ts.features.orderBy("feature_idx").collect()] == ["chr6:29900000:A:G", "chr6:29910000:C:T"]
    rows = ts.matrix.orderBy("hap").select("hap", "allele", "label_id", "x", "weight").collect()
    assert [tuple(r) for r in rows] == [
        (0, "HLA_A_01:01:01", 0, [0, 0], 0.5), (1, "HLA_A_02:01:01", 2, [1, 1], 1.0),
        (2, "HLA_A_01:01:02", 1, [0, 1], 1.0), (3, "HLA_A_01:01:01", 0, [0, 0], 0.5)]

    heads = line_heads(lines(spark, "t_chr6.bgl.phased", TARGET))
    target = target_feature_matrix(heads, target_haplotypes(heads), ts.features).orderBy("hap").collect()
    assert [(r["sample_id"], r["chromosome"], r["x"]) for r in target] == [
        ("t1", "chr6_a", [None, 1]), ("t1", "chr6_b", [None, 0])]


@pytest.mark.parametrize("options,kept", [({"min_ac": 2}, [0, 3]), ({"min_ac": 2, "two_fields": True}, [0, 2, 3]),
                                          ({"two_fields": True}, [0, 1, 2, 3])])
def test_rare_and_two_field_labels(spark, options, kept):
    rows = prepared(spark, **options).matrix.orderBy("hap").collect()
    assert [r["hap"] for r in rows] == kept
    assert all(len(r["x"]) == 2 for r in rows)
    if options == {"two_fields": True}:
        assert [r["weight"] for r in rows] == pytest.approx([1 / 3, 1, 1 / 3, 1 / 3])


def test_marker_quality(spark):
    # A repeated marker, missing and short calls, and one marker whose persons are all homozygous.
    text = """I id a a b b c c d d
M 6:1:A:G A A A G G A G G
M 6:1:A:G A A A A A A A A
M 6:2:C:T C C C C T T T T
M 6:3:C:T C 0 C T ? T
M 6:4:C:T C C C C C C C C
M 6:5:C:T 0 0 0 0 0 0 0 0
M HLA_A_01:01 T A A A A A A A"""
    got = {r["marker"]: r for r in association.marker_quality(line_heads(lines(spark, "p", text))).collect()}
    assert set(got) == {f"6:{i}:{a}" for i, a in ((1, "A:G"), (2, "C:T"), (3, "C:T"), (4, "C:T"), (5, "C:T"))}
    assert tuple(got["6:1:A:G"])[2:] == (1.0, 0.5, 1, 2, 1, 1.0, True)
    assert tuple(got["6:2:C:T"])[2:7] == (1.0, 0.5, 2, 0, 2)
    assert got["6:2:C:T"]["hwe_p"] == pytest.approx(math.erfc(math.sqrt(2)))  # chi-square of 4
    assert tuple(got["6:3:C:T"])[2:7] == (0.5, 0.5, 0, 1, 0)
    assert tuple(got["6:4:C:T"])[2:] == (1.0, 0.0, 4, 0, 0, 1.0, False)
    assert tuple(got["6:5:C:T"])[2:] == (0.0, None, 0, 0, 0, 1.0, False)


def test_trait_association(spark):
    heads = line_heads(lines(spark, "p_chr6.bgl.phased", "C gender 2 2 2 1 1 1 0 x"))
    labels = spark.createDataFrame([("G", hap, allele) for hap, allele in enumerate("aababbaa")] + [("H", 0, "c")],
                                   "gene string, hap long, allele string")
    got = {(r["gene"], r["allele"]): tuple(r)[2:] for r in
           association.trait_association(labels, association.haplotype_traits(heads)).collect()}
    assert got["G", "a"] == (2, 1, 3, 3, 4.0, pytest.approx(2 / 3), pytest.approx(math.erfc(math.sqrt(1 / 3))))
    assert got["G", "b"] == (1, 2, 3, 3, 0.25, pytest.approx(2 / 3), pytest.approx(math.erfc(math.sqrt(1 / 3))))
    assert got["H", "c"] == (1, 0, 1, 0, None, None, None)


def test_panel_ids(spark):
    panel = lines(spark, "p", "6 6:1:A:G 0 1 A G\n6 6:2:A:G 0 2 A G\n6 6:3:A:G 0 3 A G\n6 HLA_A_01 0 4 T A")
    # Swapped; the panel's own; swapped beside a line that has the panel's id; an allele marker's place.
    target = lines(spark, "t_chr6.bim", "6\t6:1:G:A 0 1 G A\r\nchr6 6:2:A:G 0 2 A G\n6 6:3:G:A 0 3 G A\n6 6:3:A:G 0 9 A G\n6 x 0 4 A T")
    ids = harmonize.panel_ids(parse_bim(target), parse_bim(panel))
    assert [tuple(r)[2:] for r in ids.orderBy("ord").collect()] == [
        ("6:1:G:A", "6:1:A:G", "renamed"), ("6:2:A:G", "6:2:A:G", "same"), ("6:3:G:A", "6:3:G:A", "clash"),
        ("6:3:A:G", "6:3:A:G", "absent"), ("x", "x", "absent")]
    bim = [r["line"] for r in harmonize.renamed_variant_lines(target, ids).orderBy("ord").collect()]
    assert bim[0] == "6\t6:1:A:G 0 1 G A\r" and bim[1] == "chr6 6:2:A:G 0 2 A G"
    phased = lines(spark, "t_chr6.bgl.phased", "I id s s\nM 6:1:G:A G A\r\nM 6:2:A:G A 0")
    assert [r["line"] for r in harmonize.renamed_phased_lines(phased, ids).orderBy("ord").collect()] == [
        "I id s s", "M 6:1:A:G G A\r", "M 6:2:A:G A 0"]


def test_preparation_counts(spark, tmp_path):
    loci = spark.createDataFrame([("HLA_A", "grch38", "6", 29943150)], "gene string, build string, chr string, anchor long")
    short_id = "\n6 rs1 0 29950000 A G"
    tables = {"loci": loci, "panel_bim": lines(spark, "ref_chr6.bim", PANEL_BIM),
              "panel_phased": lines(spark, "ref_chr6.bgl.phased", PHASED),
              "sample_bim": lines(spark, "array.bim", SAMPLE_BIM + short_id),
              "target_phased": lines(spark, "cohort_chr6.bgl.phased", TARGET)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["metric"]: r["value"] for r in quality.qc_summary(spark, str(tmp_path)).collect()}
    assert found == {"panel_variants": 9, "sample_variants": 8, "sample_in_window": 6, "sample_snv": 4, "dropped_short_ids": 1,
                     "first_per_position": 4, "concordant": 3, "features": 2, "panel_haplotypes": 6, "kept_haplotypes": 4,
                     "alleles": 3, "target_haplotypes": 2}
