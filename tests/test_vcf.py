"""VCF text imported as markers and as the files that imputation reads.  All genotypes are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haplospark.plans.import_cohort import import_vcf
from haplospark.sources.phased import line_heads, target_haplotypes
from haplospark.sources.text_files import read_lines
from haplospark.sources.vcf import vcf_markers

HEAD = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\ts1\ts2\n"


def line(chrom, pos, ref, alt, *genotypes):
    return "\t".join([chrom, str(pos), ".", ref, alt, ".", ".", ".", "GT:DP", *(f"{g}:9" for g in genotypes)]) + "\n"


def test_markers_and_files(spark, tmp_path):
    text = HEAD + "".join([
        line("chr6", 30, "a", "g,TT", "0|1", "2|."),   # two markers; the other ALT counts as REF
        line("6", 20, "C", "T", "1|1", "0/0"),         # equal alleles need no phase
        line("6", 20, "c", "t", "1|1", "0|0"),         # the same marker again, in agreement
        line("6", 25, "G", "A", "1|0", "0|0"),
        line("chr6", 25, "G", "A", "0|1", "0|0"),      # the same marker, but other calls: rejected
        line("7", 5, "G", "C,.", ".|.", "0|1"),
    ])
    (tmp_path / "in.vcf").write_text(text)
    genome = spark.createDataFrame([("chr6", 30, "a"), ("chr6", 20, "G")], "chr string, pos long, base string")
    out = str(tmp_path / "out")
    found = import_vcf(spark, str(tmp_path / "in.vcf"), genome, out).orderBy("chr", "pos", "alt").collect()
    assert [tuple(r) for r in found] == [
        ("chr6:20:C:T", "chr6", 20, "C", "T", ["T", "T", "C", "C"]),
        ("chr6:30:A:G", "chr6", 30, "A", "G", ["A", "G", "A", "0"]),
        ("chr6:30:A:TT", "chr6", 30, "A", "TT", ["A", "A", "TT", "0"]),
        ("chr7:5:G:C", "chr7", 5, "G", "C", ["0", "0", "G", "C"])]
    assert [r["value"] for r in spark.read.text(f"{out}/rejected").collect()] == ["chr6:25:G:A"]

    phased = line_heads(read_lines(spark, f"{out}/cohort_chr6.bgl.phased").withColumn("file", F.lit("cohort_chr6.bgl.phased")))
    assert [r["sample_id"] for r in target_haplotypes(phased.filter("ord = 0")).orderBy("hap").collect()] == ["s1", "s1", "s2", "s2"]
    assert sorted(r["value"] for r in spark.read.text(f"{out}/cohort_chr6.bim").collect()) == [
        "6\tchr6:20:C:T\t0\t20\tC\tT", "6\tchr6:30:A:G\t0\t30\tA\tG", "6\tchr6:30:A:TT\t0\t30\tA\tTT"]


def test_unphased_genotypes_end_the_import(spark):
    lines = spark.createDataFrame([(line("6", 20, "C", "T", "0/1").strip(),)], "value string")
    with pytest.raises(Exception, match="unphased genotype at chr6:20"):
        vcf_markers(lines).collect()
