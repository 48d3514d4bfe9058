"""Single-marker statistics: marker quality, trait association and tag SNPs.

Counts are taken where lines and labels are read and combined map-side, so only
one narrow row per marker, or per marker and allele, crosses a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field, is_four_field_id
from haplospark.operators.loci import in_windows
from haplospark.operators.tiles import MISSING, encode_line
from haplospark.session import broadcast_if_small, stage
from haplospark.sources.phased import id_line_values, with_tokens

MIN_CALL_RATE = 0.98
MIN_MAF = 0.05
MIN_HWE_P = 1e-6
# Values of r2 this close to the highest count as equal to it.
R2_TIE = 1e-9
# Text of the marker lines that a task compares with a gene's labels, and cells of its work matrices.
GROUP_BYTES = 32 << 20
CHUNK_CELLS = 1 << 21


def chi2_tail(chi2: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom; null stays null."""

    def tail(values: pd.Series) -> pd.Series:
        return values.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")

    return F.pandas_udf(tail, "double")(chi2)


def snp_lines(heads: DataFrame) -> DataFrame:
    """``M`` lines whose marker has four ':' fields, with ``ref`` and ``alt`` taken from it."""
    return (heads.filter((F.col("tag") == "M") & is_four_field_id("marker"))
            .withColumns({"ref": id_field("marker", 3), "alt": id_field("marker", 4)}))


def marker_quality(heads: DataFrame, min_call_rate: float = MIN_CALL_RATE, min_maf: float = MIN_MAF,
                   min_hwe_p: float = MIN_HWE_P) -> DataFrame:
    """Per file and SNP marker: call rate, minor allele frequency, genotype counts, Hardy-Weinberg test, ``passes``.

    A repeated marker counts once, on its lowest-ord line.  A marker of a file
    without an ``I id`` line has no call rate and does not pass.
    """
    ref, alt = F.col("ref"), F.col("alt")

    def persons(test) -> Column:
        """Persons (tokens 2p and 2p + 1) whose pair of tokens passes ``test``."""
        return F.size(F.filter("tokens", lambda t, i: (i % 2 == 0) & test(t, F.get("tokens", i + 1)))).cast("long")

    def haplotypes(allele: Column) -> Column:
        return F.size(F.filter("tokens", lambda t: t == allele)).cast("long")

    counts = with_tokens(snp_lines(heads)).select(
        "file", "marker", "ord", F.struct(
            haplotypes(ref).alias("n_ref"), haplotypes(alt).alias("n_alt"),
            persons(lambda a, b: (a == ref) & (b == ref)).alias("n_hom_ref"),
            persons(lambda a, b: ((a == ref) & (b == alt)) | ((a == alt) & (b == ref))).alias("n_het"),
            persons(lambda a, b: (a == alt) & (b == alt)).alias("n_hom_alt")).alias("c"))
    widths = id_line_values(heads).select("file", F.size("values").alias("width"))
    m = (counts.groupBy("file", "marker").agg(F.min_by("c", "ord").alias("c")).select("file", "marker", "c.*")
         .join(F.broadcast(widths), "file", "left"))

    called = F.col("n_ref") + F.col("n_alt")
    typed = F.col("n_hom_ref") + F.col("n_het") + F.col("n_hom_alt")
    refs, alts = 2 * F.col("n_hom_ref") + F.col("n_het"), 2 * F.col("n_hom_alt") + F.col("n_het")
    # The statistic is typed persons times the squared lack of heterozygotes.
    lack = 1 - F.try_divide(2.0 * typed * F.col("n_het"), refs.cast("double") * alts)
    return (m.withColumn("call_rate", F.try_divide(called, "width"))
            .withColumn("maf", F.try_divide(F.least("n_ref", "n_alt"), called))
            .withColumn("hwe_p", F.coalesce(chi2_tail(typed * lack * lack), F.lit(1.0)))
            .withColumn("passes", F.coalesce((F.col("call_rate") >= min_call_rate) & (F.col("maf") >= min_maf)
                                             & (F.col("hwe_p") >= min_hwe_p), F.lit(False)))
            .select("file", "marker", "call_rate", "maf", "n_hom_ref", "n_het", "n_hom_alt", "hwe_p", "passes"))


def haplotype_traits(heads: DataFrame) -> DataFrame:
    """``hap, is_case`` from the first ``C`` header line: '2' is a case, '1' a control, others are left out."""
    line = heads.filter(F.col("tag") == "C").agg(F.min_by("body", "ord").alias("body"))
    values = line.select(F.posexplode(F.split("body", " ")).alias("at", "value")).filter(F.col("at") >= 2)
    return values.filter(F.col("value").isin("1", "2")).select(
        (F.col("at") - 2).cast("long").alias("hap"), (F.col("value") == "2").alias("is_case"))


def trait_association(labels: DataFrame, traits: DataFrame) -> DataFrame:
    """Per gene and allele, its two-by-two table with the trait, odds ratio and Pearson's chi-square test."""
    counts = (labels.join(broadcast_if_small(traits), "hap").groupBy("gene", "allele")
              .agg(F.count_if("is_case").alias("n_case"), F.count_if(~F.col("is_case")).alias("n_control")))
    counts = stage(counts)
    totals = counts.groupBy("gene").agg(F.sum("n_case").alias("case_total"), F.sum("n_control").alias("control_total"))
    a, b = F.col("n_case").cast("double"), F.col("n_control").cast("double")
    other_a, other_b = F.col("case_total") - a, F.col("control_total") - b
    margins = (a + other_a) * (b + other_b) * (a + b) * (other_a + other_b)
    difference = a * other_b - b * other_a
    return (counts.join(F.broadcast(totals), "gene")  # one row per gene
            .withColumn("odds_ratio", F.try_divide(a * other_b, b * other_a))
            .withColumn("chi2", F.try_divide((a + b + other_a + other_b) * difference * difference, margins))
            .withColumn("p_value", chi2_tail(F.col("chi2")))
            .select("gene", "allele", "n_case", "n_control", "case_total", "control_total", "odds_ratio", "chi2",
                    "p_value"))


def tag_snps(heads: DataFrame, labels: DataFrame, windows: DataFrame, chrom: str = "6") -> DataFrame:
    """Per gene and allele, the SNP in the gene's window whose ALT correlates best with carrying the allele.

    ``heads`` holds the lines of one chromosome.  Only one-letter alleles count,
    a repeated marker on its lowest-ord line.  ``tag_letter`` is the SNP letter
    that goes with the allele.  Alleles that no SNP can tell give no row.  Lines are
    compared with the labels in groups of bounded size, which return their best SNPs only.
    """
    lines = snp_lines(heads).filter((F.length("ref") == 1) & (F.length("alt") == 1))
    lines = lines.withColumns({"chrom": F.lit(chrom), "pos": F.expr("try_cast(split(marker, ':')[1] AS BIGINT)")})
    near = stage(in_windows(lines, windows).select("gene", "marker", "ord", "ref", "alt", "body"))
    groups = F.broadcast(stage(near.groupBy("gene").agg(  # one row per gene
        F.ceil((F.sum(F.octet_length("body")) + 1) / GROUP_BYTES).cast("int").alias("groups"))))
    dealt = near.join(groups, "gene").withColumn("group", F.pmod(F.xxhash64("marker"), F.col("groups")).cast("int"))
    spread = (labels.select("gene", "hap", "allele").join(groups, "gene")
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))))
    scored = stage(dealt.groupBy("gene", "group").cogroup(spread.groupBy("gene", "group")).applyInArrow(
        allele_tags, "gene string, allele string, marker string, ord long, tag_letter string, n long, r2 double"))
    best = scored.groupBy("gene", "allele").agg(F.max("r2").alias("highest"))
    return (scored.join(broadcast_if_small(best), ["gene", "allele"]).filter(F.col("r2") >= F.col("highest") - R2_TIE)
            .groupBy("gene", "allele").agg(F.min_by(F.struct("marker", "tag_letter", "n", "r2"), "ord").alias("s"))
            .select("gene", "allele", "s.*"))


def allele_tags(lines: pa.Table, labels: pa.Table) -> pa.Table:
    """For each allele of a gene, those of the markers in ``lines`` whose r2 is highest or ties with it.

    All lines of a marker are in ``lines``; the ones with its lowest ord count.
    """
    code = lines["marker"].combine_chunks().dictionary_encode().indices.to_numpy()
    ords = lines["ord"].to_numpy()
    lowest = np.full(code.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, code, ords)
    first = np.flatnonzero(ords == lowest[code])
    alleles = labels["allele"].combine_chunks().dictionary_encode()
    haps = labels["hap"].to_numpy()
    carries = np.eye(len(alleles.dictionary))[alleles.indices.to_numpy()]

    # Labelled haplotypes per marker and allele with a call, and with ALT.
    called, both = np.zeros((2, len(lowest), len(alleles.dictionary)))
    step = max(1, CHUNK_CELLS // max(len(haps), 1))
    for start in range(0, len(first), step):
        at = first[start:start + step]
        rows = lines.take(pa.array(at)).select(["body", "ref", "alt"]).to_pylist()
        calls = np.array([encode_line(r["body"], r["ref"], r["alt"], haps.max(initial=-1) + 1) for r in rows])[:, haps]
        np.add.at(called, code[at], (calls != MISSING).astype(float) @ carries)
        np.add.at(both, code[at], (calls == 1).astype(float) @ carries)

    n, alt = called.sum(axis=1, keepdims=True), both.sum(axis=1, keepdims=True)
    covariance = n * both - called * alt
    spread = called * (n - called) * alt * (n - alt)
    r2 = np.divide(covariance * covariance, spread, out=np.full(spread.shape, -np.inf), where=spread > 0)
    marker, allele = np.nonzero((r2 >= r2.max(axis=0, initial=0) - R2_TIE))
    line = np.zeros(len(lowest), np.int64)
    line[code[first]] = first
    found = lines.take(pa.array(line[marker]))
    letter = pc.if_else(pa.array(covariance[marker, allele] > 0), found["alt"], found["ref"])
    return pa.table({"gene": found["gene"], "allele": alleles.dictionary.take(pa.array(allele)), "marker": found["marker"],
                     "ord": found["ord"], "tag_letter": letter, "n": n[marker, 0].astype(np.int64), "r2": r2[marker, allele]})
