"""Matching panel variants to the array SNP list and to the target cohort.

A panel SNP becomes a model feature when the array has a single-letter SNP at
the same chromosome-6 position with the same unordered allele pair.  Only the
first array row (in file order) at a position counts.  All steps are equi
joins on ``(chrom, pos)`` or on ``id``, so Spark chooses broadcast or
sort-merge joins by measured size; nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field, is_snv_id, n_id_fields, unordered_pair_equal
from haplospark.operators.loci import in_windows
from haplospark.sources.bim import snp_variants


def window_variants(sample: DataFrame, windows: DataFrame) -> DataFrame:
    """Array rows on the window's chromosome strictly inside each gene window."""
    return in_windows(sample, windows)


def snv_variants(window_rows: DataFrame) -> DataFrame:
    """Rows whose id names one-letter REF and ALT (id fields 3 and 4); a1/a2 are not used."""
    return (window_rows.filter(is_snv_id("id"))
            .withColumn("ref", id_field("id", 3))
            .withColumn("alt", id_field("id", 4)))


def short_id_rows(window_rows: DataFrame) -> DataFrame:
    """Window rows dropped because their id has fewer than four ':' fields (rs ids)."""
    return window_rows.filter(n_id_fields("id") < 4)


def first_variant_per_position(snvs: DataFrame) -> DataFrame:
    """Per gene and position, the lowest-ord SNV row; later rows there are ignored.

    An aggregation with ``min_by`` combines map-side, so only one row per
    position and partition crosses the shuffle.
    """
    firsts = (snvs.groupBy("gene", "chrom", "pos")
              .agg(F.min_by(F.struct("ord", "id", "a1", "a2"), "ord").alias("s")))
    return firsts.select("gene", "chrom", "pos", "s.ord", "s.id", "s.a1", "s.a2")


def panel_snps(panel: DataFrame, chrom: str = "6") -> DataFrame:
    return snp_variants(panel, chrom)


def concordant_variants(panel: DataFrame, firsts: DataFrame, chrom: str = "6") -> DataFrame:
    """Panel SNP lines at a first-array-row position with the same unordered allele pair.

    Keeps the panel's own fields plus ``gene`` and the matched array row as
    ``sample_ord, sample_id, sample_a1, sample_a2``.
    """
    p = panel_snps(panel, chrom).alias("p")
    s = firsts.select("gene", F.col("chrom").alias("s_chrom"), F.col("pos").alias("s_pos"),
                      F.col("ord").alias("sample_ord"), F.col("id").alias("sample_id"),
                      F.col("a1").alias("sample_a1"), F.col("a2").alias("sample_a2"))
    cond = ((F.col("p.chrom") == F.col("s_chrom")) & (F.col("p.pos") == F.col("s_pos"))
            & unordered_pair_equal(F.col("p.a1"), F.col("p.a2"),
                                   F.col("sample_a1"), F.col("sample_a2")))
    return p.join(s, cond, "inner").drop("s_chrom", "s_pos")


def shared_positions(panel: DataFrame, snvs: DataFrame, chrom: str = "6") -> DataFrame:
    """Panel SNP lines whose position occurs among the filtered array rows; alleles ignored."""
    keys = snvs.select("gene", F.col("chrom").alias("k_chrom"), F.col("pos").alias("k_pos")).distinct()
    p = panel_snps(panel, chrom)
    return p.join(keys, (p.chrom == keys.k_chrom) & (p.pos == keys.k_pos), "inner").drop("k_chrom", "k_pos")


def swapped_allele_matches(concordant: DataFrame) -> DataFrame:
    """Concordant lines whose array row lists the alleles in the opposite order."""
    return concordant.filter((F.col("sample_a1") == F.col("a2")) & (F.col("sample_a2") == F.col("a1")))


def panel_window_snps(panel: DataFrame, windows: DataFrame, chrom: str = "6") -> DataFrame:
    return in_windows(panel_snps(panel, chrom), windows)


def usable_target_variants(target: DataFrame, panel_in_window: DataFrame) -> DataFrame:
    """Target lines whose id exactly equals a panel SNP id in the window (swapped ids do not)."""
    ids = panel_in_window.select(F.col("id").alias("_pid")).distinct()
    return target.join(ids, target.id == ids._pid, "left_semi")


def target_variant_mismatches(target: DataFrame, panel_in_window: DataFrame,
                              chrom: str = "6") -> DataFrame:
    """Target/panel line pairs at one position with equal allele pairs but different ids.

    Imputation matches on the exact id, so such target variants count as missing.
    """
    t = target.filter(F.col("chrom") == chrom).alias("t")
    p = panel_in_window.alias("p")
    cond = ((F.col("t.chrom") == F.col("p.chrom")) & (F.col("t.pos") == F.col("p.pos"))
            & unordered_pair_equal(F.col("t.a1"), F.col("t.a2"), F.col("p.a1"), F.col("p.a2"))
            & (F.col("t.id") != F.col("p.id")))
    return t.join(p, cond, "inner").select(
        F.col("t.ord").alias("target_ord"), F.col("t.id").alias("target_id"),
        F.col("p.ord").alias("panel_ord"), F.col("p.id").alias("panel_id"),
        F.col("t.pos").alias("pos"),
        ((F.col("t.a1") == F.col("p.a2")) & (F.col("t.a2") == F.col("p.a1"))).alias("swapped"))


def gene_window_summary(windows: DataFrame, panel: DataFrame, sample: DataFrame,
                        concordant: DataFrame, chrom: str = "6") -> DataFrame:
    """Per gene: panel SNP lines, array lines and concordant lines inside its window."""
    pan = in_windows(panel_snps(panel, chrom), windows).groupBy("gene").agg(
        F.count(F.lit(1)).alias("panel_in_window"))
    sam = in_windows(sample.filter(F.col("chrom") == chrom), windows).groupBy("gene").agg(
        F.count(F.lit(1)).alias("sample_in_window"))
    con = concordant.groupBy("gene").agg(F.count(F.lit(1)).alias("concordant"))
    genes = windows.select("gene")
    out = genes.join(pan, "gene", "left").join(sam, "gene", "left").join(con, "gene", "left")
    return out.select("gene", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("panel_in_window", "sample_in_window", "concordant")])
