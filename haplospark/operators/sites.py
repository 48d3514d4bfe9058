"""Normalising raw variant sites before they become panel or target variants.

Multi-allelic sites are split into one row per ALT allele, ids are rewritten
as ``chr:pos:REF:ALT`` and REF is checked (flagged, never dropped) against
the reference genome.  The genome table is joined on ``(chromosome, pos)``,
which Spark plans as a sort-merge join when both sides are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import chrom_name


def split_alts(sites: DataFrame) -> DataFrame:
    """One row per comma-separated ALT entry of each site row, with ``alt_index`` (1-based)."""
    return sites.select("chr", "pos", "id", "ref",
                        F.posexplode(F.split("alt", ",")).alias("_i", "alt_allele"), "qual") \
                .select("chr", "pos", "id", "ref", F.col("alt_allele").alias("alt"),
                        (F.col("_i") + 1).cast("int").alias("alt_index"), "qual")


def split_multiallelic(sites: DataFrame) -> DataFrame:
    """One row per comma-separated ALT entry of each distinct site row, with ``alt_index``."""
    return split_alts(sites.select("chr", "pos", "id", "ref", "alt", "qual").distinct())


def canonical_sites(split: DataFrame) -> DataFrame:
    """Distinct ``chr, pos, ref, alt`` with 'chr'-prefixed chromosome, upper-case alleles and
    canonical ``id``; ``alt_index`` is the smallest list position of the allele."""
    norm = split.select(
        F.concat(F.lit("chr"), chrom_name("chr")).alias("chr"), "pos",
        F.upper("ref").alias("ref"), F.upper("alt").alias("alt"), "alt_index")
    d = norm.groupBy("chr", "pos", "ref", "alt").agg(F.min("alt_index").alias("alt_index"))
    return d.withColumn("id", F.concat_ws(":", "chr", F.col("pos").cast("string"), "ref", "alt"))


def ref_matches(sites: DataFrame, genome: DataFrame) -> DataFrame:
    """Adds ``ref_matches``: the first letter of REF equals the genome base, case ignored.

    NULL where the genome has no base at the position or the base is N.
    """
    g = genome.select(chrom_name("chr").alias("_gchrom"), F.col("pos").alias("_gpos"),
                      F.upper("base").alias("_base")).dropDuplicates(["_gchrom", "_gpos"])
    joined = sites.join(g, (chrom_name(sites["chr"]) == g._gchrom) & (sites["pos"] == g._gpos), "left")
    flag = (F.when(F.col("_base").isNull() | (F.col("_base") == "N"), F.lit(None).cast("boolean"))
            .otherwise(F.upper(F.substring("ref", 1, 1)) == F.col("_base")))
    return joined.withColumn("ref_matches", flag).drop("_gchrom", "_gpos", "_base")


def normalize_sites(sites: DataFrame, genome: DataFrame) -> DataFrame:
    """Split, canonicalise and flag: ``chr, pos, ref, alt, alt_index, id, ref_matches``."""
    # Repeated site rows collapse in the canonical grouping, so no separate distinct is needed.
    canon = canonical_sites(split_alts(sites))
    return ref_matches(canon, genome).select("chr", "pos", "ref", "alt", "alt_index", "id", "ref_matches")
