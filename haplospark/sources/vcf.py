"""Phased genotypes in VCF text, as the markers that imputation reads.

Each ALT allele of a line becomes one marker ``chr:pos:REF:ALT`` with a token per
haplotype; the line's other ALT alleles then count as REF.  Everything is a built-in
expression, so lines are parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.functions.columns import chrom_name, strip_cr
from haplospark.sources.sinks import tab_separated, write_gene_files

FIXED_COLUMNS = 9
MISSING = "0"


def read_vcf(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``value``: the lines of all VCF files below ``path``, compressed or not."""
    return spark.read.text(path).filter("value != ''").select(strip_cr("value").alias("value"))


def sample_ids(lines: DataFrame) -> list[str]:
    """The samples, in the order of their columns; all files must name the same ones."""
    heads = [r["value"] for r in lines.filter(F.col("value").startswith("#CHROM\t")).distinct().limit(2).collect()]
    names = {tuple(h.split("\t")[FIXED_COLUMNS:]) for h in heads}
    if len(names) != 1:
        raise ValueError("the files need one #CHROM line, the same in each")
    return list(names.pop())


def vcf_markers(lines: DataFrame) -> DataFrame:
    """``marker, chr, pos, ref, alt, tokens, rejected``, one row per marker.

    Tokens are the REF or ALT allele of each haplotype, '0' where the call is
    missing; GT comes first in a sample's field, as the format demands.  A marker found
    on several lines is rejected, with null tokens, unless these agree on every haplotype.
    An unphased genotype (``0/1``) ends the job, for its haplotypes are unknown;
    equal alleles need no phase.
    """
    f = F.split("value", "\t")
    parsed = (lines.filter(~F.col("value").startswith("#"))
              .select(F.concat(F.lit("chr"), F.regexp_replace(F.get(f, 0), "(?i)^chr", "")).alias("chr"), F.get(f, 1).cast("long").alias("pos"),
                      F.upper(F.get(f, 3)).alias("ref"), F.split(F.upper(F.get(f, 4)), ",").alias("alts"),
                      F.transform(F.slice(f, FIXED_COLUMNS + 1, F.size(f)), lambda s: F.substring_index(s, ":", 1)).alias("gt")))
    unphased = F.exists("gt", lambda g: g.contains("/") & (F.substring_index(g, "/", 1) != F.substring_index(g, "/", -1)))
    place = F.concat_ws(":", "chr", F.col("pos").cast("string"))
    alleles = F.flatten(F.transform("gt", lambda g: F.split(g, "[|/]")))
    checked = F.when(unphased, F.raise_error(F.concat(F.lit("unphased genotype at "), place)).cast("array<string>")).otherwise(alleles)
    each = (parsed.withColumn("alleles", checked)
            .select("chr", "pos", "ref", "alleles", F.posexplode("alts").alias("at", "alt")).filter("alt NOT IN ('.', '*')"))
    number = (F.col("at") + 1).cast("string")
    tokens = F.transform("alleles", lambda a: F.when(a == ".", MISSING).when(a == number, F.col("alt")).otherwise(F.col("ref")))
    each = each.select("chr", "pos", "ref", "alt", F.array_join(tokens, " ").alias("body"))
    # Repeats of a marker are told apart by their own text, so no digest can mistake them.
    return (each.groupBy("chr", "pos", "ref", "alt").agg(F.min("body").alias("low"), F.max("body").alias("high"))
            .withColumn("rejected", F.col("low") != F.col("high"))
            .select(F.concat_ws(":", "chr", F.col("pos").cast("string"), "ref", "alt").alias("marker"), "chr", "pos", "ref", "alt",
                    F.when(~F.col("rejected"), F.split("low", " ")).alias("tokens"), "rejected"))


def write_cohort(markers: DataFrame, samples: list[str], folder: str) -> None:
    """Write ``cohort_<chr>.bim`` and ``cohort_<chr>.bgl.phased`` for each chromosome, by position.

    ``markers`` is staged, and holds no rejected ones.
    """
    genes = [r["chr"] for r in markers.select("chr").distinct().collect()]
    rows = markers.select(F.col("chr").alias("gene"), F.col("pos").alias("position"), "marker", "ref", "alt", "tokens")
    bim = tab_separated(chrom_name("gene"), "marker", F.lit("0"), "position", "ref", "alt")
    write_gene_files(rows.select("gene", "position", bim.alias("line")), folder, "cohort_{gene}.bim", genes)
    header = " ".join(["I id", *(s for s in samples for _ in range(2))])
    phased = F.concat_ws(" ", F.lit("M"), "marker", F.array_join("tokens", " "))
    write_gene_files(rows.select("gene", "position", phased.alias("line")), folder, "cohort_{gene}.bgl.phased", genes,
                     {g: header for g in genes})
