"""HLA locus catalogue and the feature window around each gene's anchor.

The catalogue holds one anchor position per gene; a feature window keeps
variants with ``anchor - window < pos < anchor + window``, strict at both ends,
on the gene's chromosome.  The catalogue has one row per HLA gene (19 on
GRCh38), so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import chrom_name

DEFAULT_WINDOW = 500_000
DEFAULT_BUILD = "grch38"


def gene_windows(loci: DataFrame, genes: list[str] | None = None,
                 window: int = DEFAULT_WINDOW, build: str | None = DEFAULT_BUILD) -> DataFrame:
    """``gene, chrom, lo, hi`` with the open window (lo, hi) of each selected gene."""
    df = loci
    if build is not None:
        df = df.filter(F.lower("build") == build.lower())
    if genes is not None:
        df = df.filter(F.col("gene").isin(*genes))
    return F.broadcast(df.select(
        "gene", chrom_name("chr").alias("chrom"),
        (F.col("anchor") - window).alias("lo"), (F.col("anchor") + window).alias("hi")))


def in_windows(variants: DataFrame, windows: DataFrame) -> DataFrame:
    """Variant rows inside each window, tagged with ``gene``.

    Windows may overlap, so a variant can appear under several genes.  The
    catalogue side is broadcast: it has one row per gene.
    """
    w = windows.withColumnRenamed("chrom", "_wchrom")
    cond = ((F.col("chrom") == F.col("_wchrom"))
            & (F.col("pos") > F.col("lo")) & (F.col("pos") < F.col("hi")))
    return variants.join(F.broadcast(w), cond, "inner").drop("_wchrom", "lo", "hi")
