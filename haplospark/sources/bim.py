"""Variant lists (``.bim``): headerless ``chr id dist pos a1 a2`` lines.

Separators vary between files (tab, one or more spaces, space and tab), and
lines may end in spaces or a carriage return.  A line is parsed when it has
exactly six fields and an integer position; other lines are skipped and can be
counted with :func:`skipped_lines`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import chrom_name, strip_cr

log = logging.getLogger(__name__)

_INTEGER = r"^[+-]?[0-9]+$"


def _fields(line_col: str = "line"):
    cleaned = F.regexp_replace(strip_cr(line_col), r"^[ \t]+|[ \t]+$", "")
    return F.split(cleaned, r"[ \t]+")


def split_bim_lines(raw: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``parsed`` (six fields, integer pos)."""
    parts = _fields()
    pos_text = F.get(parts, 3)
    pos = F.when(pos_text.rlike(_INTEGER), F.expr("try_cast(get(_f, 3) AS BIGINT)"))
    return (raw.withColumn("_f", parts)
            .withColumn("_pos", pos)
            .withColumn("parsed", (F.size("_f") == 6) & F.col("_pos").isNotNull()))


def parse_bim(raw: DataFrame) -> DataFrame:
    """Typed variant rows of every parsed line, keeping ``file`` and ``ord``.

    ``chr``, ``id``, ``a1`` and ``a2`` stay as written; ``chrom`` drops a
    leading 'chr'; ``dist`` is NULL when it is not a number.
    """
    s = split_bim_lines(raw).filter("parsed")
    return s.select(
        "file", "ord",
        F.get("_f", 0).alias("chr"),
        chrom_name(F.get("_f", 0)).alias("chrom"),
        F.get("_f", 1).alias("id"),
        F.expr("try_cast(get(_f, 2) AS DOUBLE)").alias("dist"),
        F.col("_pos").alias("pos"),
        F.get("_f", 4).alias("a1"),
        F.get("_f", 5).alias("a2"),
    )


def skipped_lines(raw: DataFrame) -> DataFrame:
    """Per file, the number of lines that failed to parse (files with none are left out)."""
    return (split_bim_lines(raw).filter(~F.col("parsed"))
            .groupBy("file").agg(F.count(F.lit(1)).alias("skipped")))


def log_skipped(raw: DataFrame, what: str) -> int:
    """Count skipped lines with one small aggregation and log them per file."""
    rows = skipped_lines(raw).collect()
    total = sum(r["skipped"] for r in rows)
    for r in rows:
        log.warning("%s: skipped %d unparsable lines in %s", what, r["skipped"], r["file"])
    return total


def snp_variants(variants: DataFrame, chrom: str = "6") -> DataFrame:
    """Rows on chromosome ``chrom`` whose id is not an HLA allele marker."""
    return variants.filter((F.col("chrom") == chrom) & ~F.col("id").startswith("HLA"))
