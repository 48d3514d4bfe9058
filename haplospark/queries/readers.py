"""Reading the text tables into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.queries.common import heads, sql_bim, sql_phased, table
from haplospark.sources import bim, phased


def read_panel_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the panel variant lists, with file order; skipped lines are logged."""
    raw = table(spark, data_dir, "panel_bim")
    bim.log_skipped(raw, "panel_bim")
    return bim.parse_bim(raw).select("file", "ord", "chr", "id", "dist", "pos", "a1", "a2")


def read_sample_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the array SNP list with a normalised chromosome (``chrom``)."""
    raw = table(spark, data_dir, "sample_bim")
    bim.log_skipped(raw, "sample_bim")
    return bim.parse_bim(raw).select("ord", "chr", "chrom", "id", "dist", "pos", "a1", "a2")


def read_target_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the target cohort's variant lists."""
    raw = table(spark, data_dir, "target_bim")
    return bim.parse_bim(raw).select("file", "ord", "chr", "id", "dist", "pos", "a1", "a2")


def read_panel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per marker line and token of the panel: ``file, ord, marker, hap, token``."""
    lines = phased.with_tokens(phased.marker_lines(heads(spark, data_dir, "panel_phased")))
    return phased.calls(lines)


def read_target_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target calls per marker line and token, after every file's header is checked."""
    h = heads(spark, data_dir, "target_phased")
    phased.require_valid_headers(h)
    return phased.calls(phased.with_tokens(phased.marker_lines(h)))


def read_haplotype_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haplotype identities of each target file from its header line."""
    return phased.target_haplotypes(heads(spark, data_dir, "target_phased"))


def attach_haplotype_ids(spark: SparkSession, data_dir: str, file: str = "cohort_chr6.bgl.phased",
                         chrom: str = "6") -> DataFrame:
    """Sample id and chromosome copy (``chr6_a`` even, ``chr6_b`` odd) of each target haplotype."""
    h = heads(spark, data_dir, "target_phased").filter(F.col("file") == file)
    ids = phased.target_haplotypes(h)
    return ids.select("hap", "sample_id",
                      F.when(F.col("hap") % 2 == 0, F.lit(f"chr{chrom}_a"))
                      .otherwise(F.lit(f"chr{chrom}_b")).alias("chromosome"))


# Reference SQL (DuckDB) of the readers, over tables registered as views.
READ_PANEL_VARIANTS_SQL = f"""WITH {sql_bim('panel_bim', 'pv')}
SELECT file, ord, chr, id, dist, pos, a1, a2 FROM pv"""

READ_SAMPLE_VARIANTS_SQL = f"""WITH {sql_bim('sample_bim', 'sv')}
SELECT ord, chr, chrom, id, dist, pos, a1, a2 FROM sv"""

READ_TARGET_VARIANTS_SQL = f"""WITH {sql_bim('target_bim', 'tv')}
SELECT file, ord, chr, id, dist, pos, a1, a2 FROM tv"""

READ_PANEL_CALLS_SQL = f"""WITH {sql_phased('panel_phased', 'pl')}
SELECT file, ord, marker, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS token
FROM pl WHERE NOT is_header"""

READ_TARGET_CALLS_SQL = f"""WITH {sql_phased('target_phased', 'tl')}
SELECT file, ord, marker, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS token
FROM tl WHERE NOT is_header"""

_TARGET_HEADERS = f"""{sql_phased('target_phased', 'tl')},
hdr AS (SELECT file, tag, tokens FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY ord) AS rn FROM tl) WHERE rn = 1)"""

READ_HAPLOTYPE_IDS_SQL = f"""WITH {_TARGET_HEADERS}
SELECT file, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap,
       CAST(unnest(range(len(tokens))) AS BIGINT) // 2 AS person, unnest(tokens) AS sample_id, tag AS header
FROM hdr"""

ATTACH_HAPLOTYPE_IDS_SQL = f"""WITH {_TARGET_HEADERS},
h AS (SELECT CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS sample_id
      FROM hdr WHERE file = 'cohort_chr6.bgl.phased')
SELECT hap, sample_id, CASE WHEN hap % 2 = 0 THEN 'chr6_a' ELSE 'chr6_b' END AS chromosome FROM h"""
