"""Normalising raw variant sites."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import sites as st
from haplospark.queries.common import table
from haplospark.session import work_dir

log = logging.getLogger(__name__)


def split_multiallelic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ALT allele of each distinct site row."""
    return st.split_multiallelic(table(spark, data_dir, "site_records"))


def canonical_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sites with canonical ``chr:pos:REF:ALT`` ids."""
    split = st.split_multiallelic(table(spark, data_dir, "site_records"))
    return st.canonical_sites(split).select("chr", "pos", "ref", "alt", "id")


def check_ref_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct site rows flagged where REF disagrees with the reference genome."""
    sites = table(spark, data_dir, "site_records").distinct()
    flagged = st.ref_matches(sites, table(spark, data_dir, "genome_bases"))
    return flagged.select("chr", "pos", "id", "ref", "alt", "ref_matches")


def normalize_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, canonicalise and flag sites; writes the table and counts REF mismatches."""
    out = st.normalize_sites(table(spark, data_dir, "site_records"), table(spark, data_dir, "genome_bases"))
    path = out_dir or work_dir(spark, "normalized-sites")
    out.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    mismatches = written.filter(F.col("ref_matches") == F.lit(False)).count()
    log.info("normalize_sites: %d sites whose REF disagrees with the genome", mismatches)
    return written


# Reference SQL (DuckDB) of the site queries, over tables registered as views.
_SPLIT = """d AS (SELECT DISTINCT chr, pos, id, ref, alt, qual FROM site_records),
sp AS (SELECT chr, pos, id, ref, unnest(string_split(alt, ',')) AS alt,
              CAST(unnest(range(1, len(string_split(alt, ',')) + 1)) AS INTEGER) AS alt_index, qual FROM d)"""

_CANON = _SPLIT + """,
cn AS (SELECT 'chr' || regexp_replace(chr, '^chr', '') AS chr, pos, upper(ref) AS ref, upper(alt) AS alt,
              min(alt_index) AS alt_index FROM sp GROUP BY ALL)"""

_GENOME = """g AS (SELECT DISTINCT regexp_replace(chr, '^chr', '') AS gchrom, pos AS gpos, upper(base) AS base
      FROM genome_bases)"""

SPLIT_MULTIALLELIC_SQL = f"""WITH {_SPLIT}
SELECT chr, pos, id, ref, alt, alt_index, qual FROM sp"""

CANONICAL_VARIANT_IDS_SQL = f"""WITH {_CANON}
SELECT chr, pos, ref, alt, chr || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS id FROM cn"""

CHECK_REF_ALLELES_SQL = f"""WITH d AS (SELECT DISTINCT chr, pos, id, ref, alt, qual FROM site_records), {_GENOME}
SELECT d.chr, d.pos, d.id, d.ref, d.alt,
       CASE WHEN g.base IS NULL OR g.base = 'N' THEN NULL ELSE upper(left(d.ref, 1)) = g.base END AS ref_matches
FROM d LEFT JOIN g ON regexp_replace(d.chr, '^chr', '') = g.gchrom AND d.pos = g.gpos"""

NORMALIZE_SITES_SQL = f"""WITH {_CANON}, {_GENOME}
SELECT c.chr, c.pos, c.ref, c.alt, c.alt_index,
       c.chr || ':' || CAST(c.pos AS VARCHAR) || ':' || c.ref || ':' || c.alt AS id,
       CASE WHEN g.base IS NULL OR g.base = 'N' THEN NULL ELSE left(c.ref, 1) = g.base END AS ref_matches
FROM cn c LEFT JOIN g ON regexp_replace(c.chr, '^chr', '') = g.gchrom AND c.pos = g.gpos"""
