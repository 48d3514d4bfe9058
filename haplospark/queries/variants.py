"""Variant matching between the panel, the array SNP list and the target cohort."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field
from haplospark.operators import matching as mat
from haplospark.plans.prepare import concordant_for
from haplospark.queries.common import (CHROM, GENE, WINDOW, sql_bim, sql_concordant, sql_window, table,
                                       variants, windows)
from haplospark.session import work_dir
from haplospark.sources.bim import snp_variants
from haplospark.sources.sinks import write_variants

log = logging.getLogger(__name__)


def _window_rows(spark, data_dir, gene=GENE, window=WINDOW):
    return mat.window_variants(variants(spark, data_dir, "sample_bim"),
                               windows(spark, data_dir, [gene], window))


def locus_window_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array rows on chromosome 6 strictly inside the HLA_A window; repeated positions stay."""
    return _window_rows(spark, data_dir).select("ord", "chr", "id", "pos", "a1", "a2")


def snv_sample_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows whose id names one-letter REF and ALT; rows with short ids are counted."""
    rows = _window_rows(spark, data_dir)
    dropped = mat.short_id_rows(rows).count()
    log.info("snv_sample_variants: %d window rows dropped for ids with fewer than four fields", dropped)
    return mat.snv_variants(rows).select("ord", "id", "pos", "ref", "alt", "a1", "a2")


def first_variant_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window position, the lowest-ord single-letter array row."""
    firsts = mat.first_variant_per_position(mat.snv_variants(_window_rows(spark, data_dir)))
    return firsts.select("pos", "ord", "id", "a1", "a2")


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel SNP lines at a position of a filtered array row in the HLA_A window."""
    snvs = mat.snv_variants(_window_rows(spark, data_dir))
    panel = variants(spark, data_dir, "panel_bim")
    return mat.shared_positions(panel, snvs, CHROM).select("file", "ord", "id", "pos", "a1", "a2")


def _concordant(spark, data_dir, genes):
    return concordant_for(table(spark, data_dir, "panel_bim"), table(spark, data_dir, "sample_bim"),
                          windows(spark, data_dir, genes), CHROM)


def concordant_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """HLA_A concordant panel variants; also written as a headerless TSV in ord order."""
    result = _concordant(spark, data_dir, [GENE]).select("ord", "chr", "id", "dist", "pos", "a1", "a2")
    path = out_dir or work_dir(spark, "matched-variants")
    write_variants(result, f"{path}/model_snps_used_{GENE}.bim")
    return result


def multi_gene_concordant_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordant panel SNP lines of every locus in one job."""
    return _concordant(spark, data_dir, None).select("gene", "ord", "id", "pos", "a1", "a2")


def swapped_allele_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLA_A concordant lines whose array row lists the alleles in the opposite order."""
    c = mat.swapped_allele_matches(_concordant(spark, data_dir, [GENE]))
    return c.select(F.col("ord").alias("panel_ord"), F.col("id").alias("panel_id"),
                    "sample_ord", "sample_id", "pos")


def parse_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel ids split into chromosome, position, REF and ALT."""
    p = variants(spark, data_dir, "panel_bim").filter(~F.col("id").startswith("HLA"))
    pos_text = id_field("id", 2)
    return p.select("file", "ord", "id", id_field("id", 1).alias("id_chr"),
                    F.when(pos_text.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(split(id, ':')[1] AS BIGINT)"))
                    .alias("id_pos"),
                    id_field("id", 3).alias("ref"), id_field("id", 4).alias("alt"))


def _panel_in_window(spark, data_dir):
    return mat.panel_window_snps(variants(spark, data_dir, "panel_bim"),
                                 windows(spark, data_dir, [GENE]), CHROM)


def usable_target_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target lines whose id exactly equals a panel SNP id in the HLA_A window."""
    target = variants(spark, data_dir, "target_bim")
    return mat.usable_target_variants(target, _panel_in_window(spark, data_dir)).select(
        "file", "ord", "id", "pos")


def target_variant_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target lines matching an HLA_A-window panel SNP by position and alleles but not by id."""
    target = variants(spark, data_dir, "target_bim")
    return mat.target_variant_mismatches(target, _panel_in_window(spark, data_dir), CHROM)


def gene_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per locus: panel SNP, array and concordant lines inside its window."""
    w = windows(spark, data_dir)
    panel = variants(spark, data_dir, "panel_bim")
    sample = variants(spark, data_dir, "sample_bim")
    conc = _concordant(spark, data_dir, None)
    return mat.gene_window_summary(w, panel, sample, conc, CHROM)


# Reference SQL (DuckDB) of the variant queries, over tables registered as views.
_SNV = ("len(string_split(id, ':')) >= 4 AND length(split_part(id, ':', 3)) = 1 "
        "AND length(split_part(id, ':', 4)) = 1")

LOCUS_WINDOW_VARIANTS_SQL = f"""WITH {sql_bim('sample_bim', 'sv')}, {sql_window('HLA_A')}
SELECT s.ord, s.chr, s.id, s.pos, s.a1, s.a2 FROM sv s JOIN win w
  ON s.chrom = w.chrom AND s.pos > w.lo AND s.pos < w.hi"""

SNV_SAMPLE_VARIANTS_SQL = f"""WITH {sql_bim('sample_bim', 'sv')}, {sql_window('HLA_A')}
SELECT s.ord, s.id, s.pos, split_part(s.id, ':', 3) AS ref, split_part(s.id, ':', 4) AS alt, s.a1, s.a2
FROM sv s JOIN win w ON s.chrom = w.chrom AND s.pos > w.lo AND s.pos < w.hi WHERE {_SNV}"""

FIRST_VARIANT_PER_POSITION_SQL = f"""WITH {sql_concordant('HLA_A')}
SELECT pos, ord, id, a1, a2 FROM firsts"""

SHARED_POSITIONS_SQL = f"""WITH {sql_concordant('HLA_A')}
SELECT p.file, p.ord, p.id, p.pos, p.a1, p.a2 FROM psnp p
WHERE EXISTS (SELECT 1 FROM snv s WHERE s.chrom = p.chrom AND s.pos = p.pos)"""

CONCORDANT_VARIANTS_SQL = f"""WITH {sql_concordant('HLA_A')}
SELECT ord, chr, id, dist, pos, a1, a2 FROM conc"""

MULTI_GENE_CONCORDANT_VARIANTS_SQL = f"""WITH {sql_concordant(None)}
SELECT gene, ord, id, pos, a1, a2 FROM conc"""

SWAPPED_ALLELE_MATCHES_SQL = f"""WITH {sql_concordant('HLA_A')}
SELECT ord AS panel_ord, id AS panel_id, sample_ord, sample_id, pos FROM conc
WHERE sample_a1 = a2 AND sample_a2 = a1"""

PARSE_VARIANT_IDS_SQL = f"""WITH {sql_bim('panel_bim', 'pv')},
x AS (SELECT file, ord, id, string_split(id, ':') AS f FROM pv WHERE NOT starts_with(id, 'HLA'))
SELECT file, ord, id, f[1] AS id_chr,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id_pos,
       f[3] AS ref, f[4] AS alt FROM x"""

_PANEL_WINDOW = f"""{sql_bim('panel_bim', 'pv')}, {sql_bim('target_bim', 'tv')}, {sql_window('HLA_A')},
pw AS (SELECT p.* FROM pv p JOIN win w ON p.chrom = w.chrom AND p.pos > w.lo AND p.pos < w.hi
       WHERE p.chrom = '6' AND NOT starts_with(p.id, 'HLA'))"""

USABLE_TARGET_VARIANTS_SQL = f"""WITH {_PANEL_WINDOW}
SELECT file, ord, id, pos FROM tv WHERE id IN (SELECT id FROM pw)"""

TARGET_VARIANT_MISMATCHES_SQL = f"""WITH {_PANEL_WINDOW}
SELECT t.ord AS target_ord, t.id AS target_id, p.ord AS panel_ord, p.id AS panel_id, t.pos,
       (t.a1 = p.a2 AND t.a2 = p.a1) AS swapped
FROM tv t JOIN pw p ON t.chrom = '6' AND t.chrom = p.chrom AND t.pos = p.pos
 AND least(t.a1, t.a2) = least(p.a1, p.a2) AND greatest(t.a1, t.a2) = greatest(p.a1, p.a2)
 AND t.id <> p.id"""

GENE_WINDOW_SUMMARY_SQL = f"""WITH {sql_concordant(None)},
pw AS (SELECT w.gene, count(*) AS n FROM psnp p JOIN win w
       ON p.chrom = w.chrom AND p.pos > w.lo AND p.pos < w.hi GROUP BY w.gene),
sw AS (SELECT w.gene, count(*) AS n FROM sv s JOIN win w
       ON s.chrom = '6' AND s.chrom = w.chrom AND s.pos > w.lo AND s.pos < w.hi GROUP BY w.gene),
cw AS (SELECT gene, count(*) AS n FROM conc GROUP BY gene)
SELECT w.gene, coalesce(pw.n, 0) AS panel_in_window, coalesce(sw.n, 0) AS sample_in_window,
       coalesce(cw.n, 0) AS concordant
FROM win w LEFT JOIN pw ON w.gene = pw.gene LEFT JOIN sw ON w.gene = sw.gene LEFT JOIN cw ON w.gene = cw.gene"""
