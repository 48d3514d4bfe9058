"""Feature lists and 0/1 matrices for HLA_A."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import features as feat
from haplospark.plans.prepare import PrepareOptions, TrainingSet, concordant_for, prepare
from haplospark.queries.common import (CHROM, GENE, SQL_CHR6, SQL_HLA_A_LABELS, heads, sql_concordant,
                                       sql_phased, table, target_lines, windows)
from haplospark.sources import phased


def hla_a_training_set(spark: SparkSession, data_dir: str, gene: str = GENE,
                       **options) -> TrainingSet:
    """The HLA_A preparation plan with the single-gene allele prefix rule."""
    opts = PrepareOptions(genes=[gene], prefix_separator=False, **options)
    return prepare(table(spark, data_dir, "panel_phased"), table(spark, data_dir, "panel_bim"),
                   table(spark, data_dir, "sample_bim"), table(spark, data_dir, "loci"), opts)


def _concordant_markers(spark, data_dir, gene=GENE):
    c = concordant_for(table(spark, data_dir, "panel_bim"), table(spark, data_dir, "sample_bim"),
                       windows(spark, data_dir, [gene]), CHROM)
    return c


def select_panel_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel chr6 call on an HLA_A concordant marker: ``ord, marker, hap, token``."""
    markers = _concordant_markers(spark, data_dir).select(F.col("id").alias("marker"))
    return feat.select_marker_calls(heads(spark, data_dir, "panel_phased"), markers, CHROM)


def encode_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel SNP call as 0 (REF), 1 (ALT) or NULL, REF and ALT taken from the id."""
    return feat.encode_all_calls(heads(spark, data_dir, "panel_phased"))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered HLA_A features: concordant SNPs that vary over kept haplotypes."""
    return hla_a_training_set(spark, data_dir).features.select("feature_idx", "marker", "ref", "alt")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 vector per kept HLA_A haplotype with its label and label code."""
    return hla_a_training_set(spark, data_dir).matrix.select("hap", "allele", "label_id", "x")


def align_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target haplotype with exactly the HLA_A features in model order."""
    f = hla_a_training_set(spark, data_dir).features
    th = target_lines(spark, data_dir, f.select("marker"))
    haps = phased.target_haplotypes(th)
    x = feat.target_feature_matrix(th, haps, f, CHROM)
    return x.select("hap", "sample_id", "chromosome", "x")


# Reference SQL (DuckDB) of the matrix queries, over tables registered as views.
_FEATURES = f"""{SQL_HLA_A_LABELS},
{sql_concordant('HLA_A')},
cm AS (SELECT DISTINCT id AS marker FROM conc),
fl AS (SELECT marker, ord, tokens FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.marker ORDER BY p.ord) AS rn
  FROM pl p JOIN cm ON p.marker = cm.marker WHERE {SQL_CHR6} AND NOT p.is_header) WHERE rn = 1),
ft AS (SELECT marker, ord, unnest(tokens) AS token, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap FROM fl),
feat AS (
  SELECT CAST(row_number() OVER (ORDER BY ord) - 1 AS INTEGER) AS feature_idx, marker,
         split_part(marker, ':', 3) AS ref, split_part(marker, ':', 4) AS alt, ord
  FROM (SELECT marker, ord FROM ft WHERE hap IN (SELECT hap FROM labels)
        GROUP BY marker, ord HAVING count(DISTINCT token) >= 2))"""

SELECT_PANEL_MARKERS_SQL = f"""WITH {sql_phased('panel_phased', 'pl')},
{sql_concordant('HLA_A')},
sel AS (SELECT ord, marker, tokens FROM pl WHERE {SQL_CHR6} AND NOT is_header
        AND marker IN (SELECT id FROM conc))
SELECT ord, marker, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS token FROM sel"""

ENCODE_ALLELES_SQL = f"""WITH {sql_phased('panel_phased', 'pl')},
sel AS (SELECT file, ord, marker, split_part(marker, ':', 3) AS ref, split_part(marker, ':', 4) AS alt, tokens
        FROM pl WHERE NOT is_header AND len(string_split(marker, ':')) = 4),
t AS (SELECT file, ord, marker, ref, alt, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap,
             unnest(tokens) AS token FROM sel)
SELECT file, ord, marker, hap,
       CAST(CASE WHEN token = ref THEN 0 WHEN token = alt THEN 1 END AS TINYINT) AS value FROM t"""

TRAINING_FEATURES_SQL = f"""WITH {_FEATURES}
SELECT feature_idx, marker, ref, alt FROM feat"""

FEATURE_MATRIX_SQL = f"""WITH {_FEATURES},
c AS (SELECT allele, count(*) AS n FROM labels GROUP BY allele),
v AS (SELECT allele, CAST(row_number() OVER (ORDER BY allele) - 1 AS INTEGER) AS label_id FROM c),
vals AS (SELECT ft.hap, f.feature_idx,
                CAST(CASE WHEN ft.token = f.ref THEN 0 WHEN ft.token = f.alt THEN 1 END AS TINYINT) AS value
         FROM ft JOIN feat f ON ft.marker = f.marker),
grid AS (SELECT l.hap, f.feature_idx FROM labels l, feat f),
dense AS (SELECT g.hap, g.feature_idx, vals.value FROM grid g
          LEFT JOIN vals ON g.hap = vals.hap AND g.feature_idx = vals.feature_idx)
SELECT l.hap, l.allele, v.label_id,
       (SELECT list(d.value ORDER BY d.feature_idx) FROM dense d WHERE d.hap = l.hap) AS x
FROM labels l JOIN v ON l.allele = v.allele"""

ALIGN_TARGET_FEATURES_SQL = f"""WITH {_FEATURES},
{sql_phased('target_phased', 'tl')},
thdr AS (SELECT tokens FROM tl WHERE file = 'cohort_chr6.bgl.phased' ORDER BY ord LIMIT 1),
th AS (SELECT CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS sample_id FROM thdr),
tlines AS (SELECT marker, tokens FROM (
  SELECT t.*, row_number() OVER (PARTITION BY t.marker ORDER BY t.ord) AS rn FROM tl t
  WHERE t.file = 'cohort_chr6.bgl.phased' AND NOT t.is_header AND t.marker IN (SELECT marker FROM feat))
  WHERE rn = 1),
tt AS (SELECT marker, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS token FROM tlines),
vals AS (SELECT tt.hap, f.feature_idx,
                CAST(CASE WHEN tt.token = f.ref THEN 0 WHEN tt.token = f.alt THEN 1 END AS TINYINT) AS value
         FROM tt JOIN feat f ON tt.marker = f.marker),
grid AS (SELECT th.hap, f.feature_idx FROM th, feat f),
dense AS (SELECT g.hap, g.feature_idx, vals.value FROM grid g
          LEFT JOIN vals ON g.hap = vals.hap AND g.feature_idx = vals.feature_idx)
SELECT th.hap, th.sample_id, CASE WHEN th.hap % 2 = 0 THEN 'chr6_a' ELSE 'chr6_b' END AS chromosome,
       coalesce((SELECT list(d.value ORDER BY d.feature_idx) FROM dense d WHERE d.hap = th.hap),
                CAST([] AS TINYINT[])) AS x
FROM th"""
