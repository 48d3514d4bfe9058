"""Shared parameters and table loaders of the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators.loci import DEFAULT_WINDOW, gene_windows
from haplospark.sources.bim import parse_bim
from haplospark.session import stage
from haplospark.sources.phased import line_heads, select_lines
from haplospark.sources.tables import read_table

GENE = "HLA_A"
WINDOW = DEFAULT_WINDOW
CHROM = "6"
TARGET_FILE = "cohort_chr6.bgl.phased"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def heads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return line_heads(read_table(spark, data_dir, name))


def variants(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parse_bim(read_table(spark, data_dir, name))


def windows(spark: SparkSession, data_dir: str, genes: list[str] | None = None,
            window: int = WINDOW) -> DataFrame:
    return gene_windows(read_table(spark, data_dir, "loci"), genes, window)


def single_gene(spark: SparkSession, gene: str) -> DataFrame:
    """A one-row ``gene`` parameter table."""
    return spark.range(1).select(F.lit(gene).alias("gene"))


def target_file(spark: SparkSession, data_dir: str, file: str = TARGET_FILE) -> DataFrame:
    return heads(spark, data_dir, "target_phased").filter(F.col("file") == file)


def panel_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged header and allele lines of the panel's chromosome file, selected in one pass."""
    return stage(select_lines(heads(spark, data_dir, "panel_phased"), None, CHROM))


def target_lines(spark: SparkSession, data_dir: str, markers: DataFrame | None = None,
                 file: str = TARGET_FILE) -> DataFrame:
    """Staged header lines, first line and ``markers`` lines of one target file, in one pass."""
    return stage(select_lines(target_file(spark, data_dir, file), markers, None, allele_prefix=None))


# Shared DuckDB fragments for the reference SQL of the queries.  Each builds
# a CTE list over tables registered as views under their own names.

def sql_phased(table: str, alias: str) -> str:
    """CTE ``{alias}``: file, ord, tag, marker, tokens, n_tokens, has_cr of a phased table."""
    return f"""{alias}_s AS (
  SELECT file, ord, string_split(regexp_replace(line, '\\r$', ''), ' ') AS parts,
         ends_with(line, chr(13)) AS has_cr
  FROM {table}),
{alias} AS (
  SELECT file, ord, parts[1] AS tag, parts[2] AS marker, parts[3:] AS tokens,
         CAST(len(parts[3:]) AS BIGINT) AS n_tokens, has_cr,
         parts[1] IN ('P', 'I', 'fID', 'mID', 'C') AS is_header
  FROM {alias}_s)"""


def sql_bim(table: str, alias: str) -> str:
    """CTE ``{alias}``: parsed variant rows (file, ord, chr, chrom, id, dist, pos, a1, a2)."""
    return f"""{alias}_s AS (
  SELECT file, ord,
         string_split_regex(regexp_replace(regexp_replace(line, '\\r$', ''),
                                           '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f
  FROM {table}),
{alias} AS (
  SELECT file, ord, f[1] AS chr, regexp_replace(f[1], '^chr', '') AS chrom, f[2] AS id,
         TRY_CAST(f[3] AS DOUBLE) AS dist, TRY_CAST(f[4] AS BIGINT) AS pos, f[5] AS a1, f[6] AS a2
  FROM {alias}_s
  WHERE len(f) = 6 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)"""


SQL_CHR6 = "regexp_matches(file, '(^|[^0-9A-Za-z])chr6\\.[^/]*$')"


def sql_window(gene: str | None, alias: str = "win") -> str:
    """CTE ``{alias}``: gene, chrom, lo, hi of one gene (or all when ``gene`` is None)."""
    where = f"AND gene = '{gene}'" if gene else ""
    return f"""{alias} AS (
  SELECT gene, regexp_replace(chr, '^chr', '') AS chrom, anchor - 500000 AS lo, anchor + 500000 AS hi
  FROM loci WHERE lower(build) = 'grch38' {where})"""


def sql_concordant(gene: str | None) -> str:
    """CTEs through ``conc``: concordant panel lines per gene with the matched array row."""
    return f"""{sql_bim('panel_bim', 'pv')},
{sql_bim('sample_bim', 'sv')},
{sql_window(gene)},
wrows AS (
  SELECT w.gene, s.* FROM sv s JOIN win w ON s.chrom = w.chrom AND s.pos > w.lo AND s.pos < w.hi),
snv AS (
  SELECT * FROM wrows
  WHERE len(string_split(id, ':')) >= 4 AND length(split_part(id, ':', 3)) = 1
    AND length(split_part(id, ':', 4)) = 1),
firsts AS (
  SELECT gene, chrom, pos, ord, id, a1, a2 FROM (
    SELECT *, row_number() OVER (PARTITION BY gene, chrom, pos ORDER BY ord) AS rn FROM snv) WHERE rn = 1),
psnp AS (SELECT * FROM pv WHERE chrom = '6' AND NOT starts_with(id, 'HLA')),
conc AS (
  SELECT f.gene, p.*, f.ord AS sample_ord, f.id AS sample_id, f.a1 AS sample_a1, f.a2 AS sample_a2
  FROM psnp p JOIN firsts f ON p.chrom = f.chrom AND p.pos = f.pos
   AND least(p.a1, p.a2) = least(f.a1, f.a2) AND greatest(p.a1, p.a2) = greatest(f.a1, f.a2))"""


def sql_gene_labels(prefix_of_gene: str, genes_cte: str) -> str:
    """CTEs through ``labels`` (gene, hap, person, allele) and ``cnt`` (gene, hap, n).

    ``genes_cte`` defines ``genes(gene)``; ``prefix_of_gene`` is an SQL
    expression over ``gene`` giving the allele-marker prefix.
    """
    return f"""{sql_phased('panel_phased', 'pl')},
{genes_cte},
width AS (
  SELECT len(tokens) AS w FROM pl WHERE {SQL_CHR6} AND tag = 'I' AND marker = 'id'
  ORDER BY ord LIMIT 1),
haps AS (SELECT CAST(unnest(range(w)) AS BIGINT) AS hap FROM width),
hla AS (
  SELECT g.gene, p.marker, p.tokens FROM pl p JOIN genes g ON starts_with(p.marker, {prefix_of_gene})
  WHERE {SQL_CHR6} AND NOT p.is_header AND starts_with(p.marker, 'HLA')),
toks AS (
  SELECT gene, marker, unnest(tokens) AS token, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap FROM hla),
pres AS (SELECT DISTINCT gene, hap, marker FROM toks WHERE token = 'T' AND hap < (SELECT w FROM width)),
cnt AS (SELECT gene, hap, count(*) AS n, min(marker) AS label FROM pres GROUP BY gene, hap),
okp AS (
  SELECT gene, hap // 2 AS person FROM cnt WHERE n = 1 GROUP BY gene, hap // 2 HAVING count(*) = 2),
labels AS (
  SELECT c.gene, c.hap, c.hap // 2 AS person, c.label AS allele FROM cnt c
  JOIN okp o ON c.gene = o.gene AND c.hap // 2 = o.person WHERE c.n = 1)"""


SQL_HLA_A_LABELS = sql_gene_labels("gene", "genes AS (SELECT 'HLA_A' AS gene)")
SQL_ALL_GENE_LABELS = sql_gene_labels(
    "gene || '_'", "genes AS (SELECT DISTINCT gene FROM loci WHERE lower(build) = 'grch38')")
