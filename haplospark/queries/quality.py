"""Quality checks and stage counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import matching as mat
from haplospark.operators import quality as q
from haplospark.queries.common import (CHROM, GENE, TARGET_FILE, heads, sql_bim, sql_phased, table, target_lines,
                                       variants)
from haplospark.queries.labels import _gene_labels
from haplospark.queries.matrix import _concordant_markers, hla_a_training_set
from haplospark.queries.variants import _window_rows
from haplospark.session import stage, work_dir
from haplospark.sources import phased
from haplospark.sources.bim import parse_bim
from haplospark.sources.sinks import write_quarantine


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def validate_phased_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Phased marker lines with a wrong width, a carriage return or a repeated marker.

    The failing lines are staged once, appended to a quarantine table and
    returned from the staged copy, so the tables are checked in one run.
    """
    problems = stage(_union([q.phased_line_problems(heads(spark, data_dir, t), t)
                             for t in ("panel_phased", "target_phased")]))
    write_quarantine(problems, quarantine or work_dir(spark, "quarantine-phased"))
    return problems


def validate_variant_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Variant-list lines that fail to parse or whose id disagrees with the fields."""
    problems = stage(_union([q.variant_line_problems(table(spark, data_dir, t), t)
                             for t in ("panel_bim", "sample_bim", "target_bim")]))
    write_quarantine(problems, quarantine or work_dir(spark, "quarantine-variants"))
    return problems


def duplicate_marker_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker ids on more than one line of one phased file or variant list."""
    parts = [q.duplicate_phased_markers(heads(spark, data_dir, t), t)
             for t in ("panel_phased", "target_phased")]
    parts += [q.duplicate_variant_ids(table(spark, data_dir, t), t) for t in ("panel_bim", "target_bim")]
    return _union(parts)


def marker_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable-call share of each panel marker line."""
    return q.marker_call_rates(heads(spark, data_dir, "panel_phased")).select(
        "file", "ord", "marker", "n_tokens", "n_called", "width", "call_rate")


def target_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per haplotype of the target chr6 file: SNP lines and how many calls are unusable."""
    th = heads(spark, data_dir, "target_phased").filter(F.col("file") == TARGET_FILE)
    haps = phased.target_haplotypes(th)
    return q.target_missingness(th, haps).select("hap", "n_lines", "n_uncalled", "rate")


def cohort_allele_frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALT frequencies of SNP markers shared by panel and target, and their difference."""
    return q.cohort_frequency_diff(heads(spark, data_dir, "panel_phased"),
                                   heads(spark, data_dir, "target_phased"))


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each HLA_A preparation stage as ``metric, value`` rows.

    Each count is a lazily planned aggregate; the union runs as one job.
    """
    window_rows = _window_rows(spark, data_dir)
    snvs = mat.snv_variants(window_rows)
    ts = hla_a_training_set(spark, data_dir)
    features, labels, panel_heads = ts.features, ts.labels, ts.lines
    target_heads = target_lines(spark, data_dir)

    def n(name, df):
        return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")

    metrics = [
        n("panel_variants", parse_bim(table(spark, data_dir, "panel_bim"))),
        n("sample_variants", parse_bim(table(spark, data_dir, "sample_bim"))),
        n("sample_in_window", window_rows),
        n("sample_snv", snvs),
        n("dropped_short_ids", mat.short_id_rows(window_rows)),
        n("first_per_position", mat.first_variant_per_position(snvs)),
        n("concordant", _concordant_markers(spark, data_dir)),
        n("features", features),
        n("panel_haplotypes", phased.panel_haplotypes(panel_heads, CHROM)),
        n("kept_haplotypes", labels),
        labels.agg(F.count_distinct("allele").cast("long").alias("value"))
              .select(F.lit("alleles").alias("metric"), "value"),
        n("target_haplotypes", phased.target_haplotypes(target_heads)),
    ]
    return _union(metrics)


# Reference SQL (DuckDB) of the quality queries, over tables registered as views.
def _phased_problems_sql(table: str) -> str:
    return f"""SELECT '{table}' AS "table", file, ord, marker, reason FROM (
  SELECT l.file, l.ord, l.marker,
         [CASE WHEN l.n_tokens <> w.width THEN 'width' END,
          CASE WHEN l.has_cr THEN 'carriage_return' END,
          CASE WHEN l.ord > min(l.ord) OVER (PARTITION BY l.file, l.marker)
               THEN 'repeated_marker' END] AS rs
  FROM {table}_l l LEFT JOIN {table}_w w ON l.file = w.file WHERE NOT l.is_header) x,
  unnest(list_filter(rs, lambda r: r IS NOT NULL)) AS u(reason)"""


def _width_sql(table: str) -> str:
    return f"""{table}_w AS (
  SELECT file, CAST(len(tokens) AS BIGINT) AS width FROM (
    SELECT file, tokens, row_number() OVER (PARTITION BY file ORDER BY CASE WHEN tag = 'I' THEN 0 ELSE 1 END, ord) AS rn
    FROM {table}_l WHERE (tag = 'I' AND marker = 'id') OR (tag = 'P' AND marker = 'pedigree')) WHERE rn = 1)"""


VALIDATE_PHASED_LINES_SQL = f"""WITH {sql_phased('panel_phased', 'panel_phased_l')},
{sql_phased('target_phased', 'target_phased_l')},
{_width_sql('panel_phased')}, {_width_sql('target_phased')}
{_phased_problems_sql('panel_phased')}
UNION ALL
{_phased_problems_sql('target_phased')}"""


def _variant_problems_sql(table: str) -> str:
    return f"""SELECT '{table}' AS "table", file, ord, reason FROM (
  SELECT file, ord,
    CASE WHEN len(f) <> 6 THEN 'fields'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL THEN 'pos'
         WHEN NOT starts_with(f[2], 'HLA_') AND NOT (
              len(string_split(f[2], ':')) = 4
              AND regexp_replace(split_part(f[2], ':', 1), '^chr', '') = regexp_replace(f[1], '^chr', '')
              AND split_part(f[2], ':', 2) = f[4]) THEN 'id_format'
         WHEN NOT starts_with(f[2], 'HLA_') AND NOT (
              least(split_part(f[2], ':', 3), split_part(f[2], ':', 4)) = least(f[5], f[6])
              AND greatest(split_part(f[2], ':', 3), split_part(f[2], ':', 4)) = greatest(f[5], f[6]))
              THEN 'alleles' END AS reason
  FROM (SELECT file, ord, string_split_regex(regexp_replace(regexp_replace(line, '\\r$', ''),
          '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f FROM {table})) WHERE reason IS NOT NULL"""


VALIDATE_VARIANT_LINES_SQL = "\nUNION ALL\n".join(
    _variant_problems_sql(t) for t in ("panel_bim", "sample_bim", "target_bim"))


def _dup_phased_sql(table: str) -> str:
    return f"""SELECT '{table}' AS "table", file, marker, count(*) AS n, min(ord) AS first_ord
FROM {table}_l WHERE NOT is_header AND marker IS NOT NULL GROUP BY file, marker HAVING count(*) > 1"""


def _dup_bim_sql(table: str) -> str:
    return f"""SELECT '{table}' AS "table", file, marker, count(*) AS n, min(ord) AS first_ord FROM (
  SELECT file, ord, string_split_regex(regexp_replace(regexp_replace(line, '\\r$', ''),
         '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+')[2] AS marker FROM {table})
WHERE marker IS NOT NULL GROUP BY file, marker HAVING count(*) > 1"""


DUPLICATE_MARKER_IDS_SQL = f"""WITH {sql_phased('panel_phased', 'panel_phased_l')},
{sql_phased('target_phased', 'target_phased_l')}
{_dup_phased_sql('panel_phased')}
UNION ALL {_dup_phased_sql('target_phased')}
UNION ALL {_dup_bim_sql('panel_bim')}
UNION ALL {_dup_bim_sql('target_bim')}"""

MARKER_CALL_RATES_SQL = f"""WITH {sql_phased('panel_phased', 'pl')},
w AS (SELECT file, CAST(len(tokens) AS BIGINT) AS width FROM (
  SELECT file, tokens, row_number() OVER (PARTITION BY file ORDER BY ord) AS rn FROM pl
  WHERE tag = 'I' AND marker = 'id') WHERE rn = 1),
m AS (SELECT file, ord, marker, n_tokens,
        CAST(CASE WHEN starts_with(marker, 'HLA') THEN len(list_filter(tokens, lambda t: t = 'T' OR t = 'A'))
             WHEN len(string_split(marker, ':')) = 4 THEN
               len(list_filter(tokens, lambda t: t = split_part(marker, ':', 3) OR t = split_part(marker, ':', 4)))
             ELSE 0 END AS BIGINT) AS n_called
      FROM pl WHERE NOT is_header)
SELECT m.file, m.ord, m.marker, m.n_tokens, m.n_called, w.width, m.n_called / w.width AS call_rate
FROM m LEFT JOIN w ON m.file = w.file"""

TARGET_MISSINGNESS_SQL = f"""WITH {sql_phased('target_phased', 'tl')},
f AS (SELECT * FROM tl WHERE file = 'cohort_chr6.bgl.phased'),
hdr AS (SELECT tokens FROM f ORDER BY ord LIMIT 1),
haps AS (SELECT CAST(unnest(range(len(tokens))) AS BIGINT) AS hap FROM hdr),
snp AS (SELECT marker, tokens FROM f WHERE NOT is_header AND len(string_split(marker, ':')) = 4),
nl AS (SELECT count(*) AS n_lines FROM snp),
t AS (SELECT marker, CAST(unnest(range(len(tokens))) AS BIGINT) AS hap, unnest(tokens) AS token FROM snp),
called AS (SELECT hap, count(*) AS n_called FROM t
           WHERE token = split_part(marker, ':', 3) OR token = split_part(marker, ':', 4) GROUP BY hap)
SELECT h.hap, nl.n_lines, CAST(nl.n_lines - coalesce(c.n_called, 0) AS BIGINT) AS n_uncalled,
       (nl.n_lines - coalesce(c.n_called, 0)) / nl.n_lines AS rate
FROM haps h CROSS JOIN nl LEFT JOIN called c ON h.hap = c.hap"""


def _freq_sql(table: str, alias: str) -> str:
    return f"""{alias}_f AS (
  SELECT regexp_extract(file, 'chr([0-9A-Za-z]+)\\.', 1) AS fc, marker,
         len(list_filter(tokens, lambda t: t = split_part(marker, ':', 3))) AS n_ref,
         len(list_filter(tokens, lambda t: t = split_part(marker, ':', 4))) AS n_alt
  FROM (SELECT *, row_number() OVER (PARTITION BY regexp_extract(file, 'chr([0-9A-Za-z]+)\\.', 1), marker
                                     ORDER BY ord) AS rn
        FROM {alias} WHERE NOT is_header AND len(string_split(marker, ':')) = 4
          AND NOT starts_with(marker, 'HLA')) WHERE rn = 1)"""


COHORT_ALLELE_FREQUENCY_DIFF_SQL = f"""WITH {sql_phased('panel_phased', 'pl')},
{sql_phased('target_phased', 'tl')},
{_freq_sql('panel_phased', 'pl')}, {_freq_sql('target_phased', 'tl')}
SELECT p.marker, p.n_alt / (p.n_ref + p.n_alt) AS panel_freq, t.n_alt / (t.n_ref + t.n_alt) AS target_freq,
       t.n_alt / (t.n_ref + t.n_alt) - p.n_alt / (p.n_ref + p.n_alt) AS diff
FROM pl_f p JOIN tl_f t ON p.fc = t.fc AND p.marker = t.marker
WHERE p.n_ref + p.n_alt > 0 AND t.n_ref + t.n_alt > 0"""
