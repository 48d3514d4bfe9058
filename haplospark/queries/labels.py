"""HLA allele labels of the panel's haplotypes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import labels as lab
from haplospark.queries.common import (CHROM, GENE, SQL_ALL_GENE_LABELS, SQL_HLA_A_LABELS, heads,
                                       panel_label_lines, single_gene, sql_phased, table, windows)
from haplospark.sources.phased import marker_lines, panel_haplotypes

log = logging.getLogger(__name__)

MIN_AC = 5


def _gene_counts(spark, data_dir, gene=GENE):
    """Per-haplotype presence counts for one gene (markers starting with the gene name)."""
    h = panel_label_lines(spark, data_dir)
    haps = panel_haplotypes(h, CHROM)
    prefixes = lab.gene_prefixes(single_gene(spark, gene), with_separator=False)
    counts = lab.presence_counts(lab.present_alleles(h, haps, prefixes, chrom=CHROM))
    return haps, counts


def _gene_labels(spark, data_dir, gene=GENE):
    _, counts = _gene_counts(spark, data_dir, gene)
    return lab.complete_labels(counts)


def _all_gene_labels(spark, data_dir, genes=None):
    """Complete-haplotype labels of every locus (markers starting with gene name + '_')."""
    h = panel_label_lines(spark, data_dir)
    haps = panel_haplotypes(h, CHROM)
    g = windows(spark, data_dir, genes).select("gene")
    prefixes = lab.gene_prefixes(g, with_separator=True)
    return lab.complete_labels(lab.presence_counts(lab.present_alleles(h, haps, prefixes, chrom=CHROM)))


def hla_allele_markers(spark: SparkSession, data_dir: str, gene: str | None = GENE) -> DataFrame:
    """Allele-marker lines of one gene (prefix match on the literal name), one row per ord."""
    prefix = gene if gene else "HLA"
    m = marker_lines(heads(spark, data_dir, "panel_phased"))
    return m.filter(F.col("marker").startswith(prefix)).select("file", "ord", "marker")


def presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLA_A allele markers present on each panel haplotype, zero included."""
    haps, counts = _gene_counts(spark, data_dir)
    return lab.presence_with_zeros(haps, counts, GENE)


def incomplete_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons removed for HLA_A because a haplotype carries no allele or more than one."""
    haps, counts = _gene_counts(spark, data_dir)
    return lab.incomplete_people(haps, counts, GENE)


def collapse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HLA_A label per haplotype of a complete person."""
    return _gene_labels(spark, data_dir).select("hap", "allele")


def two_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLA_A labels at two-field resolution; haplotypes without a match are dropped and counted."""
    t = lab.with_two_field_labels(_gene_labels(spark, data_dir))
    dropped = t.filter(F.col("allele_two_field").isNull()).count()
    log.info("two_field_labels: %d haplotypes dropped for labels without a two-field match", dropped)
    return t.filter(F.col("allele_two_field").isNotNull()).select("hap", "allele", "allele_two_field")


def allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete panel haplotypes per HLA_A allele."""
    return lab.allele_counts(_gene_labels(spark, data_dir)).select("allele", "n")


def min_allele_count_haplotypes(spark: SparkSession, data_dir: str, min_ac: int = MIN_AC) -> DataFrame:
    """Complete HLA_A haplotypes whose two-field label occurs at least ``min_ac`` times."""
    t = lab.with_two_field_labels(_gene_labels(spark, data_dir))
    t = t.filter(F.col("allele_two_field").isNotNull()).select(
        "gene", "hap", F.col("allele_two_field").alias("allele"))
    return lab.min_allele_count(t, min_ac).select("hap", "allele", "n")


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HLA_A allele vocabulary in byte order with integer codes."""
    v = lab.label_vocabulary(lab.allele_counts(_gene_labels(spark, data_dir)))
    return v.select("label_id", "allele", "n")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HLA_A allele: count and the weight that balances rare classes."""
    v = lab.class_weights(lab.label_vocabulary(lab.allele_counts(_gene_labels(spark, data_dir))))
    return v.select("allele", "n", "weight")


def labelled_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haplotypes that can train an HLA_A model, with label, code, class size and weight."""
    lh = lab.labelled_haplotypes(_gene_labels(spark, data_dir))
    return lh.select("hap", "person", "allele", "label_id", "n_allele", "weight")


def allele_frequencies_all_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele frequencies among complete haplotypes for every locus."""
    return lab.allele_frequencies(_all_gene_labels(spark, data_dir)).select("gene", "allele", "n", "freq")


def person_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-allele genotype of every complete panel person for every locus."""
    return lab.person_genotypes(_all_gene_labels(spark, data_dir)).select(
        "person", "gene", "allele_a", "allele_b")


def allele_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often HLA_DRB1 and HLA_DQB1 labels share a haplotype kept for both genes."""
    labels = _all_gene_labels(spark, data_dir, ["HLA_DRB1", "HLA_DQB1"])
    c = lab.cooccurrence(labels, "HLA_DRB1", "HLA_DQB1")
    return c.select(F.col("x").alias("drb1"), F.col("y").alias("dqb1"), "n", "share")


# Reference SQL (DuckDB) of the label queries, over tables registered as views.

PRESENCE_COUNTS_SQL = f"""WITH {SQL_HLA_A_LABELS}
SELECT h.hap, h.hap // 2 AS person, CAST(coalesce(c.n, 0) AS BIGINT) AS n_present
FROM haps h LEFT JOIN cnt c ON h.hap = c.hap"""

INCOMPLETE_PEOPLE_SQL = f"""WITH {SQL_HLA_A_LABELS},
ph AS (SELECT h.hap, coalesce(c.n, 0) AS n FROM haps h LEFT JOIN cnt c ON h.hap = c.hap)
SELECT hap // 2 AS person, CAST(max(CASE WHEN hap % 2 = 0 THEN n END) AS BIGINT) AS n_a,
       CAST(max(CASE WHEN hap % 2 = 1 THEN n END) AS BIGINT) AS n_b
FROM ph GROUP BY hap // 2
HAVING NOT (max(CASE WHEN hap % 2 = 0 THEN n END) = 1 AND max(CASE WHEN hap % 2 = 1 THEN n END) = 1)"""

COLLAPSE_LABELS_SQL = f"""WITH {SQL_HLA_A_LABELS}
SELECT hap, allele FROM labels"""

TWO_FIELD_LABELS_SQL = f"""WITH {SQL_HLA_A_LABELS},
t AS (SELECT hap, allele, regexp_extract(allele, 'HLA_[A-Za-z0-9_]*:[0-9]*') AS two FROM labels)
SELECT hap, allele, two AS allele_two_field FROM t WHERE two <> ''"""

ALLELE_COUNTS_SQL = f"""WITH {SQL_HLA_A_LABELS}
SELECT allele, count(*) AS n FROM labels GROUP BY allele"""

MIN_ALLELE_COUNT_HAPLOTYPES_SQL = f"""WITH {SQL_HLA_A_LABELS},
t AS (SELECT hap, regexp_extract(allele, 'HLA_[A-Za-z0-9_]*:[0-9]*') AS allele FROM labels),
k AS (SELECT hap, allele, count(*) OVER (PARTITION BY allele) AS n FROM t WHERE allele <> '')
SELECT hap, allele, n FROM k WHERE n >= 5"""

LABEL_VOCABULARY_SQL = f"""WITH {SQL_HLA_A_LABELS},
c AS (SELECT allele, count(*) AS n FROM labels GROUP BY allele)
SELECT CAST(row_number() OVER (ORDER BY allele) - 1 AS INTEGER) AS label_id, allele, n FROM c"""

CLASS_WEIGHTS_SQL = f"""WITH {SQL_HLA_A_LABELS},
c AS (SELECT allele, count(*) AS n FROM labels GROUP BY allele)
SELECT allele, n, (SELECT min(n) FROM c) / n AS weight FROM c"""

LABELLED_HAPLOTYPES_SQL = f"""WITH {SQL_HLA_A_LABELS},
c AS (SELECT allele, count(*) AS n FROM labels GROUP BY allele),
v AS (SELECT allele, n, CAST(row_number() OVER (ORDER BY allele) - 1 AS INTEGER) AS label_id,
             (SELECT min(n) FROM c) / n AS weight FROM c)
SELECT l.hap, l.person, l.allele, v.label_id, v.n AS n_allele, v.weight
FROM labels l JOIN v ON l.allele = v.allele"""

ALLELE_FREQUENCIES_ALL_GENES_SQL = f"""WITH {SQL_ALL_GENE_LABELS},
c AS (SELECT gene, allele, count(*) AS n FROM labels GROUP BY gene, allele)
SELECT gene, allele, n, n / sum(n) OVER (PARTITION BY gene) AS freq FROM c"""

PERSON_GENOTYPES_SQL = f"""WITH {SQL_ALL_GENE_LABELS}
SELECT person, gene, max(CASE WHEN hap % 2 = 0 THEN allele END) AS allele_a,
       max(CASE WHEN hap % 2 = 1 THEN allele END) AS allele_b
FROM labels GROUP BY person, gene"""

ALLELE_COOCCURRENCE_SQL = f"""WITH {SQL_ALL_GENE_LABELS},
p AS (SELECT x.allele AS drb1, y.allele AS dqb1 FROM labels x JOIN labels y
      ON x.hap = y.hap AND x.gene = 'HLA_DRB1' AND y.gene = 'HLA_DQB1'),
c AS (SELECT drb1, dqb1, count(*) AS n FROM p GROUP BY drb1, dqb1)
SELECT drb1, dqb1, n, n / sum(n) OVER () AS share FROM c"""

HLA_ALLELE_MARKERS_SQL = f"""WITH {sql_phased('panel_phased', 'pl')}
SELECT file, ord, marker FROM pl WHERE NOT is_header AND starts_with(marker, 'HLA_A')"""
