"""Marker quality, target harmonisation, trait association and tag SNPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import ancestry, association, haplotype_matches, harmonize, relatedness, signals
from haplospark.queries.common import (CHROM, SQL_ALL_GENE_LABELS, SQL_CHR6, heads, panel_label_lines, sql_bim, table,
                                       variants, windows)
from haplospark.queries.labels import _all_gene_labels
from haplospark.session import broadcast_if_small, stage, work_dir
from haplospark.sources.phased import of_chromosome, panel_haplotypes


def panel_marker_qc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call rate, minor allele frequency and Hardy-Weinberg test of every panel SNP; writes the markers that pass."""
    found = stage(association.marker_quality(heads(spark, data_dir, "panel_phased")))
    found.filter("passes").select("file", "marker").write.parquet(out_dir or work_dir(spark, "passing-markers"))
    return found


def harmonize_target_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give target markers the panel's ids; writes both target tables anew, to be used as inputs."""
    path = out_dir or work_dir(spark, "harmonized")
    ids = stage(harmonize.panel_ids(variants(spark, data_dir, "target_bim"), variants(spark, data_dir, "panel_bim")))
    harmonize.renamed_variant_lines(table(spark, data_dir, "target_bim"), ids).write.parquet(f"{path}/target_bim.parquet")
    harmonize.renamed_phased_lines(table(spark, data_dir, "target_phased"), ids).write.parquet(
        f"{path}/target_phased.parquet")
    return ids


def closest_panel_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target person the genetically closest panel person, by equal genotypes at the markers of both cohorts.

    A share near 1 means that the person is in both cohorts, which would flatter the imputation.
    """
    target, panel = (heads(spark, data_dir, name) for name in ("target_phased", "panel_phased"))
    names = {side: stage(panel_haplotypes(lines, CHROM).filter(F.col("hap") % 2 == 0)
                         .select(F.col("person").alias(f"{side}_person"), F.col("sample_id").alias(name)))
             for side, lines, name in (("target", target, "sample_id"), ("panel", panel, "panel_id"))}
    found = relatedness.closest_persons(target, panel, names["target"].count(), names["panel"].count())
    return (found.join(broadcast_if_small(names["target"]), "target_person").join(broadcast_if_small(names["panel"]), "panel_person")
            .select("target_person", "sample_id", "panel_person", "panel_id", "n_markers", "n_same", "share"))


def ancestry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place panel and target persons on the panel's ten leading genetic components.

    A cohort that lies apart from the panel has another ancestry, and its imputed alleles deserve less trust.
    """
    target, panel = (heads(spark, data_dir, name) for name in ("target_phased", "panel_phased"))
    persons = [panel_haplotypes(lines, CHROM).filter(F.col("hap") % 2 == 0).count() for lines in (target, panel)]
    return ancestry.ancestry_scores(target, panel, *persons)


def longest_haplotype_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every locus and target haplotype, the panel haplotype that matches it longest around the gene.

    Its allele is a second opinion on the imputed call, surer the further ``length`` is above ``other_length``.
    """
    target, panel = (of_chromosome(heads(spark, data_dir, name), CHROM) for name in ("target_phased", "panel_phased"))
    widths = [panel_haplotypes(lines, CHROM).count() for lines in (target, panel)]
    anchors = table(spark, data_dir, "loci").select("gene", "anchor")
    return haplotype_matches.longest_matches(target, panel, *widths, stage(_all_gene_labels(spark, data_dir)), anchors)


def hla_trait_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every HLA allele of every locus for association with the trait in the panel's C header line."""
    traits = association.haplotype_traits(of_chromosome(panel_label_lines(spark, data_dir), CHROM))
    return association.trait_association(_all_gene_labels(spark, data_dir), traits)


def independent_hla_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HLA alleles that are associated with the panel's trait beyond what stronger alleles explain."""
    lines = of_chromosome(panel_label_lines(spark, data_dir), CHROM)
    return signals.independent_signals(lines, association.haplotype_traits(lines))


def tag_snps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every HLA allele, the panel SNP near its gene that predicts it best."""
    lines = of_chromosome(heads(spark, data_dir, "panel_phased"), CHROM)
    return association.tag_snps(lines, stage(_all_gene_labels(spark, data_dir)), windows(spark, data_dir), CHROM)


# Reference SQL (DuckDB), over tables registered as views.
HARMONIZE_TARGET_COHORT_SQL = f"""WITH {sql_bim('panel_bim', 'pv')},
{sql_bim('target_bim', 'tv')},
w AS (SELECT t.file, t.ord, t.id,
        (SELECT count(*) FROM pv p WHERE p.chrom = t.chrom AND p.pos = t.pos AND NOT starts_with(p.id, 'HLA')
           AND least(p.a1, p.a2) = least(t.a1, t.a2) AND greatest(p.a1, p.a2) = greatest(t.a1, t.a2)) AS n,
        (SELECT count(*) FROM pv p WHERE p.chrom = t.chrom AND p.pos = t.pos AND p.id = t.id
           AND NOT starts_with(p.id, 'HLA')
           AND least(p.a1, p.a2) = least(t.a1, t.a2) AND greatest(p.a1, p.a2) = greatest(t.a1, t.a2)) AS n_same,
        (SELECT min({{'o': p.ord, 'i': p.id}}) FROM pv p WHERE p.chrom = t.chrom AND p.pos = t.pos
           AND NOT starts_with(p.id, 'HLA')
           AND least(p.a1, p.a2) = least(t.a1, t.a2) AND greatest(p.a1, p.a2) = greatest(t.a1, t.a2)).i AS pid
      FROM tv t),
s AS (SELECT file, ord, id, CASE WHEN n = 0 THEN 'absent' WHEN n_same > 0 THEN 'same' ELSE 'renamed' END AS st,
             CASE WHEN n > 0 AND n_same = 0 THEN pid ELSE id END AS want FROM w),
u AS (SELECT file, name, count(DISTINCT ord) AS k
      FROM (SELECT file, ord, id AS name FROM s UNION ALL SELECT file, ord, want FROM s) GROUP BY file, name)
SELECT s.file, s.ord, s.id, CASE WHEN st = 'renamed' AND k > 1 THEN s.id ELSE want END AS new_id,
       CASE WHEN st = 'renamed' AND k > 1 THEN 'clash' ELSE st END AS status
FROM s JOIN u ON s.file = u.file AND s.want = u.name"""

TAG_SNPS_SQL = f"""WITH {SQL_ALL_GENE_LABELS},
snp AS (SELECT marker, ord, tokens, split_part(marker, ':', 3) AS r, split_part(marker, ':', 4) AS a,
               TRY_CAST(split_part(marker, ':', 2) AS BIGINT) AS pos
        FROM pl WHERE {SQL_CHR6} AND tag = 'M' AND len(string_split(marker, ':')) = 4
        QUALIFY row_number() OVER (PARTITION BY marker ORDER BY ord) = 1),
t AS (SELECT l.gene, s.marker, s.ord, s.r, s.a, unnest(s.tokens) AS token,
             CAST(unnest(range(len(s.tokens))) AS BIGINT) AS hap
      FROM snp s JOIN loci l ON s.pos > l.anchor - 500000 AND s.pos < l.anchor + 500000
      WHERE length(s.r) = 1 AND length(s.a) = 1),
c AS (SELECT t.gene, t.marker, t.ord, t.r, t.a, b.allele, count(*) AS na, count(*) FILTER (token = a) AS nb
      FROM t JOIN labels b ON t.gene = b.gene AND t.hap = b.hap WHERE token = r OR token = a GROUP BY ALL),
d AS (SELECT *, sum(na) OVER m AS n, sum(nb) OVER m AS nalt FROM c WINDOW m AS (PARTITION BY gene, marker)),
e AS (SELECT *, CAST(n * nb - na * nalt AS DOUBLE) AS cov, CAST(na * (n - na) AS DOUBLE) * CAST(nalt * (n - nalt) AS DOUBLE) AS v
      FROM d),
f AS (SELECT *, cov * cov / v AS r2 FROM e WHERE v > 0),
g AS (SELECT *, max(r2) OVER (PARTITION BY gene, allele) AS top FROM f)
SELECT gene, allele, marker, CASE WHEN cov > 0 THEN a ELSE r END AS tag_letter, CAST(n AS BIGINT) AS n, r2
FROM g WHERE r2 >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY gene, allele ORDER BY ord) = 1"""
