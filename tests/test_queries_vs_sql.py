"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from haplospark.queries import cohorts, labels, matrix, quality, readers, sites, trials, variants
from tests.conftest import duck_for, duck_rows, scale_dir, spark_rows

CASES = [
    (readers.read_panel_variants, readers.READ_PANEL_VARIANTS_SQL),
    (readers.read_sample_variants, readers.READ_SAMPLE_VARIANTS_SQL),
    (readers.read_target_variants, readers.READ_TARGET_VARIANTS_SQL),
    (readers.read_panel_calls, readers.READ_PANEL_CALLS_SQL),
    (readers.read_target_calls, readers.READ_TARGET_CALLS_SQL),
    (readers.read_haplotype_ids, readers.READ_HAPLOTYPE_IDS_SQL),
    (readers.attach_haplotype_ids, readers.ATTACH_HAPLOTYPE_IDS_SQL),
    (variants.locus_window_variants, variants.LOCUS_WINDOW_VARIANTS_SQL),
    (variants.snv_sample_variants, variants.SNV_SAMPLE_VARIANTS_SQL),
    (variants.first_variant_per_position, variants.FIRST_VARIANT_PER_POSITION_SQL),
    (variants.shared_positions, variants.SHARED_POSITIONS_SQL),
    (variants.concordant_variants, variants.CONCORDANT_VARIANTS_SQL),
    (variants.multi_gene_concordant_variants, variants.MULTI_GENE_CONCORDANT_VARIANTS_SQL),
    (variants.swapped_allele_matches, variants.SWAPPED_ALLELE_MATCHES_SQL),
    (variants.parse_variant_ids, variants.PARSE_VARIANT_IDS_SQL),
    (variants.usable_target_variants, variants.USABLE_TARGET_VARIANTS_SQL),
    (variants.target_variant_mismatches, variants.TARGET_VARIANT_MISMATCHES_SQL),
    (variants.gene_window_summary, variants.GENE_WINDOW_SUMMARY_SQL),
    (labels.hla_allele_markers, labels.HLA_ALLELE_MARKERS_SQL),
    (labels.presence_counts, labels.PRESENCE_COUNTS_SQL),
    (labels.incomplete_people, labels.INCOMPLETE_PEOPLE_SQL),
    (labels.collapse_labels, labels.COLLAPSE_LABELS_SQL),
    (labels.two_field_labels, labels.TWO_FIELD_LABELS_SQL),
    (labels.allele_counts, labels.ALLELE_COUNTS_SQL),
    (labels.min_allele_count_haplotypes, labels.MIN_ALLELE_COUNT_HAPLOTYPES_SQL),
    (labels.label_vocabulary, labels.LABEL_VOCABULARY_SQL),
    (labels.class_weights, labels.CLASS_WEIGHTS_SQL),
    (labels.labelled_haplotypes, labels.LABELLED_HAPLOTYPES_SQL),
    (labels.allele_frequencies_all_genes, labels.ALLELE_FREQUENCIES_ALL_GENES_SQL),
    (labels.person_genotypes, labels.PERSON_GENOTYPES_SQL),
    (labels.allele_cooccurrence, labels.ALLELE_COOCCURRENCE_SQL),
    (matrix.select_panel_markers, matrix.SELECT_PANEL_MARKERS_SQL),
    (matrix.encode_alleles, matrix.ENCODE_ALLELES_SQL),
    (matrix.training_features, matrix.TRAINING_FEATURES_SQL),
    (matrix.feature_matrix, matrix.FEATURE_MATRIX_SQL),
    (matrix.align_target_features, matrix.ALIGN_TARGET_FEATURES_SQL),
    (quality.validate_phased_lines, quality.VALIDATE_PHASED_LINES_SQL),
    (quality.validate_variant_lines, quality.VALIDATE_VARIANT_LINES_SQL),
    (quality.duplicate_marker_ids, quality.DUPLICATE_MARKER_IDS_SQL),
    (quality.marker_call_rates, quality.MARKER_CALL_RATES_SQL),
    (quality.target_missingness, quality.TARGET_MISSINGNESS_SQL),
    (quality.cohort_allele_frequency_diff, quality.COHORT_ALLELE_FREQUENCY_DIFF_SQL),
    (cohorts.harmonize_target_cohort, cohorts.HARMONIZE_TARGET_COHORT_SQL),
    (cohorts.tag_snps, cohorts.TAG_SNPS_SQL),
    (sites.split_multiallelic, sites.SPLIT_MULTIALLELIC_SQL),
    (sites.canonical_variant_ids, sites.CANONICAL_VARIANT_IDS_SQL),
    (sites.check_ref_alleles, sites.CHECK_REF_ALLELES_SQL),
    (sites.normalize_sites, sites.NORMALIZE_SITES_SQL),
    (trials.best_trial, trials.BEST_TRIAL_SQL),
    (trials.refit_settings, trials.REFIT_SETTINGS_SQL),
    (trials.cv_settings, trials.CV_SETTINGS_SQL),
    (trials.dedupe_tuning_trials, trials.DEDUPE_TUNING_TRIALS_SQL),
    (trials.tuning_history_summary, trials.TUNING_HISTORY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    data_dir = scale_dir(scale)
    df = query(spark, data_dir)
    cols, expected = duck_rows(duck_for(data_dir), sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
