"""A cohort's VCF files turned into the files that imputation reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators.sites import ref_matches
from haplospark.session import stage
from haplospark.sources.vcf import read_vcf, sample_ids, vcf_markers, write_cohort

log = logging.getLogger(__name__)


def import_vcf(spark: SparkSession, path: str | list[str], genome: DataFrame, out_dir: str) -> DataFrame:
    """Import the VCF files below ``path``: ``marker, chr, pos, ref, alt, tokens``.

    Writes a variant and a phased file for each chromosome, and the list of rejected
    markers (``rejected``), to ``out_dir``.  Markers whose REF disagrees with the genome
    are counted and logged, and stay.
    """
    lines = read_vcf(spark, path)
    found = stage(vcf_markers(lines))
    kept = found.filter("NOT rejected").drop("rejected")
    write_cohort(kept, sample_ids(lines), out_dir)
    found.filter("rejected").select("marker").write.text(f"{out_dir}/rejected")
    wrong = ref_matches(kept.select("chr", "pos", "ref"), genome).filter("NOT ref_matches").count()
    log.info("import_vcf: REF of %d markers disagrees with the genome", wrong)
    return kept
