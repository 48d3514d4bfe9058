"""Preparation: from a labelled panel and an array SNP list to training sets.

For each requested gene the plan

1. keeps array SNPs inside the gene window (first row per position),
2. matches panel SNPs by position and unordered allele pair,
3. labels panel haplotypes from the allele lines, dropping whole persons
   whose haplotypes carry no allele or more than one,
4. keeps concordant SNPs that still vary over the kept haplotypes,
5. optionally reduces labels to two fields, then drops rare labels,
6. codes labels in byte order, weights classes, and gathers 0/1 vectors.

The order matters and is kept: persons are dropped before variability is
judged, and two-field labels pool their counts before the threshold applies.
All genes run in one plan; every table carries ``gene``.  The phased panel
is scanned once: only the lines preparation needs are kept and staged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.functions.columns import ALLELE_PRESENT
from haplospark.operators import features as feat
from haplospark.operators import labels as lab
from haplospark.operators import matching as mat
from haplospark.operators.loci import DEFAULT_BUILD, DEFAULT_WINDOW, gene_windows
from haplospark.sources.bim import parse_bim
from haplospark.session import stage
from haplospark.sources.phased import line_heads, panel_haplotypes, select_lines


@dataclass
class PrepareOptions:
    genes: list[str] | None = field(default_factory=lambda: ["HLA_A"])
    window: int = DEFAULT_WINDOW
    build: str | None = DEFAULT_BUILD
    min_ac: int = 1
    two_fields: bool = False
    present: str = ALLELE_PRESENT
    chrom: str = "6"
    # Allele markers belong to a gene when they start with the gene name, plus
    # '_' when set (so one gene's name never claims another gene's markers).
    prefix_separator: bool = True


@dataclass
class TrainingSet:
    """Lazy DataFrames of one preparation run; every one carries ``gene``."""
    windows: DataFrame
    concordant: DataFrame      # matched panel variant lines (panel fields)
    labels: DataFrame          # complete haplotypes: gene, hap, person, allele
    features: DataFrame        # gene, feature_idx, marker, ref, alt, ord
    vocabulary: DataFrame      # gene, label_id, allele, n, weight
    haplotypes: DataFrame      # gene, hap, allele, label_id, n_allele, weight
    matrix: DataFrame          # gene, hap, allele, label_id, weight, x
    lines: DataFrame | None = None   # staged panel lines the plan read


def concordant_for(panel_bim: DataFrame, sample_bim: DataFrame, windows: DataFrame,
                   chrom: str = "6") -> DataFrame:
    panel = parse_bim(panel_bim)
    sample = parse_bim(sample_bim)
    snvs = mat.snv_variants(mat.window_variants(sample, windows))
    firsts = mat.first_variant_per_position(snvs)
    return mat.concordant_variants(panel, firsts, chrom)


def complete_labels_for(panel_heads: DataFrame, genes: DataFrame, present: str = ALLELE_PRESENT,
                        chrom: str = "6", prefix_separator: bool = True) -> DataFrame:
    haps = panel_haplotypes(panel_heads, chrom)
    prefixes = lab.gene_prefixes(genes, prefix_separator)
    counts = lab.presence_counts(lab.present_alleles(panel_heads, haps, prefixes, present, chrom))
    return lab.complete_labels(counts)


def panel_lines(panel_phased: DataFrame, concordant: DataFrame, chrom: str = "6") -> DataFrame:
    """The panel lines preparation reads (headers, allele lines, matched SNP lines), in one pass."""
    return select_lines(line_heads(panel_phased), concordant.select(F.col("id").alias("marker")), chrom)


def prepare(panel_phased: DataFrame, panel_bim: DataFrame, sample_bim: DataFrame,
            loci: DataFrame, options: PrepareOptions | None = None) -> TrainingSet:
    """Build the training sets of the requested genes.

    The panel is read once: the matched variants are staged first, then the
    panel lines they and the allele markers need are selected and staged, and
    labels and features are staged from those lines.  The returned matrix is
    a lazy plan over the staged tables, so the large phased table is never
    scanned again.
    """
    o = options or PrepareOptions()
    windows = gene_windows(loci, o.genes, o.window, o.build)
    concordant = stage(concordant_for(panel_bim, sample_bim, windows, o.chrom))
    heads = stage(panel_lines(panel_phased, concordant, o.chrom))
    labels = stage(complete_labels_for(heads, windows.select("gene"), o.present, o.chrom,
                                       o.prefix_separator))
    features = stage(feat.training_features(heads, concordant, labels, o.chrom))

    kept = labels
    if o.two_fields:
        kept = (lab.with_two_field_labels(kept).filter(F.col("allele_two_field").isNotNull())
                .withColumn("allele", F.col("allele_two_field")).drop("allele_two_field"))
    if o.min_ac > 1:
        kept = lab.min_allele_count(kept, o.min_ac).drop("n")
    vocab = lab.class_weights(lab.label_vocabulary(lab.allele_counts(kept)))
    v = vocab.select("gene", "allele", "label_id", F.col("n").alias("n_allele"), "weight")
    haplotypes = kept.join(v, ["gene", "allele"], "inner")
    matrix = feat.panel_feature_matrix(heads, features, haplotypes, o.chrom)
    return TrainingSet(windows, concordant, labels, features, vocab, haplotypes, matrix, heads)


def write_training_set(ts: TrainingSet, out_dir: str) -> None:
    """Store features, vocabulary and matrix as Parquet, partitioned by gene."""
    ts.features.write.partitionBy("gene").parquet(f"{out_dir}/features")
    ts.vocabulary.write.partitionBy("gene").parquet(f"{out_dir}/vocabulary")
    ts.matrix.write.partitionBy("gene").parquet(f"{out_dir}/matrix")


def read_training_set(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored matrix, features and vocabulary of :func:`write_training_set`."""
    matrix, features, vocabulary = (spark.read.parquet(f"{path}/{name}") for name in ("matrix", "features", "vocabulary"))
    return matrix, features, vocabulary
