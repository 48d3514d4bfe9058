"""Tune, train, store and apply per-gene HLA models.

A stored model is a folder of Parquet tables: the tree nodes, the ordered
feature list, the label vocabulary and the settings of every gene.  Training
writes the node table as Spark computes it, and applying models joins it to the
rows of each gene; only the vocabularies reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.operators import tuning
from haplospark.operators.boosting import BoosterParams, Fit, fit_trees, score_with_models
from haplospark.operators.features import panel_width, target_feature_matrix
from haplospark.session import broadcast_if_small, stage
from haplospark.sources.phased import panel_haplotypes, select_lines, target_haplotypes
from haplospark.sources.sinks import tab_separated, write_gene_files

log = logging.getLogger(__name__)


@dataclass
class GeneModels:
    """Models of several genes, ready to apply."""
    trees: DataFrame                # node table with ``gene``
    alleles: dict[str, list[str]]   # vocabulary in label-code order
    features: DataFrame             # gene, feature_idx, marker, ref, alt


def vocabularies(vocabulary: DataFrame) -> dict[str, list[str]]:
    """``{gene: alleles in label-code order}``."""
    rows = vocabulary.groupBy("gene").agg(F.sort_array(F.collect_list(F.struct("label_id", "allele"))).alias("v"))
    return {r["gene"]: [v["allele"] for v in r["v"]] for r in rows.collect()}


def trainable_genes(features: DataFrame, vocabulary: DataFrame) -> dict[str, int]:
    """``{gene: number of classes}`` of the genes with two classes and a feature; others are logged."""
    classes = {r["gene"]: r["n"] for r in vocabulary.groupBy("gene").agg(F.count(F.lit(1)).alias("n")).collect()}
    with_features = {r["gene"] for r in features.select("gene").distinct().collect()}
    for gene in sorted(classes):
        if classes[gene] < 2 or gene not in with_features:
            log.warning("%s: nothing to train (%d allele classes)", gene, classes[gene])
    return {g: n for g, n in sorted(classes.items()) if n >= 2 and g in with_features}


def train_models(matrix: DataFrame, features: DataFrame, vocabulary: DataFrame, params: dict[str, BoosterParams],
                 model_dir: str, weighted: bool = False) -> None:
    """Fit every trainable gene of ``params`` on all its rows, all at once, and store the models."""
    spark = matrix.sparkSession
    classes = {g: n for g, n in trainable_genes(features, vocabulary).items() if g in params}
    rows = matrix.select("gene", "hap", "label_id", "weight", "x").withColumn("fold", F.lit(-1))
    trees = fit_trees(rows, [Fit(g, n, params[g]) for g, n in classes.items()], weighted)
    settings = spark.createDataFrame([(g, n, *(float(v) for v in asdict(params[g]).values())) for g, n in classes.items()],
                                     "gene string, n_classes int, "
                                     + ", ".join(f"{k} double" for k in asdict(BoosterParams())))
    trained = F.col("gene").isin(*classes)
    trees.drop("fit", "fold").write.parquet(f"{model_dir}/trees")
    features.filter(trained).select("gene", "feature_idx", "marker", "ref", "alt").write.parquet(f"{model_dir}/features")
    vocabulary.filter(trained).select("gene", "label_id", "allele").write.parquet(f"{model_dir}/vocabulary")
    settings.write.parquet(f"{model_dir}/settings")


def load_models(spark: SparkSession, model_dir: str) -> GeneModels:
    """The models that :func:`train_models` stored."""
    alleles = vocabularies(spark.read.parquet(f"{model_dir}/vocabulary"))
    return GeneModels(spark.read.parquet(f"{model_dir}/trees"), alleles, spark.read.parquet(f"{model_dir}/features"))


def hard_calls(probs: DataFrame, alleles: dict[str, list[str]]) -> DataFrame:
    """Adds ``hard_call``, the most probable allele; ties go to the first in vocabulary order."""
    names = probs.sparkSession.createDataFrame(list(alleles.items()), "gene string, alleles array<string>")
    best = F.array_position("probs", F.array_max("probs")).cast("int")
    return (probs.join(F.broadcast(names), "gene")
            .withColumn("hard_call", F.element_at("alleles", best)).drop("alleles"))


def impute(target_heads: DataFrame, genes: GeneModels, chrom: str = "6") -> DataFrame:
    """Impute every modelled gene for every haplotype of one target phased file.

    ``target_heads`` are the file's line heads (``sources.phased.line_heads``).
    The header, first line and the models' marker lines are selected in one
    pass and staged; the file's header must be a 'P pedigree' or 'I id' line.
    Each haplotype gets the models' features by exact marker id (absent ones
    missing), K probabilities and the most probable allele.  Columns:
    ``gene, hap, sample_id, chromosome, x, probs, hard_call``.
    """
    lines = stage(select_lines(target_heads, genes.features.select("marker"), None, allele_prefix=None))
    x = stage(target_feature_matrix(lines, target_haplotypes(lines), genes.features, chrom))
    return hard_calls(score_with_models(x, genes.trees), genes.alleles)


def write_results(calls: DataFrame, alleles: dict[str, list[str]], out_dir: str) -> dict[str, tuple[str, str]]:
    """Each gene's probability and hard-call files, gzipped TSV with headers, by haplotype; returns their paths.

    One job writes the probabilities of all genes and another one their calls.
    """
    paths = []
    for kind, values, headers in (
            ("probabilities", F.array_join("probs", "\t"), {g: "\t".join(names) for g, names in alleles.items()}),
            ("hard_calls", F.col("hard_call"), {g: "hard_call" for g in alleles})):
        lines = calls.select("gene", F.col("hap").alias("position"),
                             tab_separated("sample_id", "chromosome", values).alias("line"))
        headers = {gene: f"sample_id\tchromosome\t{names}" for gene, names in headers.items()}
        paths.append(write_gene_files(lines, out_dir, f"imputation_results_{{gene}}_{kind}.tsv.gz", alleles, headers, "gzip"))
    return {gene: (paths[0][gene], paths[1][gene]) for gene in alleles}


def held_out_calls(matrix: DataFrame, gene: str, alleles: list[str], params: BoosterParams,
                   nfolds: int = 5, seed: int = 1) -> DataFrame:
    """Each haplotype's probabilities and call from the model fitted on the other folds.

    Columns: ``gene, hap, allele, probs, hard_call``.
    """
    folded = stage(tuning.assign_folds(matrix.filter(F.col("gene") == gene), nfolds, seed))
    folds = range(nfolds)
    trees = fit_trees(folded, [Fit(gene, len(alleles), params, f) for f in folds])
    return hard_calls(score_with_models(folded, trees, "fold"), {gene: alleles}) \
        .select("gene", "hap", "allele", "probs", "hard_call")


@dataclass
class HoldoutResult:
    calls: DataFrame        # gene, hap, person, true_allele, hard_call, probs (held-out haplotypes)
    report: DataFrame       # one row per gene
    genes: GeneModels


def person_folds(persons: DataFrame, nfolds: int = 5, seed: int = 1) -> DataFrame:
    """``person, fold``: persons dealt into ``nfolds`` folds by a seeded hash, staged."""
    return stage(tuning.assign_folds(persons.select("person").distinct(), nfolds, seed, key="person"))


def holdout_evaluation(ts, params: dict[str, BoosterParams], nfolds: int = 5, seed: int = 1,
                       weighted: bool = False, folds: DataFrame | None = None) -> HoldoutResult:
    """Train on all but one seeded fold of complete persons and impute the rest as a target.

    Persons are dealt into ``nfolds`` folds by a seeded hash (whole persons,
    both haplotypes together); fold 0 is held out for every gene of ``params``.
    The models train on the other persons' rows, all at once; the held-out
    haplotypes then go through the target path: their panel lines are aligned to
    the models' features by marker id, scored and called.  The report gives, per
    gene, held-out haplotypes and the share called right, and held-out persons
    with the mean genotype concordance (alleles of the unordered true pair matched
    by the called pair, over two).  ``folds`` (``person, fold``) replaces the split.
    """
    classes = {g: n for g, n in trainable_genes(ts.features, ts.vocabulary).items() if g in params}
    kept = ts.haplotypes.filter(F.col("gene").isin(*classes)).select("gene", "hap", "person", "allele")
    folds = broadcast_if_small(folds if folds is not None else person_folds(kept, nfolds, seed))
    rows = ts.matrix.withColumn("person", (F.col("hap") / 2).cast("long")).join(folds, "person")
    trees = fit_trees(rows, [Fit(g, n, params[g], 0) for g, n in classes.items()], weighted)
    alleles = {g: a for g, a in vocabularies(ts.vocabulary).items() if g in classes}
    genes = GeneModels(trees, alleles, ts.features.filter(F.col("gene").isin(*classes)))

    held = (kept.join(folds.filter(F.col("fold") == 0), "person")
            .select("gene", "hap", "person", F.col("allele").alias("true_allele")))
    ids = panel_haplotypes(ts.lines).select("hap", "sample_id")
    x = target_feature_matrix(ts.lines, ids.join(held.select("hap").distinct(), "hap"), genes.features,
                              width=panel_width(ts.lines))
    probs = score_with_models(stage(x.join(held, ["gene", "hap"])), trees)
    calls = stage(hard_calls(probs, alleles).select("gene", "hap", "person", "true_allele", "hard_call", "probs"))

    per_person = calls.groupBy("gene", "person").agg(
        F.max(F.when(F.col("hap") % 2 == 0, F.col("true_allele"))).alias("t1"),
        F.max(F.when(F.col("hap") % 2 == 1, F.col("true_allele"))).alias("t2"),
        F.max(F.when(F.col("hap") % 2 == 0, F.col("hard_call"))).alias("c1"),
        F.max(F.when(F.col("hap") % 2 == 1, F.col("hard_call"))).alias("c2"))
    same = F.greatest((F.col("t1") == F.col("c1")).cast("int") + (F.col("t2") == F.col("c2")).cast("int"),
                      (F.col("t1") == F.col("c2")).cast("int") + (F.col("t2") == F.col("c1")).cast("int"))
    persons = per_person.groupBy("gene").agg(F.count(F.lit(1)).alias("n_persons"),
                                             F.avg(same / 2.0).alias("genotype_concordance"))
    haps = calls.groupBy("gene").agg(
        F.count(F.lit(1)).alias("n_haplotypes"),
        F.avg((F.col("hard_call") == F.col("true_allele")).cast("double")).alias("haplotype_accuracy"))
    report = haps.join(persons, "gene", "inner").select(
        "gene", "n_haplotypes", "haplotype_accuracy", "n_persons", "genotype_concordance")
    return HoldoutResult(calls, report, genes)
