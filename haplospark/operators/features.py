"""Feature lists and 0/1 feature matrices of panel and target haplotypes.

A feature is a concordant panel SNP whose tokens still vary across the kept
haplotypes.  Its REF and ALT come from the marker id (fields 3 and 4), never
from the variant list's a1/a2; a token equal to REF encodes 0, ALT 1, and
anything else (missing '0', '?', other letters, or a short line) is NULL.

Matrices are turned from marker lines to haplotype rows in tiles
(``operators.tiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haplospark.functions.columns import encode_token, id_field, is_four_field_id
from haplospark.operators.tiles import haplotype_vectors
from haplospark.session import broadcast_if_small
from haplospark.sources.phased import marker_lines, of_chromosome, panel_haplotypes, with_tokens


def first_marker_lines(heads: DataFrame, markers: DataFrame, chrom: str = "6") -> DataFrame:
    """Lowest-ord line of the chromosome file for each ``gene, marker`` in ``markers``.

    The join by marker id runs before any token list is split; the marker list
    is broadcast when a row count bounds it, so lines are not shuffled to meet it.
    """
    lines = marker_lines(of_chromosome(heads, chrom)).select("ord", "marker", "body")
    m = broadcast_if_small(markers.select("gene", F.col("marker").alias("_m")).distinct())
    joined = lines.join(m, lines.marker == m._m, "inner").drop("_m")
    firsts = joined.groupBy("gene", "marker").agg(F.min_by(F.struct("ord", "body"), "ord").alias("l"))
    return firsts.select("gene", "marker", F.col("l.ord").alias("ord"), F.col("l.body").alias("body"))


def select_marker_calls(heads: DataFrame, markers: DataFrame, chrom: str = "6") -> DataFrame:
    """Every token of every chromosome-file line whose marker is in ``markers`` (all lines,
    repeated ones included): ``ord, marker, hap, token``."""
    lines = marker_lines(of_chromosome(heads, chrom))
    m = broadcast_if_small(markers.select(F.col("marker").alias("_m")).distinct())
    sel = with_tokens(lines.join(m, lines.marker == m._m, "left_semi"))
    return sel.select("ord", "marker", F.posexplode("tokens").alias("hap", "token")) \
              .withColumn("hap", F.col("hap").cast("long"))


def training_features(heads: DataFrame, concordant: DataFrame, labels: DataFrame,
                      chrom: str = "6") -> DataFrame:
    """``gene, feature_idx, marker, ref, alt, ord`` of concordant SNPs that vary over kept haps.

    Variability is judged on the lowest-ord line of each marker, over the
    haplotypes in ``labels`` ('0' and '?' count as strings; tokens missing from
    a short line do not).  ``feature_idx`` ranks the features by file order.
    The kept-haplotype table is broadcast when a row count bounds it, so the
    exploded tokens are reduced to per-marker minima and maxima before any
    shuffle.
    """
    markers = concordant.select("gene", F.col("id").alias("marker"))
    lines = with_tokens(first_marker_lines(heads, markers, chrom))
    toks = lines.select("gene", "marker", "ord", F.posexplode("tokens").alias("hap", "token"))
    kept = broadcast_if_small(labels.select("gene", "hap"))
    toks = toks.join(kept, ["gene", "hap"], "left_semi")
    varying = (toks.groupBy("gene", "marker", "ord")
               .agg(F.min("token").alias("lo"), F.max("token").alias("hi"))
               .filter(F.col("lo") != F.col("hi")))
    w = Window.partitionBy("gene").orderBy("ord")
    return varying.select(
        "gene", (F.row_number().over(w) - 1).cast("int").alias("feature_idx"),
        "marker", id_field("marker", 3).alias("ref"), id_field("marker", 4).alias("alt"), "ord")


def feature_counts(features: DataFrame) -> DataFrame:
    """One row per gene: ``gene, n_features``."""
    return features.groupBy("gene").agg(F.count(F.lit(1)).cast("int").alias("n_features"))


def feature_lines(heads: DataFrame, features: DataFrame, chrom: str = "6") -> DataFrame:
    """Each feature with its marker's first line (``body``), NULL where there is none."""
    lines = first_marker_lines(heads, features.select("gene", "marker"), chrom).select("gene", "marker", "body")
    return features.select("gene", "marker", "feature_idx", "ref", "alt").join(lines, ["gene", "marker"], "left")


def _vector(n_features: str = "n_features") -> F.Column:
    """The gathered vector, or all NULL for a haplotype that got none."""
    empty = F.expr(f"array_repeat(CAST(NULL AS TINYINT), {n_features})")
    return F.coalesce(F.col("_x"), empty)


def panel_width(heads: DataFrame, chrom: str = "6") -> int:
    """Number of haplotype columns of the chromosome's panel file (values after ``I id``)."""
    row = panel_haplotypes(heads, chrom).agg(F.count(F.lit(1)).alias("w")).first()
    return int(row["w"]) if row else 0


def panel_feature_matrix(heads: DataFrame, features: DataFrame, labels: DataFrame,
                         chrom: str = "6") -> DataFrame:
    """One row per kept haplotype: ``gene, hap, allele, label_id, weight, x``.

    ``labels`` has ``gene, hap, allele, label_id`` (and optionally ``weight``).
    """
    most = feature_counts(features).agg(F.max("n_features").alias("n")).first()["n"] or 0
    vec = haplotype_vectors(feature_lines(heads, features, chrom), panel_width(heads, chrom), most).withColumnRenamed("x", "_x")
    lab_cols = ["gene", "hap", "allele", "label_id"] + (["weight"] if "weight" in labels.columns else [])
    out = (labels.select(*lab_cols)
           .join(vec, ["gene", "hap"], "left")
           .join(F.broadcast(feature_counts(features)), "gene", "inner"))
    return out.withColumn("x", _vector()).drop("_x", "n_features")


def target_feature_matrix(target_heads: DataFrame, target_haps: DataFrame, features: DataFrame,
                          chrom: str = "6", width: int | None = None) -> DataFrame:
    """Every target haplotype gets exactly the model's features, in model order.

    ``target_haps`` has ``hap, sample_id`` for the chromosome file; a feature
    without a target line with exactly the same marker is NULL.  Haplotypes
    that share no marker with the model still get an all-NULL row.  ``width``
    is the file's haplotype count; by default ``target_haps`` holds all of them.
    Columns: ``gene, hap, sample_id, chromosome, x``.
    """
    width = target_haps.count() if width is None else width
    # Every haplotype of the chromosome file gets one row per gene modelled on
    # that chromosome: the per-gene counts (one row per gene) become literals.
    counts = sorted((r["gene"], r["n_features"]) for r in feature_counts(features).collect())
    vec = haplotype_vectors(feature_lines(target_heads, features, chrom), width,
                            max([n for _, n in counts], default=0)).withColumnRenamed("x", "_x")
    per_gene = F.array(*[F.struct(F.lit(g).alias("gene"), F.lit(n).alias("n_features")) for g, n in counts]) \
        if counts else F.array().cast("array<struct<gene:string,n_features:int>>")
    haps = (target_haps.select("hap", "sample_id", F.explode(per_gene).alias("_g"))
            .select("hap", "sample_id", "_g.gene", "_g.n_features"))
    out = haps.join(vec, ["gene", "hap"], "left")
    return out.select(
        "gene", "hap", "sample_id",
        F.when(F.col("hap") % 2 == 0, F.lit(f"chr{chrom}_a")).otherwise(F.lit(f"chr{chrom}_b")).alias("chromosome"),
        _vector().alias("x"))


def encode_all_calls(heads: DataFrame) -> DataFrame:
    """Every token of every four-field-id marker line: ``file, ord, marker, hap, value``."""
    lines = marker_lines(heads).filter(is_four_field_id("marker"))
    lines = with_tokens(lines).withColumn("ref", id_field("marker", 3)).withColumn("alt", id_field("marker", 4))
    toks = lines.select("file", "ord", "marker", "ref", "alt", F.posexplode("tokens").alias("hap", "token"))
    return toks.select("file", "ord", "marker", F.col("hap").cast("long").alias("hap"),
                       encode_token("token", "ref", "alt").alias("value"))
