"""HLA allele labels of panel haplotypes.

The panel's chromosome-6 file carries one line per HLA allele whose token is
'T' on haplotypes that carry it.  A haplotype's count for a gene is the number
of distinct allele markers present on it; a person is complete for a gene when
both haplotypes have exactly one, and that marker is the haplotype's label.

Every table carries ``gene`` so one job can label all loci.  Allele lines are
selected by prefix before the token list is split, and the per-gene prefix
table is broadcast (one row per gene).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haplospark.functions.columns import ALLELE_PRESENT, two_field_label
from haplospark.session import broadcast_if_small
from haplospark.sources.phased import marker_lines, of_chromosome, with_tokens


def gene_prefixes(genes: DataFrame, with_separator: bool) -> DataFrame:
    """``gene, prefix``: the gene name, followed by '_' when ``with_separator``."""
    prefix = F.concat("gene", F.lit("_")) if with_separator else F.col("gene")
    return genes.select("gene", prefix.alias("prefix")).distinct()


def allele_lines(heads: DataFrame, prefixes: DataFrame, chrom: str = "6") -> DataFrame:
    """Allele-marker lines of the chromosome file tagged with each gene whose prefix they carry.

    The prefix table has one row per locus, so it is read into a literal
    array and each line keeps the genes whose prefix it starts with (no join).
    """
    pairs = sorted((r["gene"], r["prefix"]) for r in prefixes.collect())
    table = F.array(*[F.struct(F.lit(g).alias("gene"), F.lit(p).alias("prefix")) for g, p in pairs]) \
        if pairs else F.array().cast("array<struct<gene:string,prefix:string>>")
    lines = marker_lines(of_chromosome(heads, chrom)).filter(F.col("marker").startswith("HLA"))
    matched = F.filter(table, lambda e: F.col("marker").startswith(e["prefix"]))
    return (lines.withColumn("_g", F.explode(matched))
            .withColumn("gene", F.col("_g.gene")).drop("_g"))


def present_alleles(heads: DataFrame, haps: DataFrame, prefixes: DataFrame,
                    present: str = ALLELE_PRESENT, chrom: str = "6") -> DataFrame:
    """Distinct ``gene, hap, marker`` where the allele's token is exactly ``present``.

    Only haplotypes of ``haps`` (``0..W-1``) count; tokens missing from short
    lines are absent.
    """
    lines = with_tokens(allele_lines(heads, prefixes, chrom))
    width = haps.count()
    toks = (lines.select("gene", "marker", F.posexplode("tokens").alias("hap", "token"))
            .filter((F.col("token") == present) & (F.col("hap") < width))
            .withColumn("hap", F.col("hap").cast("long")))
    return toks.select("gene", "hap", "marker").distinct()


def presence_counts(present_rows: DataFrame) -> DataFrame:
    """``gene, hap, n, label`` for haplotypes with at least one present allele."""
    return (present_rows.groupBy("gene", "hap")
            .agg(F.count(F.lit(1)).alias("n"), F.min("marker").alias("label"))
            .withColumn("person", (F.col("hap") / 2).cast("long")))


def presence_with_zeros(haps: DataFrame, counts: DataFrame, gene: str) -> DataFrame:
    """One row per haplotype of ``haps`` for one gene, ``n_present`` 0 when none is present."""
    c = counts.filter(F.col("gene") == gene).select("hap", "n")
    return (haps.join(c, "hap", "left")
            .select("hap", "person", F.coalesce("n", F.lit(0)).cast("long").alias("n_present")))


def complete_labels(counts: DataFrame) -> DataFrame:
    """Haplotypes of persons whose two haplotypes each carry exactly one allele of the gene.

    Columns ``gene, hap, person, allele``.  Persons are kept or dropped whole.
    """
    single = counts.filter(F.col("n") == 1)
    persons = (single.groupBy("gene", "person").agg(F.count(F.lit(1)).alias("_k"))
               .filter(F.col("_k") == 2).drop("_k"))
    return (single.join(persons, ["gene", "person"], "left_semi")
            .select("gene", "hap", "person", F.col("label").alias("allele")))


def incomplete_people(haps: DataFrame, counts: DataFrame, gene: str) -> DataFrame:
    """Persons with a haplotype that carries no allele of the gene, or more than one."""
    per_hap = presence_with_zeros(haps, counts, gene)
    per_person = per_hap.groupBy("person").agg(
        F.max(F.when(F.col("hap") % 2 == 0, F.col("n_present"))).alias("n_a"),
        F.max(F.when(F.col("hap") % 2 == 1, F.col("n_present"))).alias("n_b"))
    return per_person.filter(~((F.col("n_a") == 1) & (F.col("n_b") == 1)))


def with_two_field_labels(labels: DataFrame) -> DataFrame:
    """Adds ``allele_two_field``; NULL where the label has no two-field match."""
    return labels.withColumn("allele_two_field", two_field_label("allele"))


def allele_counts(labels: DataFrame, label_col: str = "allele") -> DataFrame:
    """``gene, allele, n``: haplotypes per label."""
    return (labels.groupBy("gene", F.col(label_col).alias("allele"))
            .agg(F.count(F.lit(1)).alias("n")))


def min_allele_count(labels: DataFrame, min_ac: int, label_col: str = "allele") -> DataFrame:
    """Haplotypes whose label occurs at least ``min_ac`` times (single haplotypes removed).

    Adds ``n``, the label's count.  A common allele can carry a large share of
    all haplotypes, so counts are aggregated map-side (one row per label) and
    joined back, rather than gathering each label's haplotypes in a window.
    """
    counts = (labels.groupBy("gene", label_col).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_ac))
    return labels.join(broadcast_if_small(counts), ["gene", label_col], "inner")


def label_vocabulary(counts: DataFrame) -> DataFrame:
    """``gene, label_id, allele, n``: labels sorted as byte strings and coded 0..K-1.

    The input has one row per (gene, label); a gene's vocabulary is its number
    of classes, so ranking it in one window partition per gene is cheap.
    """
    w = Window.partitionBy("gene").orderBy("allele")
    return counts.select("gene", (F.row_number().over(w) - 1).cast("int").alias("label_id"),
                         "allele", "n")


def class_weights(vocab: DataFrame) -> DataFrame:
    """Adds ``weight`` = the gene's smallest class count / own count, in (0, 1]."""
    w = Window.partitionBy("gene")
    return vocab.withColumn("weight", F.min("n").over(w) / F.col("n"))


def labelled_haplotypes(labels: DataFrame) -> DataFrame:
    """Complete haplotypes with ``label_id``, ``n_allele`` and ``weight``."""
    vocab = class_weights(label_vocabulary(allele_counts(labels)))
    v = vocab.select("gene", "allele", "label_id", F.col("n").alias("n_allele"), "weight")
    return labels.join(v, ["gene", "allele"], "inner")


def allele_frequencies(labels: DataFrame) -> DataFrame:
    """``gene, allele, n, freq`` among each gene's complete haplotypes."""
    counts = allele_counts(labels)
    w = Window.partitionBy("gene")
    return counts.withColumn("freq", F.col("n") / F.sum("n").over(w))


def person_genotypes(labels: DataFrame) -> DataFrame:
    """Two-allele genotype of every complete person: ``person, gene, allele_a, allele_b``."""
    return labels.groupBy("person", "gene").agg(
        F.max(F.when(F.col("hap") % 2 == 0, F.col("allele"))).alias("allele_a"),
        F.max(F.when(F.col("hap") % 2 == 1, F.col("allele"))).alias("allele_b"))


def cooccurrence(labels: DataFrame, gene_x: str, gene_y: str) -> DataFrame:
    """Label pairs of two genes on haplotypes kept for both: ``x, y, n, share``."""
    x = labels.filter(F.col("gene") == gene_x).select("hap", F.col("allele").alias("x"))
    y = labels.filter(F.col("gene") == gene_y).select("hap", F.col("allele").alias("y"))
    pairs = x.join(y, "hap", "inner").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    # The pair table has at most (classes of x) * (classes of y) rows.
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
