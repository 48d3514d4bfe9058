"""Phased genotype files (``.bgl.phased``): one marker per line, one haplotype per column.

A line is ``tag marker token token ...`` separated by single spaces, after one
trailing carriage return is dropped.  Header rows carry the tags P, I, fID, mID
and C; every other line is a marker line.  The token at position ``hap``
(0-based, after tag and marker) is haplotype ``hap``'s call, and person
``hap div 2`` owns haplotypes ``2p`` and ``2p + 1``.

Lines can hold one token per haplotype of a large cohort, so readers first cut
out the tag and marker with cheap substring expressions and split the token
list only for the lines an operator selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import HEADER_TAGS, file_of_chromosome, strip_cr
from haplospark.session import broadcast_if_small, stage


def line_heads(raw: DataFrame) -> DataFrame:
    """``file, ord, tag, marker, has_cr, body`` without splitting the token list.

    ``body`` is the line without its trailing carriage return.  Tag and
    marker are cut from the line's first two fields, which end before the line
    does unless it has at most one space; only then is the CR-free body used,
    so filters on tag and marker never touch the token list.
    """
    line = F.col("line")
    body = strip_cr(line)
    first_space = F.instr(line, " ")
    two = F.substring_index(line, " ", 2)
    tag = F.when(first_space > 0, F.substring_index(line, " ", 1)).otherwise(body)
    marker = (F.when(first_space == 0, F.lit(None).cast("string"))
              .when(F.octet_length(two) < F.octet_length(line), F.substring_index(two, " ", -1))
              .otherwise(F.substring_index(F.substring_index(body, " ", 2), " ", -1)))
    return raw.select("file", "ord", tag.alias("tag"), marker.alias("marker"),
                      line.endswith("\r").alias("has_cr"), body.alias("body"))


def with_tokens(heads: DataFrame) -> DataFrame:
    """Add ``tokens`` (fields after tag and marker) and ``n_tokens``; drops ``body``."""
    parts = F.split("body", " ")
    return (heads.withColumn("_p", parts)
            .withColumn("tokens", F.expr("slice(_p, 3, greatest(size(_p) - 2, 0))"))
            .withColumn("n_tokens", F.size("tokens").cast("long"))
            .drop("_p", "body"))


def marker_lines(heads: DataFrame) -> DataFrame:
    return heads.filter(~F.col("tag").isin(*HEADER_TAGS))


def of_chromosome(df: DataFrame, chrom: str) -> DataFrame:
    """Lines of the files named for chromosome ``chrom``.

    The file names are read first, from their own narrow column, because the
    scan can skip row groups by equal values but not by a regular expression.
    """
    names = df.select("file").distinct().filter(file_of_chromosome("file", chrom)).collect()
    return df.filter(F.col("file").isin([r["file"] for r in names]))


def calls(lines_with_tokens: DataFrame) -> DataFrame:
    """One row per token: ``file, ord, marker, hap, token``."""
    return lines_with_tokens.select(
        "file", "ord", "marker",
        F.posexplode("tokens").alias("hap", "token"),
    ).withColumn("hap", F.col("hap").cast("long"))


def id_line_values(heads: DataFrame) -> DataFrame:
    """Per file, the values of its lowest-ord ``I id`` line: ``file, values``."""
    ids = heads.filter((F.col("tag") == "I") & (F.col("marker") == "id"))
    return (ids.groupBy("file")
            .agg(F.min_by("body", "ord").alias("body"))
            .select("file", F.expr("slice(split(body, ' '), 3, greatest(size(split(body, ' ')) - 2, 0))")
                    .alias("values")))


def panel_haplotypes(heads: DataFrame, chrom: str = "6") -> DataFrame:
    """Haplotypes ``0..W-1`` of the chromosome's panel file, W = values after ``I id``.

    Columns: ``hap, person, sample_id``.
    """
    vals = id_line_values(of_chromosome(heads, chrom))
    return (vals.select(F.posexplode("values").alias("hap", "sample_id"))
            .select(F.col("hap").cast("long").alias("hap"),
                    (F.col("hap") / 2).cast("long").alias("person"),
                    "sample_id"))


def file_headers(heads: DataFrame) -> DataFrame:
    """Per file, its lowest-ord line: ``file, header_tag, header_key, values``."""
    first = heads.groupBy("file").agg(F.min_by(F.struct("tag", "marker", "body"), "ord").alias("h"))
    return first.select(
        "file",
        F.col("h.tag").alias("header_tag"),
        F.col("h.marker").alias("header_key"),
        F.col("h.body").alias("header_body"),
        F.expr("slice(split(h.body, ' '), 3, greatest(size(split(h.body, ' ')) - 2, 0))").alias("values"),
    )


def valid_header(headers: DataFrame) -> DataFrame:
    """Adds ``valid``: the header line starts with 'P pedigree ' or 'I id '."""
    body = F.col("header_body")
    return headers.withColumn(
        "valid", body.startswith("P pedigree ") | body.startswith("I id "))


def require_valid_headers(heads: DataFrame) -> DataFrame:
    """Fail when any file's first line is not a ``P pedigree`` or ``I id`` header.

    Returns the header table (one row per file), staged so that the check and
    later readers of the headers share one pass over the lines.
    """
    headers = stage(valid_header(file_headers(heads)))
    bad = [r["file"] for r in headers.filter(~F.col("valid")).select("file").collect()]
    if bad:
        raise ValueError("phased files without a 'P pedigree' or 'I id' header line: "
                         + ", ".join(sorted(bad)))
    return headers


def target_haplotypes(heads: DataFrame) -> DataFrame:
    """Haplotype identities of every file from its header line.

    Columns: ``file, hap, person, sample_id, header`` (header 'P' or 'I').
    Under a ``P pedigree`` header the sample ids are pedigree codes, kept as is.
    """
    headers = require_valid_headers(heads)
    return (headers.select("file", F.col("header_tag").alias("header"),
                           F.posexplode("values").alias("hap", "sample_id"))
            .select("file", F.col("hap").cast("long").alias("hap"),
                    (F.col("hap") / 2).cast("long").alias("person"),
                    "sample_id", "header"))


def select_lines(heads: DataFrame, markers: DataFrame | None = None, chrom: str | None = None,
                 allele_prefix: str | None = "HLA") -> DataFrame:
    """The lines a preparation or imputation job reads, taken in one pass over ``heads``.

    Keeps, from the chromosome's file (every file when ``chrom`` is None):
    header lines, each file's first line (so header checks still see it),
    marker lines whose marker starts with ``allele_prefix``, and marker lines
    whose marker is in ``markers`` (a one-column ``marker`` table).  The
    marker table is broadcast only after a row count bounds it; otherwise the
    join shuffles.  Every repeated line is kept, so first-line and
    lowest-ord rules give the same answer on the selection as on ``heads``.
    """
    lines = of_chromosome(heads, chrom) if chrom is not None else heads
    # File and ord are two narrow columns, so finding each file's first line
    # reads little of the table; there is one row per file.
    firsts = (lines.groupBy("file").agg(F.min("ord").alias("_first_ord"))
              .withColumnRenamed("file", "_first_file"))
    keep = F.col("tag").isin(*HEADER_TAGS) | F.col("_first_ord").isNotNull()
    if allele_prefix:
        keep = keep | F.coalesce(F.col("marker").startswith(allele_prefix), F.lit(False))
    out = lines.join(F.broadcast(firsts),
                     (lines.file == firsts._first_file) & (lines.ord == firsts._first_ord), "left")
    if markers is not None:
        m = broadcast_if_small(markers.select(F.col("marker").alias("_sel")).distinct())
        out = out.join(m, out.marker == m._sel, "left")
        keep = keep | F.col("_sel").isNotNull()
    return out.filter(keep).select(*heads.columns)
