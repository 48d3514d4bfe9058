"""Data-quality checks on phased files and variant lists.

Checks run per line with array expressions (``filter``/``size`` over the
token list) instead of exploding tokens, so a line is inspected in one pass
inside generated code.  Failing lines can be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haplospark.functions.columns import (ALLELE_ABSENT, ALLELE_PRESENT, HEADER_TAGS, chrom_name, id_field,
                                          is_four_field_id, n_id_fields, unordered_pair_equal)
from haplospark.session import broadcast_if_small, stage
from haplospark.sources.bim import split_bim_lines
from haplospark.sources.phased import marker_lines, with_tokens


def _usable_count(ref: F.Column, alt: F.Column) -> F.Column:
    return F.size(F.filter("tokens", lambda t: (t == ref) | (t == alt))).cast("long")


def line_summaries(heads: DataFrame) -> DataFrame:
    """One narrow row per line, staged: ``file, ord, tag, marker, n_tokens, has_cr, n_called``.

    Token lists are split once, in one pass over the lines; header widths,
    repeated-marker checks and call rates then read these rows instead of
    scanning the lines again.  ``n_called`` counts usable tokens of marker
    lines: REF or ALT (id fields 3 and 4) for four-field SNP ids, 'T' or 'A'
    for allele markers, none for other markers; it is NULL on header lines.
    """
    lines = with_tokens(heads)
    snp = is_four_field_id("marker") & ~F.col("marker").startswith("HLA")
    called = (F.when(F.col("tag").isin(*HEADER_TAGS), F.lit(None).cast("long"))
              .when(F.col("marker").startswith("HLA"),
                    _usable_count(F.lit(ALLELE_PRESENT), F.lit(ALLELE_ABSENT)))
              .when(snp, _usable_count(id_field("marker", 3), id_field("marker", 4)))
              .otherwise(F.lit(0).cast("long")))
    return stage(lines.select("file", "ord", "tag", "marker", "n_tokens", "has_cr", called.alias("n_called")))


def _marker_rows(summaries: DataFrame) -> DataFrame:
    return summaries.filter(~F.col("tag").isin(*HEADER_TAGS))


def _id_widths(summaries: DataFrame) -> DataFrame:
    """Per file, the values after its lowest-ord 'I id' line (one row per file)."""
    ids = summaries.filter((F.col("tag") == "I") & (F.col("marker") == "id"))
    return ids.groupBy("file").agg(F.min_by("n_tokens", "ord").alias("width"))


def _file_widths(summaries: DataFrame) -> DataFrame:
    """Per file, the width of its 'I id' line, or of its 'P pedigree' line when it has none."""
    hdr = summaries.filter(((F.col("tag") == "I") & (F.col("marker") == "id"))
                           | ((F.col("tag") == "P") & (F.col("marker") == "pedigree")))
    pref = F.when(F.col("tag") == "I", 0).otherwise(1)
    return hdr.groupBy("file").agg(F.min_by("n_tokens", F.struct(pref.alias("p"), "ord")).alias("width"))


def marker_call_rates(heads: DataFrame) -> DataFrame:
    """Per marker line: tokens, usable calls, file width and the call rate.

    Usable tokens are REF or ALT (id fields 3 and 4) for four-field SNP ids and
    'T' or 'A' for allele markers; other markers have no usable calls.  The
    lines are read once (:func:`line_summaries`).
    """
    s = line_summaries(heads)
    out = _marker_rows(s).select("file", "ord", "marker", "n_tokens", "n_called")
    out = out.join(F.broadcast(_id_widths(s)), "file", "left")
    return out.withColumn("call_rate", F.col("n_called") / F.col("width"))


def phased_line_problems(heads: DataFrame, table: str) -> DataFrame:
    """``table, file, ord, marker, reason`` for marker lines that break the format.

    Reasons: 'width' (token count differs from the file's width),
    'carriage_return' (line ends in CR) and 'repeated_marker' (an earlier line
    of the same file has the same marker).  The lines are read once
    (:func:`line_summaries`); the widths table has one row per file.
    """
    s = line_summaries(heads)
    lines = _marker_rows(s).select("file", "ord", "marker", "n_tokens", "has_cr")
    # A marker may repeat on many lines, so its first line is found by an
    # aggregate that combines map-side; only repeated markers are joined back.
    repeated = (lines.groupBy("file", "marker")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("ord").alias("_first"))
                .filter(F.col("_n") > 1).drop("_n"))
    lines = (lines.join(F.broadcast(_file_widths(s)), "file", "left")
             .join(broadcast_if_small(repeated), ["file", "marker"], "left"))
    reasons = F.array(
        F.when(F.col("n_tokens") != F.col("width"), F.lit("width")),
        F.when(F.col("has_cr"), F.lit("carriage_return")),
        F.when(F.col("ord") > F.col("_first"), F.lit("repeated_marker")))
    out = lines.select(F.lit(table).alias("table"), "file", "ord", "marker",
                       F.explode(F.array_compact(reasons)).alias("reason"))
    return out


def variant_line_problems(raw: DataFrame, table: str) -> DataFrame:
    """``table, file, ord, reason`` for variant-list lines that fail, first failing check only.

    Checks in order: six fields; integer pos; for non-allele ids, exactly four
    ':' fields whose first two equal chr and pos (a leading 'chr' ignored);
    id REF/ALT equal to {a1, a2} as an unordered pair.
    """
    s = split_bim_lines(raw)
    chr_ = F.get("_f", 0)
    vid = F.get("_f", 1)
    pos_text = F.get("_f", 3)
    a1, a2 = F.get("_f", 4), F.get("_f", 5)
    check_id = ~vid.startswith("HLA_")
    id_ok = ((n_id_fields(vid) == 4)
             & (chrom_name(id_field(vid, 1)) == chrom_name(chr_))
             & (id_field(vid, 2) == pos_text))
    alleles_ok = unordered_pair_equal(id_field(vid, 3), id_field(vid, 4), a1, a2)
    reason = (F.when(F.size("_f") != 6, F.lit("fields"))
              .when(F.col("_pos").isNull(), F.lit("pos"))
              .when(check_id & ~id_ok, F.lit("id_format"))
              .when(check_id & ~alleles_ok, F.lit("alleles")))
    return (s.select(F.lit(table).alias("table"), "file", "ord", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_phased_markers(heads: DataFrame, table: str) -> DataFrame:
    """Marker ids on more than one marker line of the same phased file."""
    lines = marker_lines(heads).filter(F.col("marker").isNotNull())
    return _duplicates(lines.select("file", "ord", "marker"), table)


def duplicate_variant_ids(raw: DataFrame, table: str) -> DataFrame:
    """Variant ids on more than one line of the same variant list."""
    s = split_bim_lines(raw).select("file", "ord", F.get("_f", 1).alias("marker"))
    return _duplicates(s.filter(F.col("marker").isNotNull()), table)


def _duplicates(rows: DataFrame, table: str) -> DataFrame:
    g = (rows.groupBy("file", "marker")
         .agg(F.count(F.lit(1)).alias("n"), F.min("ord").alias("first_ord"))
         .filter(F.col("n") > 1))
    return g.select(F.lit(table).alias("table"), "file", "marker", "n", "first_ord")


def target_missingness(heads: DataFrame, haps: DataFrame) -> DataFrame:
    """Per haplotype of a target file: four-field-id marker lines, uncalled ones, rate.

    ``haps`` has ``file, hap`` (from the staged header table).  A call is
    unusable when the token is neither REF nor ALT of the id, or is missing
    from a short line.  Each line is padded to its file's width, so every
    haplotype has one row per line and a single aggregate (combined map-side)
    gives both counts in one pass over the lines.
    """
    widths = haps.groupBy("file").agg(F.count(F.lit(1)).cast("int").alias("_w"))
    lines = with_tokens(marker_lines(heads).filter(is_four_field_id("marker")))
    lines = (lines.select("file", "tokens", id_field("marker", 3).alias("ref"), id_field("marker", 4).alias("alt"))
             .join(F.broadcast(widths), "file", "inner"))
    fill = F.array_repeat(F.lit(None).cast("string"), F.col("_w"))
    padded = F.slice(F.concat("tokens", fill), 1, F.col("_w"))
    toks = lines.select("file", "ref", "alt", F.posexplode(padded).alias("hap", "token"))
    usable = (F.col("token") == F.col("ref")) | (F.col("token") == F.col("alt"))
    per_hap = (toks.groupBy("file", "hap")
               .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.coalesce(usable, F.lit(False))).alias("n_called"))
               .withColumn("hap", F.col("hap").cast("long")))
    out = haps.select("file", "hap").join(per_hap, ["file", "hap"], "inner")
    n_unc = (F.col("n_lines") - F.col("n_called")).cast("long")
    return out.select("file", "hap", F.col("n_lines").cast("long").alias("n_lines"),
                      n_unc.alias("n_uncalled"), (n_unc / F.col("n_lines")).alias("rate"))


def alt_frequencies(heads: DataFrame) -> DataFrame:
    """Per (chromosome of the file, SNP marker): ALT / (REF + ALT) tokens over all haplotypes.

    A repeated marker counts once, on its lowest-ord line.  REF and ALT
    tokens are counted on each line where it is read, so only the narrow
    ``(ord, n_ref, n_alt)`` rows are shuffled to pick each marker's first line.
    """
    lines = marker_lines(heads).filter(is_four_field_id("marker") & ~F.col("marker").startswith("HLA"))
    lines = lines.withColumn("file_chrom", F.regexp_extract("file", r"chr([0-9A-Za-z]+)\.", 1))
    t = with_tokens(lines)
    ref, alt = id_field("marker", 3), id_field("marker", 4)
    counted = t.select("file_chrom", "marker", "ord",
                       F.size(F.filter("tokens", lambda x: x == ref)).cast("long").alias("n_ref"),
                       F.size(F.filter("tokens", lambda x: x == alt)).cast("long").alias("n_alt"))
    firsts = (counted.groupBy("file_chrom", "marker")
              .agg(F.min_by(F.struct("n_ref", "n_alt"), "ord").alias("c")))
    return firsts.select("file_chrom", "marker", "c.n_ref", "c.n_alt")


def cohort_frequency_diff(panel_heads: DataFrame, target_heads: DataFrame) -> DataFrame:
    """ALT frequency of shared SNP markers in panel and target, and their difference."""
    p = alt_frequencies(panel_heads).filter((F.col("n_ref") + F.col("n_alt")) > 0)
    t = alt_frequencies(target_heads).filter((F.col("n_ref") + F.col("n_alt")) > 0)
    p = p.select("file_chrom", "marker", (F.col("n_alt") / (F.col("n_ref") + F.col("n_alt"))).alias("panel_freq"))
    t = t.select("file_chrom", "marker", (F.col("n_alt") / (F.col("n_ref") + F.col("n_alt"))).alias("target_freq"))
    j = p.join(t, ["file_chrom", "marker"], "inner")
    return j.select("marker", "panel_freq", "target_freq",
                    (F.col("target_freq") - F.col("panel_freq")).alias("diff"))
