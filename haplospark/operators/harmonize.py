"""Panel ids for a target cohort's markers.

Imputation finds target markers by their exact id, so one whose id lists the same
alleles in another order counts as missing until it carries the panel's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.session import broadcast_if_small

# Variant lists and phased files of one cohort and chromosome differ only in these endings.
_ENDING = r"\.(bim|bgl\.phased)$"


def panel_ids(target: DataFrame, panel: DataFrame) -> DataFrame:
    """``file, ord, id, new_id, status`` for each target variant.

    'absent': no panel SNP has its chromosome, position and pair of alleles;
    'same': one has, with this id; 'renamed': ``new_id`` is that of the first such
    panel line; 'clash': another line of the file has that id or would get it, so
    the id stays.
    """
    place = ("chrom", "pos", "low", "high")
    pair = {"low": F.least("a1", "a2"), "high": F.greatest("a1", "a2")}
    snps = panel.filter(~F.col("id").startswith("HLA")).withColumns(pair)
    firsts = snps.groupBy(*place).agg(F.min(F.struct("ord", "id")).alias("first"))
    known = snps.select(*place, "id").distinct().withColumn("known", F.lit(True))
    found = (target.withColumns(pair).join(firsts, list(place), "left").join(known, [*place, "id"], "left")
             .select("file", "ord", "id", F.when(F.col("first").isNull(), "absent").when(F.col("known"), "same")
                     .otherwise("renamed").alias("status"), F.col("first.id").alias("panel_id"))
             .withColumn("wanted", F.when(F.col("status") == "renamed", F.col("panel_id")).otherwise(F.col("id"))))
    names = found.select("file", "ord", F.explode(F.array_distinct(F.array("id", "wanted"))).alias("wanted"))
    taken = (names.groupBy("file", "wanted").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("file", "wanted", F.lit(True).alias("taken")))
    clash = (F.col("status") == "renamed") & F.col("taken").isNotNull()
    return (found.join(taken, ["file", "wanted"], "left")
            .select("file", "ord", "id", F.when(clash, F.col("id")).otherwise(F.col("wanted")).alias("new_id"),
                    F.when(clash, "clash").otherwise(F.col("status")).alias("status")))


def _with_second_field(lines: DataFrame, before: str) -> DataFrame:
    """Put ``new_id``, where there is one, in place of the field that follows the pattern ``before``."""
    head = F.regexp_extract("line", before, 0)
    rest = F.regexp_replace(F.expr("substring(line, length(_head) + 1)"), r"^[^ \t\r]*", "")
    changed = F.when(F.col("new_id").isNull(), F.col("line")).otherwise(F.concat("_head", "new_id", rest))
    return lines.withColumn("_head", head).select("file", "ord", changed.alias("line"))


def renamed_variant_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The variant list's lines with the new ids of :func:`panel_ids`; all else stays as written."""
    new = ids.filter("status = 'renamed'").select("file", "ord", "new_id")
    return _with_second_field(lines.join(new, ["file", "ord"], "left"), r"^[ \t]*[^ \t]+[ \t]+")


def renamed_phased_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The phased files' lines with the new marker ids; headers and tokens stay as written."""
    new = (ids.filter("status = 'renamed'").groupBy(F.regexp_replace("file", _ENDING, "").alias("cohort"), "id")
           .agg(F.min_by("new_id", "ord").alias("new_id")))
    marker = F.when(F.col("line").startswith("M "), F.regexp_extract("line", r"^M ([^ \r]*)", 1))
    keyed = lines.withColumns({"cohort": F.regexp_replace("file", _ENDING, ""), "id": marker})
    return _with_second_field(keyed.join(broadcast_if_small(new), ["cohort", "id"], "left"), r"^M ")
