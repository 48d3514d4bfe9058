"""One-pass line selection, line heads on odd lines, bounded broadcasts and spreading small scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from haplospark.session import broadcast_if_small
from haplospark.sources import tables
from haplospark.sources.phased import line_heads, select_lines

LINES = "file string, ord long, line string"


def reference_heads(line: str):
    """Tag and marker as the format defines them: drop one trailing CR, split on single spaces."""
    body = line[:-1] if line.endswith("\r") else line
    parts = body.split(" ")
    return parts[0], (parts[1] if len(parts) > 1 else None), line.endswith("\r"), body


def test_line_heads_follow_the_format_on_odd_lines(spark):
    odd = ["M chr6:1:A:G A G A", "M chr6:2:C:T C T\r", "I id s1 s1 s2 s2", "M m3\r", "M\r", "M", "M ",
           "M  x y", "P pedigree\r", "M m4 A\rB", "", "\r", "fID father 0 0"]
    df = spark.createDataFrame([("f_chr6.bgl.phased", i, s) for i, s in enumerate(odd)], LINES)
    got = {r["ord"]: (r["tag"], r["marker"], r["has_cr"], r["body"]) for r in line_heads(df).collect()}
    for i, s in enumerate(odd):
        assert got[i] == reference_heads(s), repr(s)


def test_select_lines_keeps_headers_first_lines_alleles_and_listed_markers(spark):
    rows = [
        # panel-like file of chromosome 6: a marker line comes first (kept as the file's first line)
        ("p_chr6.bgl.phased", 0, "M chr6:9:A:G A G"),
        ("p_chr6.bgl.phased", 1, "I id a a b b"),
        ("p_chr6.bgl.phased", 2, "M chr6:1:A:G A G A A"),
        ("p_chr6.bgl.phased", 3, "M HLA_A_01:01 T A A T"),
        ("p_chr6.bgl.phased", 4, "M chr6:2:C:T C C T T\r"),
        ("p_chr6.bgl.phased", 9, "M chr6:1:A:G G G G G"),       # a repeat of a listed marker
        ("p_chr6.bgl.phased", 10, "M chr6:3:G:T G G G G"),      # not listed: dropped
        # another chromosome: dropped when selecting chromosome 6
        ("p_chr7.bgl.phased", 0, "I id a a b b"),
        ("p_chr7.bgl.phased", 1, "M chr6:1:A:G A A A A"),
    ]
    heads = line_heads(spark.createDataFrame(rows, LINES))
    markers = spark.createDataFrame([("chr6:1:A:G",), ("chr6:2:C:T",), ("chr6:1:A:G",)], "marker string")
    got = sorted((r["file"], r["ord"]) for r in select_lines(heads, markers, "6").collect())
    assert got == [("p_chr6.bgl.phased", o) for o in (0, 1, 2, 3, 4, 9)]
    assert select_lines(heads, markers, "6").columns == heads.columns
    # without a chromosome every file is read; without markers only headers, first lines and alleles stay
    got = sorted((r["file"], r["ord"]) for r in select_lines(heads, None, None).collect())
    assert got == [("p_chr6.bgl.phased", 0), ("p_chr6.bgl.phased", 1), ("p_chr6.bgl.phased", 3),
                   ("p_chr7.bgl.phased", 0)]


def _join_plan(big, small) -> str:
    joined = big.join(small, "k", "inner")
    return joined._sc._jvm.PythonSQLUtils.explainString(joined._jdf.queryExecution(), "simple")


def test_broadcast_only_under_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).select((F.col("id") % 50).alias("k"), "id")
        small = spark.range(20).select(F.col("id").alias("k"))
        assert "BroadcastHashJoin" in _join_plan(big, broadcast_if_small(small, max_rows=20))
        assert "BroadcastHashJoin" not in _join_plan(big, broadcast_if_small(small, max_rows=19))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_scans_are_spread_and_large_ones_left_alone(spark):
    cores = min(spark.sparkContext.defaultParallelism, tables.MANY_SPLITS)
    assert tables.spread_small_scan(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
    many = spark.range(0, 10, 1, tables.MANY_SPLITS + 3)
    assert tables.spread_small_scan(many) is many
