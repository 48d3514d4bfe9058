"""Folds of large tables with extra columns, and site rows that differ in one column."""

from __future__ import annotations

from pyspark.sql import functions as F

from haplospark.operators.tuning import assign_folds
from haplospark.queries.sites import check_ref_alleles
from haplospark.sources.phased import of_chromosome


def test_folds_repeat_and_balance_with_wide_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("hap"), F.array(*[F.rand(i) for i in range(8)]).alias("x"))
    first, second = ({r.hap: r.fold for r in assign_folds(rows.repartition(n), 5, 1).cache().select("hap", "fold").collect()}
                     for n in (3, 16))
    assert first == second and len(first) == 20_000
    sizes = [list(first.values()).count(f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1


def test_sites_that_differ_only_in_quality_are_two_rows(spark, tmp_path):
    sites = [("6", 10, "a", "A", "C", 1.0), ("6", 10, "a", "A", "C", 2.0), ("6", 10, "a", "A", "C", 2.0)]
    spark.createDataFrame(sites, "chr string, pos long, id string, ref string, alt string, qual double").write.parquet(
        f"{tmp_path}/site_records.parquet")
    spark.createDataFrame([("chr6", 10, "a")], "chr string, pos long, base string").write.parquet(
        f"{tmp_path}/genome_bases.parquet")
    assert [tuple(r) for r in check_ref_alleles(spark, str(tmp_path)).collect()] == [("6", 10, "a", "A", "C", True)] * 2


def test_chromosome_files_are_chosen_by_equality(spark, tmp_path):
    spark.createDataFrame([("p_chr6.bim", 1), ("p_chr16.bim", 2)], "file string, ord long").write.parquet(f"{tmp_path}/t")
    chosen = of_chromosome(spark.read.parquet(f"{tmp_path}/t"), "6")
    plan = chosen._sc._jvm.PythonSQLUtils.explainString(chosen._jdf.queryExecution(), "formatted")
    assert "EqualTo(file,p_chr6.bim)" in plan
    assert [r.ord for r in chosen.collect()] == [1]
