"""Edge cases of labels, reading and imputation, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from haplospark.functions.columns import two_field_label
from haplospark.operators.boosting import BoosterParams, Fit, fit_trees
from haplospark.plans import models as pm
from haplospark.sources.phased import calls, line_heads, marker_lines, with_tokens
from tests.test_boosting import keyed, make_data, to_df
from tests.test_round_trips import ALLELES

LINES = "file string, ord long, line string"


def test_two_field_labels_and_misses(spark):
    names = ["HLA_A_01:01:02", "HLA_A_68:11N", "HLA_A_01:01", "HLA_A_01", "HLA_A*01:01", "HLA_DRB1_15:01:01:02"]
    df = spark.createDataFrame([(n,) for n in names], "allele string")
    got = [r["t"] for r in df.select(two_field_label("allele").alias("t")).collect()]
    assert got == ["HLA_A_01:01", "HLA_A_68:11", "HLA_A_01:01", None, None, "HLA_DRB1_15:01"]


def test_every_line_of_every_file_is_read(spark):
    rows = []
    for f, n in (("a_chr6.bgl.phased", 14), ("b_chr6.bgl.phased", 999), ("c_chr6.bgl.phased", 1500)):
        rows.append((f, 0, "I id s1 s1 s2 s2"))
        rows += [(f, i, f"M chr6:{i}:A:G A G G A") for i in range(1, n + 1)]
    heads = line_heads(spark.createDataFrame(rows, LINES).repartition(5))
    per_file = {r["file"]: r["n"] for r in
                marker_lines(heads).groupBy("file").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_file == {"a_chr6.bgl.phased": 14, "b_chr6.bgl.phased": 999, "c_chr6.bgl.phased": 1500}
    assert calls(with_tokens(marker_lines(heads))).count() == 4 * (14 + 999 + 1500)


def test_target_sharing_no_marker_gets_all_null_rows_and_one_call(spark):
    X, y, w = make_data(seed=17)
    feats = [("HLA_T", i, f"chr6:{100 + i}:A:G", "A", "G") for i in range(X.shape[1])]
    trees = fit_trees(keyed(to_df(spark, X, y, w), "HLA_T"), [Fit("HLA_T", 3, BoosterParams(max_depth=2, rounds=2))])
    genes = pm.GeneModels(trees, {"HLA_T": ALLELES},
                          spark.createDataFrame(feats, "gene string, feature_idx int, marker string, ref string, alt string"))
    # a target file whose markers the model does not use; ids made up for the test
    rows = [("cohort_chr6.bgl.phased", 0, "I id p1 p1 p2 p2 p3 p3")]
    rows += [("cohort_chr6.bgl.phased", i, f"M chr6:{5000 + i}:C:T C T C C T T") for i in range(1, 6)]
    heads = line_heads(spark.createDataFrame(rows, LINES))
    out = pm.impute(heads, genes).collect()
    assert sorted(r["hap"] for r in out) == list(range(6))
    assert all(r["x"] == [None] * len(feats) for r in out)
    assert len({r["hard_call"] for r in out}) == 1 and out[0]["hard_call"] in ALLELES
    assert [r["sample_id"] for r in sorted(out, key=lambda r: r["hap"])] == ["p1", "p1", "p2", "p2", "p3", "p3"]
    assert all(abs(sum(r["probs"]) - 1.0) < 1e-9 for r in out)
