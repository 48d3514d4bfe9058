"""Writers and stores read back exactly: models, result files, the matched-variant list, training sets."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from haplospark.operators.boosting import BoosterParams, fit, fitted_models
from haplospark.plans import models as pm
from haplospark.plans.prepare import write_training_set
from haplospark.queries.matrix import hla_a_training_set
from haplospark.sources.sinks import read_variants, write_variants
from tests.conftest import scale_dir
from tests.test_boosting import make_data, to_df


def _part_lines(folder: str, gz: bool) -> list[list[str]]:
    """Lines of each part file, in part order."""
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        opener = gzip.open if gz else open
        with opener(f, "rt") as fh:
            out.append([line.rstrip("\n") for line in fh])
    return out


ALLELES = ["HLA_T_01:01", "HLA_T_02:01", "HLA_T_03:01"]   # made up for the test


def test_model_store_round_trip(spark):
    path = tempfile.mkdtemp(prefix="models-")
    X, y, w = make_data(seed=17)
    matrix = to_df(spark, X, y, w).withColumn("gene", F.lit("HLA_T"))
    # marker names made up for the test; HLA_U has one allele, so there is nothing to train
    feats = [("HLA_T", i, f"chr6:{100 + i}:A:G", "A", "G") for i in range(X.shape[1])]
    features = spark.createDataFrame(feats, "gene string, feature_idx int, marker string, ref string, alt string")
    vocabulary = spark.createDataFrame([("HLA_T", i, a) for i, a in enumerate(ALLELES)] + [("HLA_U", 0, "HLA_U_01:01")],
                                       "gene string, label_id int, allele string")
    params = BoosterParams(max_depth=2, rounds=2, eta=0.2)
    pm.train_models(matrix, features, vocabulary, {"HLA_T": params, "HLA_U": params}, path)
    back = pm.load_models(spark, path)
    assert back.alleles == {"HLA_T": ALLELES}
    assert np.array_equal(fitted_models(back.trees, {"HLA_T": 3})["HLA_T"].margins(X), fit(to_df(spark, X, y, w), params, 3).margins(X))
    assert sorted(tuple(r) for r in back.features.collect()) == sorted(feats)
    assert spark.read.parquet(f"{path}/settings").first()["eta"] == 0.2


def test_result_files_have_headers_and_haplotype_order(spark):
    """Two genes with their own columns, written together; the second one's name sorts first."""
    rows = [("HLA_T", h, f"S{h // 2}", "chr6_a" if h % 2 == 0 else "chr6_b",
             [0.5, 0.25, 0.25] if h % 3 else [0.2, 0.3, 0.5]) for h in range(40)]
    probs = spark.createDataFrame(rows, "gene string, hap long, sample_id string, chromosome string, "
                                        "probs array<double>").repartition(4)
    other = probs.withColumn("gene", F.lit("HLA_S")).withColumn("probs", F.array(F.lit(0.25), F.lit(0.75)))
    alleles = {"HLA_T": ALLELES, "HLA_S": ["HLA_S_01:01", "HLA_S_02:01"], "HLA_V": ["HLA_V_01:01"]}
    calls = pm.hard_calls(probs.union(other), alleles)
    out = tempfile.mkdtemp(prefix="results-")
    paths = pm.write_results(calls, alleles, out)
    second = [line.split("\t") for p in _part_lines(paths["HLA_S"][0], gz=True) for line in p]
    assert second[0] == ["sample_id", "chromosome", "HLA_S_01:01", "HLA_S_02:01"]
    assert [r for r in second if r != second[0]] == [[r[2], r[3], "0.25", "0.75"] for r in rows]
    assert sorted(os.listdir(out)) == sorted(os.path.basename(p) for pair in paths.values() for p in pair)
    with pytest.raises(FileExistsError):
        pm.write_results(calls, alleles, out)
    p_path, h_path = paths["HLA_T"]
    assert p_path.endswith("imputation_results_HLA_T_probabilities.tsv.gz")
    for path, header in ((p_path, ["sample_id", "chromosome"] + ALLELES),
                         (h_path, ["sample_id", "chromosome", "hard_call"])):
        parts = [p for p in _part_lines(path, gz=True) if p]
        assert all(p[0].split("\t") == header for p in parts)
        body = [line.split("\t") for p in parts for line in p[1:]]
        assert [(r[0], r[1]) for r in body] == [(r[2], r[3]) for r in rows]
    hard = [line.split("\t")[2] for p in _part_lines(h_path, gz=True) if p for line in p[1:]]
    assert hard == ["HLA_T_01:01" if h % 3 else "HLA_T_03:01" for h in range(40)]


def test_matched_variant_file_is_headerless_and_in_file_order(spark):
    rows = [(o, "6", f"chr6:{1000 + o}:A:C", 0.0, 1000 + o, "A", "C") for o in (5, 1, 9, 3, 7)]
    df = spark.createDataFrame(rows, "ord long, chr string, id string, dist double, pos long, "
                                     "a1 string, a2 string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="bim-"), "model_snps_used_HLA_T.bim")
    write_variants(df, path)
    lines = [line for p in _part_lines(path, gz=False) for line in p]
    assert lines == [f"6\tchr6:{1000 + o}:A:C\t0.0\t{1000 + o}\tA\tC" for o in (1, 3, 5, 7, 9)]
    back = read_variants(spark, path).collect()
    assert sorted(r["pos"] for r in back) == [1001, 1003, 1005, 1007, 1009]


def test_training_set_round_trip(spark):
    ts = hla_a_training_set(spark, scale_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="training-set-")
    write_training_set(ts, path)
    for name, df, key in (("matrix", ts.matrix, "hap"), ("features", ts.features, "feature_idx"),
                          ("vocabulary", ts.vocabulary, "label_id")):
        back = spark.read.parquet(f"{path}/{name}").select(*df.columns)
        a = sorted(tuple(r) for r in df.orderBy(key).collect())
        b = sorted(tuple(r) for r in back.orderBy(key).collect())
        assert a == b, name
    assert ts.matrix.filter(F.col("gene") == "HLA_A").count() > 0
