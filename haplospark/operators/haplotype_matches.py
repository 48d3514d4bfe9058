"""The reference haplotype that matches each target haplotype longest around a gene.

Haplotypes that share a recent ancestor agree over a long stretch, and then carry the
same HLA allele.  Each block of target haplotypes meets each block of panel haplotypes
in one group, which walks from the gene outwards until every pair has differed, and
returns only the longest match with each allele.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field, is_four_field_id
from haplospark.operators.tiles import MISSING, haplotype_vectors
from haplospark.operators.tuning import global_rank
from haplospark.session import stage

BLOCK_HAPLOTYPES = 256


def ordered_lines(target_heads: DataFrame, panel_heads: DataFrame) -> DataFrame:
    """``pos, feature_idx, ref, alt, target, panel``: the SNP markers of both files by position, then panel order.

    A repeated marker counts on its lowest-ord line.
    """

    def firsts(heads: DataFrame, name: str) -> DataFrame:
        return (heads.filter((F.col("tag") == "M") & is_four_field_id("marker")).groupBy("marker")
                .agg(F.min(F.col("ord")).alias(f"{name}_ord"), F.min_by("body", "ord").alias(name)))

    both = stage(firsts(panel_heads, "panel").join(firsts(target_heads, "target"), "marker")
                 .withColumn("pos", F.expr("try_cast(split(marker, ':')[1] AS BIGINT)")).filter("pos IS NOT NULL"))
    ranks = global_rank(both.select("marker", "pos", "panel_ord"), ["pos", "panel_ord", "marker"])
    return both.join(ranks.select("marker", F.col("rank").cast("int").alias("feature_idx")), "marker").select(
        "pos", "feature_idx", id_field("marker", 3).alias("ref"), id_field("marker", 4).alias("alt"), "target", "panel")


def match_lengths(target: np.ndarray, panel: np.ndarray, markers: Iterable[int]) -> np.ndarray:
    """For each pair of rows: markers with both calls before the first one, in this order, where they differ."""
    alive = np.ones((len(target), len(panel)), bool)
    length = np.zeros(alive.shape, np.int64)
    for m in markers:
        a, b = target[:, m, None], panel[None, :, m]
        both = (a != MISSING) & (b != MISSING)
        alive &= ~both | (a == b)
        if not alive.any():
            break
        length += alive & both
    return length


def longest_matches(target_heads: DataFrame, panel_heads: DataFrame, target_width: int, panel_width: int,
                    labels: DataFrame, anchors: DataFrame) -> DataFrame:
    """``gene, hap, panel_hap, allele, length, other_length`` for each gene and target haplotype.

    ``labels`` has ``gene, hap, allele`` for the panel haplotypes to compare with, ``anchors``
    one row per gene (``gene, anchor``).  A match runs from the anchor both ways, each until the
    two have different calls; missing calls neither end it nor count.  Ties go to the lowest panel
    haplotype.  ``other_length`` is the longest match with another allele, null without one.
    Haplotypes that match nowhere are left out.
    """
    lines = stage(ordered_lines(target_heads, panel_heads))
    # One row per gene: how many markers lie up to its anchor.
    starts = dict.fromkeys((r["gene"] for r in anchors.collect()), 0)
    starts |= {r["gene"]: r["count"] for r in lines.join(F.broadcast(anchors), F.col("pos") <= F.col("anchor"))
               .groupBy("gene").count().collect()}

    def vectors(side: str, width: int) -> DataFrame:
        calls = lines.select(F.lit(side).alias("gene"), "feature_idx", "ref", "alt", F.col(side).alias("body"))
        return haplotype_vectors(calls, width).select("hap", "x")

    def blocks(width: int) -> int:
        return -(-width // BLOCK_HAPLOTYPES)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    block = F.floor(F.col("hap") / BLOCK_HAPLOTYPES).cast("int")
    alleles = labels.groupBy("hap").agg(F.collect_list(F.struct("gene", "allele")).alias("alleles"))  # one per gene
    panel = (vectors("panel", panel_width).join(alleles, "hap")
             .select("hap", "x", "alleles", block.alias("panel_block"), every(blocks(target_width)).alias("target_block")))
    target = (vectors("target", target_width)
              .select("hap", "x", F.lit(None).cast("array<struct<gene:string,allele:string>>").alias("alleles"),
                      every(blocks(panel_width)).alias("panel_block"), block.alias("target_block")))

    def compare(table: pa.Table) -> pa.Table:
        known = np.array([a is not None for a in table["alleles"].to_pylist()])
        haps = table["hap"].to_numpy()
        calls = table["x"].combine_chunks()
        x = calls.flatten().fill_null(MISSING).to_numpy(zero_copy_only=False).reshape(len(haps), -1)
        alleles = [dict((e["gene"], e["allele"]) for e in a) for a in table["alleles"].to_pylist() if a is not None]
        target, panel = x[~known], x[known]
        target_haps, panel_haps = haps[~known], haps[known]
        out = {name: [] for name in ("gene", "hap", "allele", "panel_hap", "length")}
        for gene, start in starts.items():
            has = np.array([gene in a for a in alleles], bool)
            if not has.any() or not len(target):
                continue
            rows, names = panel[has], np.array([a[gene] for a in alleles if gene in a])
            length = match_lengths(target, rows, range(start - 1, -1, -1)) + match_lengths(target, rows, range(start, x.shape[1]))
            for allele in np.unique(names):
                own = np.flatnonzero(names == allele)
                own = own[np.argsort(panel_haps[has][own])]
                best = length[:, own].argmax(axis=1)  # the first of equals
                found = length[np.arange(len(target)), own[best]]
                out["gene"] += [gene] * len(target)
                out["hap"] += target_haps.tolist()
                out["allele"] += [str(allele)] * len(target)
                out["panel_hap"] += panel_haps[has][own[best]].tolist()
                out["length"] += found.tolist()
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))

    # (-length, panel_hap) orders matches from best to worst.
    per_allele = (panel.unionByName(target).groupBy("target_block", "panel_block")
                  .applyInArrow(compare, "gene string, hap long, allele string, panel_hap long, length long")
                  .groupBy("gene", "hap", "allele").agg(F.min(F.struct((-F.col("length")).alias("less"), "panel_hap")).alias("m")))
    # One entry per allele of the gene.
    ranked = (per_allele.groupBy("gene", "hap")
              .agg(F.sort_array(F.collect_list(F.struct("m.less", "m.panel_hap", "allele"))).alias("best")))
    first = F.get("best", 0)
    return ranked.select("gene", "hap", first["panel_hap"].alias("panel_hap"), first["allele"].alias("allele"),
                         (-first["less"]).alias("length"), (-F.get("best", 1)["less"]).alias("other_length")).filter("length > 0")
