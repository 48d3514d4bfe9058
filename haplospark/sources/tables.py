"""Named input tables: one Parquet dataset per table under a data folder.

Text files (phased genotypes, variant lists) are stored one row per line as
``file string, ord long, line string``; ``ord`` orders lines within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_TABLES = ("panel_phased", "panel_bim", "sample_bim", "target_bim", "target_phased")
PHASED_TABLES = ("panel_phased", "target_phased")
# A scan with at least so many splits is large, and is never dealt out anew.
MANY_SPLITS = 32


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Deal out the rows of a scan that has fewer splits than the session has cores.

    Phased lines hold a token per haplotype, and the scan's tasks split and count
    them.  A small table may lie in one split, which would keep one core busy.
    Filters and column pruning still reach the scan.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, MANY_SPLITS)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_small_scan(df) if name in PHASED_TABLES else df
