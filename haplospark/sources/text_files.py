"""Text files on disk as line tables ``file, ord, line``, in file order.

Spark cuts a large file into splits that different tasks read.  A line's number
is its place in its split plus the lines in all earlier splits of the file.  The
lines are written once to the shared work folder before they are numbered, so a
repeated read, perhaps cut differently, cannot shift the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haplospark.session import broadcast_if_small, work_dir


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of every file below ``path``: ``file, ord, line``.

    A line ends at a line feed, a carriage return, or both; these are dropped and
    the rest stays as it is.  ``file`` is the name without folders, and ``ord``
    the number of lines before this one.  Compressed files are read as one split.
    """
    staged = work_dir(spark, "lines")
    # Ids rise with the order of lines in a task, and a task reads a split from start to end.
    (spark.read.text(path)
     .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
     .write.parquet(staged))
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    splits = splits.select("path", "split", (before - F.col("first_id")).alias("shift"))
    return lines.join(broadcast_if_small(splits), ["path", "split"]).select(
        F.substring_index("path", "/", -1).alias("file"), (F.col("id") + F.col("shift")).alias("ord"), "line")


def load_genotype_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The variant and phased files of several folders, named by source: ``source, file, ord, line``."""
    tables = [read_lines(spark, path).select(F.lit(source).alias("source"), "file", "ord", "line")
              for source, path in folders.items()]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
