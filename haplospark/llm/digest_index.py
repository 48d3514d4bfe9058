"""Exact duplicates, found with a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest.  New documents are
reduced to one row per digest, matched against the index with a sort-merge
anti-join that leaves the index where it lies, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.session import stage

INDEX_COLUMNS = "digest binary, keep_id long"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of the unchanged text; null counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))


class DigestIndex:
    """The texts seen so far: one row per digest, with the id of the document that stays.

    ``table`` names a table of the session's catalog, made on first use, which
    must be in a warehouse that all executors share.  ``buckets`` holds for the
    life of the table; choose it so that a bucket stays within some 100 MB.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 32):
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.createDataFrame([], INDEX_COLUMNS))

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks, each with the largest doc_id of this batch.

        New rows are staged before they are written, so a retried task appends
        what was decided and not what it would decide by then.
        """
        batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")).repartition(self.buckets, "digest")
        new = batch.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        self._append(stage(new.select("digest", "keep_id")))

    def matches(self, digests: DataFrame) -> DataFrame:
        """One row per row of ``digests``: doc_id, keep_id, group_size, kept, digest.

        ``group_size`` counts the rows of ``digests`` with that text.  A row
        stays if the index names its id; rows that repeat an id and text share
        the verdict, and a row without an id stays if no named row has its text.
        """
        sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size")).repartition(self.buckets, "digest")
        groups = sizes.join(self.entries().hint("merge"), "digest")
        return (digests.join(groups, "digest")
                .select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def add_newest_first(index: DigestIndex, digests: DataFrame) -> None:
    """Fill the index in two arrivals, the upper half of the id range first.

    Of equal texts the one with the largest doc_id is then seen first, and stays.
    """
    middle = digests.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0]
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    index.add(digests.where(newer))
    index.add(digests.where(~newer))
