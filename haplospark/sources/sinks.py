"""Writers for the files the imputation produces.

Spark writes a folder of part files under each name.  Sorted outputs use a
global sort (range partitioning), so part files concatenate in key order
without funnelling rows through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANT_COLUMNS = ("chr", "id", "dist", "pos", "a1", "a2")


def write_variants(variants: DataFrame, path: str) -> None:
    """Matched variants as headerless tab-separated ``chr id dist pos a1 a2`` in ``ord`` order."""
    (variants.orderBy("ord").select(*VARIANT_COLUMNS)
     .write.option("sep", "\t").option("header", "false").csv(path))


def tab_separated(*columns: str | Column) -> Column:
    """The columns as one line of text, with nothing for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.concat_ws("\t", *(F.coalesce(t, F.lit("")) for t in texts))


def _with_headers(lines: DataFrame, headers: dict[str, str]) -> DataFrame:
    """A gene's header before its first line in each partition, so that every part file has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for gene, position, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if gene != last:
                    rows.append((gene, -1, headers[gene]))
                    last = gene
                rows.append((gene, position, line))
            kinds = (pa.string(), pa.int64(), pa.string())
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], batch.schema.names)

    return lines.mapInArrow(run, "gene string, position long, line string").sortWithinPartitions("gene", "position")


def write_gene_files(lines: DataFrame, folder: str, name: str, genes: Iterable[str], headers: dict[str, str] | None = None,
                     compression: str = "none") -> dict[str, str]:
    """Write the lines of all genes in one job; returns each gene's path.

    ``lines`` has ``gene, position, line``, with positions from 0.  ``name`` is the
    file name with ``{gene}`` in it.  A gene's lines are ordered by position over its
    part files, and each of them starts with the gene's header, if there is one.
    """
    spark = lines.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    paths = {gene: f"{folder}/{name.format(gene=gene)}" for gene in genes}
    for target in paths.values():
        if files.exists(path(target)):
            raise FileExistsError(target)
    lines = (lines.select("gene", F.col("position").cast("long").alias("position"), "line")
             .repartitionByRange("gene", "position").sortWithinPartitions("gene", "position"))
    if headers:
        lines = _with_headers(lines, headers)
    parts = f"{folder}/_parts-{uuid.uuid4().hex}"
    lines.select("gene", "line").write.partitionBy("gene").option("compression", compression).text(parts)
    for gene, target in paths.items():
        written = path(f"{parts}/gene={gene}")
        if files.exists(written):
            files.rename(written, path(target))
        else:  # a gene without lines
            files.mkdirs(path(target))
    files.delete(path(parts), True)
    return paths


def write_quarantine(problems: DataFrame, path: str) -> None:
    """Append failing lines to a Parquet quarantine table partitioned by source table."""
    problems.write.mode("append").partitionBy("table").parquet(path)


def read_variants(spark, path: str) -> DataFrame:
    schema = "chr string, id string, dist double, pos long, a1 string, a2 string"
    return spark.read.schema(schema).option("sep", "\t").csv(path)
