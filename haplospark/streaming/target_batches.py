"""Impute target phased files as they land, each file exactly once.

Phased files land in a folder as Parquet line tables (``file, ord, line``),
each Parquet file holding whole phased files.  A Structured Streaming file
source picks up new Parquet files; its checkpoint records which ones were
processed, so a restarted stream resumes with the files it has not seen.
Each micro-batch is imputed with the stored per-gene models and written to
``<out_dir>/batch_id=<n>`` with overwrite, so replaying a batch after a crash
rewrites the same folder instead of adding duplicates.

Files whose first line is not a ``P pedigree`` or ``I id`` header are written
to a quarantine folder instead of failing the stream.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haplospark.functions.columns import file_of_chromosome
from haplospark.plans import models as pm
from haplospark.sources import phased

log = logging.getLogger(__name__)

LINE_SCHEMA = "file string, ord long, line string"
RESULT_COLUMNS = ("file", "gene", "hap", "sample_id", "chromosome", "hard_call", "probs")


def impute_lines(spark: SparkSession, lines: DataFrame, genes: pm.GeneModels, chrom: str = "6") -> DataFrame:
    """Hard calls and probabilities for every haplotype of every phased file in ``lines``.

    Files are imputed one by one (a batch holds few files); each file's rows
    stay distributed.  Files of other chromosomes carry no modelled gene and
    give no rows.
    """
    heads = phased.line_heads(lines.filter(file_of_chromosome("file", chrom)))
    names = [r["file"] for r in heads.select("file").distinct().collect()]
    out = []
    for name in sorted(names):
        calls = pm.impute(heads.filter(F.col("file") == name), genes, chrom)
        out.append(calls.withColumn("file", F.lit(name)).select(*RESULT_COLUMNS))
    if not out:
        return spark.createDataFrame([], "file string, gene string, hap long, sample_id string, "
                                         "chromosome string, hard_call string, probs array<double>")
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def _split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = phased.valid_header(phased.file_headers(phased.line_heads(lines)))
    good = headers.filter("valid").select("file")
    return (lines.join(F.broadcast(good), "file", "left_semi"),
            lines.join(F.broadcast(good), "file", "left_anti"))


def start_stream(spark: SparkSession, landing_dir: str, model_dir: str, out_dir: str,
                 checkpoint_dir: str, quarantine_dir: str, files_per_trigger: int = 1,
                 available_now: bool = True, chrom: str = "6") -> StreamingQuery:
    """Start the stream over ``landing_dir``; returns the running query."""
    genes = pm.load_models(spark, model_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, invalid = _split_valid(batch)
        if invalid.limit(1).count():
            invalid.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
            log.warning("batch %d: files without a valid header were quarantined", batch_id)
        result = impute_lines(spark, valid, genes, chrom)
        result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        batch.unpersist()

    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_available(spark: SparkSession, landing_dir: str, model_dir: str, out_dir: str,
                  checkpoint_dir: str, quarantine_dir: str, files_per_trigger: int = 1) -> None:
    """Process every file that has landed and not been processed yet, then stop."""
    q = start_stream(spark, landing_dir, model_dir, out_dir, checkpoint_dir, quarantine_dir,
                     files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
