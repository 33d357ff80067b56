"""Per-batch output folders that make ``foreachBatch`` sinks exactly-once.

A micro-batch that is replayed after a failure sees the same input and
produces the same rows. Each attempt writes to a folder of its own,
``<path>/epoch=<batch id>/run=<attempt id>``, and records a mark once its
write has finished; nothing is ever overwritten or removed. Readers take, for
every batch the query's checkpoint has committed, one marked attempt (all
marked attempts of a batch hold the same rows), and ignore attempts that
stopped half-way and batches still in flight.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKS = "_marks"  # names starting with an underscore are skipped when the data is read
_MARK_SCHEMA = "epoch long, run string"


def _marks_path(path: str) -> str:
    return os.path.join(path, _MARKS)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one attempt of a batch's output, then mark it as complete."""
    run = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(os.path.join(path, f"epoch={epoch_id}", f"run={run}"))
    marks = df.sparkSession.createDataFrame([(epoch_id, run)], _MARK_SCHEMA)
    marks.write.mode("append").parquet(_marks_path(path))


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The highest batch id the checkpoint records as committed, or None."""
    try:
        files = (
            spark.read.text(os.path.join(checkpoint, "commits"))
            .select(F.input_file_name().alias("f"))
            .distinct()
            .collect()
        )
    except AnalysisException:
        return None
    ids = [int(n) for n in (r.f.rstrip("/").rsplit("/", 1)[-1] for r in files) if n.isdigit()]
    return max(ids) if ids else None


def _chosen_runs(spark: SparkSession, path: str, first_excluded: int | None, last: int) -> DataFrame | None:
    """One marked attempt per batch in (first_excluded, last]."""
    try:
        marks = spark.read.schema(_MARK_SCHEMA).parquet(_marks_path(path))
    except AnalysisException:
        return None
    in_range = F.col("epoch") <= F.lit(last)
    if first_excluded is not None:
        in_range = in_range & (F.col("epoch") > F.lit(first_excluded))
    return marks.where(in_range).groupBy("epoch").agg(F.min("run").alias("run"))


def _read_runs(spark: SparkSession, path: str, schema: T.StructType, first_excluded: int | None,
               last: int | None) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    if last is None:
        return empty
    chosen = _chosen_runs(spark, path, first_excluded, last)
    if chosen is None:
        return empty
    with_keys = T.StructType(schema.fields + [T.StructField("epoch", T.LongType(), True),
                                              T.StructField("run", T.StringType(), True)])
    try:
        frames = spark.read.schema(with_keys).parquet(path)
    except AnalysisException:
        return empty
    return frames.join(chosen, on=["epoch", "run"], how="left_semi").select(*schema.fieldNames())


def read_epochs_until(spark: SparkSession, path: str, schema: T.StructType, last: int | None) -> DataFrame:
    """Union of the outputs of batches 0..last (empty, with ``schema``, if none)."""
    return _read_runs(spark, path, schema, None, last)


def read_epochs_after(spark: SparkSession, path: str, schema: T.StructType, first_excluded: int,
                      last: int | None) -> DataFrame:
    """Union of the outputs of batches first_excluded+1..last."""
    return _read_runs(spark, path, schema, first_excluded, last)


def read_committed(spark: SparkSession, path: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Union of the outputs of every batch the checkpoint has committed."""
    return read_epochs_until(spark, path, schema, last_committed_batch(spark, checkpoint))


def read_epoch(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """The output of one batch (empty if that batch wrote nothing)."""
    return _read_runs(spark, path, schema, epoch_id - 1, epoch_id)
