"""Reading the inputs: the baseline table, the inference log and monitor settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG = "inference_logs"
BASELINE = "baseline_inferences"
CONFIGS = "monitor_configs"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table by catalog name, or ``<base>/<name>.parquet`` when ``base`` is a folder."""
    if base and (os.sep in base or "://" in base or os.path.isdir(base)):
        return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return spark.table(f"{base}.{name}" if base else name)


def load_inputs(spark: SparkSession, base: str, baseline: str = BASELINE, scoring: str = LOG) -> tuple[DataFrame, DataFrame]:
    """The baseline and scoring inputs of a run."""
    return read_table(spark, base, baseline), read_table(spark, base, scoring)


def read_log_stream(spark: SparkSession, folder: str, name: str = LOG, max_files_per_trigger: int | None = None) -> DataFrame:
    """The inference log as a stream of Parquet files in ``folder``.

    The log is the file or directory ``{name}.parquet`` in ``folder``, a path or URI; other
    tables there are ignored.  Without one, ``folder`` itself holds the log's files.  The
    stream uses the log's declared schema (read once), never inference.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = "*.parquet"
    if files.exists(path):
        if files.getFileStatus(path).isDirectory():
            folder = path.toString()
        else:
            pattern = f"{name}.parquet"
    sample = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
