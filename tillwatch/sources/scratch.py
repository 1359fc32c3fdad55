"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwatch.sources.files import Folder

# Skip the _SUCCESS marker, since nothing here relies on it to detect completed writes.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_ROOT = "tillwatch"
_scratch_area: ContextVar[str] = ContextVar("scratch_area", default=_ROOT)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{_scratch_area.get()}/{prefix}-{uuid.uuid4().hex}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is under the root used by :func:`scratch_folder`."""
    root = Folder(spark, f"{shared_folder(spark)}/{_ROOT}")
    return Folder(spark, path).path.startswith(f"{root.path}/")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch data to a temporary folder that is deleted on exit.

    DataFrames created in the block may depend on that folder, so write results before exiting.
    """
    temp_folder = f"{_ROOT}/temporary-{uuid.uuid4().hex}"
    token = _scratch_area.set(temp_folder)
    try:
        yield
    finally:
        _scratch_area.reset(token)
        Folder(spark, shared_folder(spark)).remove_own(temp_folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, where they survive executor loss.

    Writing Parquet enables column pruning and lets Spark plan downstream joins from the actual
    size rather than an estimate that compounds with each loop iteration. The result is bound to
    ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, spark: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the global aggregates ``measures`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return materialize(observed_df, spark), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and return the result with its row count."""
    rows, metrics = materialize_measured(rows, rows_written=count("*"))
    return rows, metrics["rows_written"]
