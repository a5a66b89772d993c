"""Working storage that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from threadmill.operators.frames import observe_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="threadmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_folder()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared folder and reading it back.

    This truncates the lineage in a way that survives executor loss. Unlike
    ``DataFrame.checkpoint`` it also gives the optimizer accurate size statistics, which it uses
    to decide whether a later join can broadcast the result.
    """
    spark = rows.sparkSession
    path = generate_temp_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get
