"""Session-level helpers: where the job may write shared intermediate data."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints and work tables.

    Reads `spark.checkpoint.dir` (or the context's checkpoint dir). On a cluster
    a machine-local folder would not survive the loss of an executor, so a
    missing setting is an error there. A session on one machine gets a fresh
    temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and re.match(r"local($|\[)", spark.sparkContext.master):
            path = tempfile.mkdtemp(prefix="run-")
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(HDFS, S3, ...) before running warehouse jobs"
        )
    return path.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint dir, unique to this call."""
    return f"{checkpoint_dir(spark)}/larder-{label}-{uuid.uuid4().hex[:12]}"


def saved_rows(df: DataFrame, label: str = "rows") -> DataFrame:
    """df written to a fresh work folder and read back, for rows that must not be computed twice."""
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
