"""Tables and files that an operator writes for itself, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from contrail.session import shared_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job``, below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps and lost executors do not recompute it."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it; for use inside tasks."""
    return fs.FileSystem.from_uri(path)
