"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing a result there cuts its lineage in a way that survives the loss of executors. It also gives
Spark the result's true size, on which it bases the choice between broadcast and shuffle.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.files import Folder


def scratch_location(spark: SparkSession) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/shelfline-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back. The files aren't cleaned up."""
    return _write_and_read(rows, scratch_location(rows.sparkSession), rows.sparkSession)


class Scratch:
    """Tracks materialized intermediate results and deletes them on release or context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, _get_checkpoint_dir(spark))
        self._written: list[str] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back. The result is valid until it is released."""
        name = f"shelfline-{uuid4().hex}"
        self._written.append(name)
        return _write_and_read(rows, self._folder.path(name), self._spark)

    def release(self, keep_last: int = 0) -> None:
        """Delete the results written by this instance, except for the latest `keep_last`."""
        while len(self._written) > keep_last:
            self._folder.remove(self._written.pop(0))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()
