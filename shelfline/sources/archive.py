"""A directory of input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.operators.joins import filter_by_ids
from shelfline.schema import TableSpec
from shelfline.sources.files import Folder


class Archive:
    """Reads tables with their declared schemas, so that no job depends on schema inference."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    def path(self, spec: TableSpec) -> str:
        return self._folder.path(_file_name(spec))

    def has(self, spec: TableSpec) -> bool:
        return self._folder.exists(_file_name(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def read_so_far(self, spec: TableSpec) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table doesn't exist yet."""
        return (
            self.read(spec)
            if self.has(spec)
            else self.spark.read.schema(spec.schema).parquet()
        )

    def read_for_parsing(self, spec: TableSpec) -> DataFrame:
        """Read a table with enough parallelism for CPU-intensive parsing.

        The table is repartitioned only if it has too few row groups to use the available cores.
        Otherwise it is parsed in the scan tasks, which avoids shuffling the raw text.
        """
        df = self.read(spec)
        return self._deal_out(df, df.inputFiles())

    def read_runs_for_parsing(self, spec: TableSpec, runs_df: DataFrame) -> DataFrame:
        """Like `read_for_parsing`, but filtered to the given runs.

        Spark splits a scan into tasks by file size, regardless of which rows pass the filter. The
        scan is pruned to the runs' files so that idle tasks don't multiply as the archive grows.
        """
        source_df = self.read(spec).withColumn("_file", col("_metadata.file_path"))
        df = filter_by_ids(source_df, runs_df, "run_id")
        files = [file for file, in df.select("_file").distinct().collect()]
        return self._deal_out(df.filter(col("_file").isin(files)).drop("_file"), files)

    def stream(self, spec: TableSpec, files_per_trigger: int) -> DataFrame:
        """Read a table as a file stream that picks up new files as they arrive."""
        path = self.path(spec)
        if self._folder.is_file(_file_name(spec)):
            # A file stream needs a directory or a glob, so use a glob that matches only this file.
            path = self._folder.path(f"{{{_file_name(spec)}}}")
        reader = self.spark.readStream.schema(spec.schema)
        return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)

    def stream_for_parsing(self, spec: TableSpec, files_per_trigger: int) -> DataFrame:
        """Streaming version of `read_for_parsing`.

        Only single-file tables are considered for repartitioning, because a directory may grow.
        """
        df = self.stream(spec, files_per_trigger)
        if self._folder.is_file(_file_name(spec)):
            return self._deal_out(df, self.read(spec).inputFiles())
        return df

    def write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Write a new table and read it back, including any columns that aren't in the spec."""
        df.write.parquet(self.path(spec))
        return self.spark.read.schema(df.schema).parquet(self.path(spec))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a table as new files, leaving existing files unchanged."""
        df.select(*spec.columns).write.parquet(self.path(spec), mode="append")

    def _deal_out(self, df: DataFrame, files: list[str]) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        if files and len(files) * self._folder.row_groups(files[0]) <= parallelism / 2:
            return df.repartition(parallelism)
        return df


def _file_name(spec: TableSpec) -> str:
    return f"{spec.name}.parquet"
