"""Apply a user-supplied pandas function to chunks of a DataFrame in parallel."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def apply_to_chunks(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and concatenate the results, which must match `schema`.

    A chunk is one Arrow batch, so memory use is bounded regardless of partition size. There is no
    shuffle unless `num_partitions` is set, in which case rows are first repartitioned evenly.
    """

    def map_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield func(chunk)

    return (df.repartition(num_partitions) if num_partitions else df).mapInPandas(
        map_chunks, schema
    )
