"""Filter and deduplicate page fetch attempts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import materialize

# A fetch is successful if it returned HTTP 200 with a body. This predicate is never null.
IS_SUCCESSFUL = "(http_status <=> 200 AND html IS NOT NULL)"

# Order attempts by fetch time, using the ID as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the attempts that returned HTTP 200 with a body."""
    return fetches.filter(IS_SUCCESSFUL)


def get_latest_fetches(fetches: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest fetch attempt for each key.

    Partial aggregation means a hot key shuffles only one row per task. Parse pages before calling
    this, so that only the extracted fields are shuffled.
    """
    value_cols = ", ".join(
        column for column in fetches.columns if column not in key_cols
    )
    latest = expr(
        f"max_by(struct({value_cols}), struct({', '.join(FETCH_ORDER)})) AS latest"
    )
    return fetches.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def deduplicate_bodies(fetches: DataFrame) -> DataFrame:
    """Return one (`fetch_id`, `html`) row per attempt with a body, for jobs that keep full pages.

    Duplicates are detected from the IDs alone. If the duplicate IDs are few enough for Spark to
    broadcast, the remaining pages are not shuffled.
    """
    duplicate_ids = materialize(
        fetches.groupBy("fetch_id").count().filter("count > 1").drop("count")
    )
    bodies = fetches.filter("html IS NOT NULL").select("fetch_id", "html")
    duplicates = lookup_join(bodies, duplicate_ids, ["fetch_id"], "left_semi")
    return lookup_join(bodies, duplicate_ids, ["fetch_id"], "left_anti").union(
        duplicates.distinct()
    )


def deduplicate_fetch_stream(fetches: DataFrame) -> DataFrame:
    """Deduplicate a stream by `fetch_id`, no matter how late a duplicate arrives.

    Spark shuffles all duplicates of a row to the single task that holds its state. Deduplicating
    each chunk first keeps a heavily duplicated row from overloading that task.
    """

    def deduplicate_chunks(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            _, first_indices = np.unique(chunk["fetch_id"], return_index=True)
            yield chunk.take(first_indices)

    return fetches.mapInArrow(deduplicate_chunks, fetches.schema).dropDuplicates(
        ["fetch_id"]
    )
