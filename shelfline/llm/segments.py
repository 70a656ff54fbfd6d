"""Split text at guaranteed token boundaries so each distinct segment is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from shelfline.llm.arrays import hash_texts

CACHE_BYTES = 64 << 20

# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

Tool = TypeVar("Tool")


def split_segments(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into a list of segments, typically a word with its leading space.

    Splits occur before a space or line feed that follows a non-whitespace character, and before a
    period or comma that follows a letter in a-z.
    """
    _, offset_buffer, buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    buffer = buffer[int(offsets[0]) : int(offsets[-1])]
    offsets = offsets - offsets[0]
    data = np.frombuffer(buffer, np.uint8)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_two_bytes = data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1]
    spaces = spaces[
        (data[spaces - 1] > ord(" ")) & ~np.isin(prev_two_bytes, _WIDE_SPACE_ENDS)
    ]
    punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct = punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
    splits = np.sort(np.concatenate([offsets, spaces, punct]), kind="stable")
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(splits, offsets), segments)


class SegmentCache:
    """Memoize a function over text segments, caching up to `CACHE_BYTES` of results.

    Results are stored in arrays keyed by 64-bit hashes, using a quarter of the memory of a dict.
    """

    def __init__(self, batch_fn: Callable[[list[str]], list], result_type: pa.DataType):
        self._function, self._type = batch_fn, result_type
        self._forget()

    def map(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the list of per-segment results for each text."""
        if self._keys.nbytes + self._places.nbytes + self._results.nbytes > CACHE_BYTES:
            self._forget()
        segments = split_segments(texts)
        encoded = segments.values.dictionary_encode()
        keys = hash_texts(encoded.dictionary)
        order = np.argsort(keys)
        keys = keys[order]
        slots = np.searchsorted(self._keys, keys)
        is_miss = slots == np.searchsorted(self._keys, keys, "right")
        results = self._function(encoded.dictionary.take(order[is_miss]).to_pylist())
        new_indices = len(self._results) + np.arange(len(results))
        self._keys = np.insert(self._keys, slots[is_miss], keys[is_miss])
        self._places = np.insert(self._places, slots[is_miss], new_indices)
        self._results = pa.concat_arrays([self._results, pa.array(results, self._type)])
        result_indices = np.empty_like(order)
        result_indices[order] = self._places[slots + np.cumsum(is_miss) - is_miss]
        segment_results = self._results.take(result_indices).take(encoded.indices)
        return pa.LargeListArray.from_arrays(segments.offsets, segment_results)

    def _forget(self) -> None:
        self._keys, self._places = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._results = pa.array([], self._type)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for a lazy per-process singleton, so a worker's tasks share its caches."""
    state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_instance() -> Tool:
        if "tool" not in state.value:
            state.value["tool"] = cloudpickle.loads(state.value["build"])()
        return state.value["tool"]

    return get_instance
