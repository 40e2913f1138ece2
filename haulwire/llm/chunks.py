"""Process text in Python workers in size-bounded chunks.

Texts are never split across chunks, so a task's memory usage depends on the chunk size or its longest text, not on the
partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.llm import ragged

CHUNK_BYTES = 1024**2
WORD_TABLE_BYTES = 16 * 1024**2
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 * 1024**2
# Fixed per-row overhead, independent of text length.
_ROW_OVERHEAD_BYTES = 512


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column in chunks of about ``chunk_bytes``."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, _rechunk(batches, chunk_bytes))
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and expression that uses it.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(column)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each chunk of rows. Requires a ``text`` column."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _iter_chunk_bounds(batch["text"], CHUNK_BYTES):
                yield pa.record_batch(func(batch[start:end]))
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(evaluate, schema)


class WordEncodingCache:
    """A per-task cache of binary word encodings, so that ``encode`` only receives uncached words.

    When the cache exceeds ``WORD_TABLE_BYTES``, all words except those in the latest chunk are evicted.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._words = pa.nulls(0)
        self._codes = pa.array([], pa.binary())

    def join_codes(self, words: pa.ListArray) -> pa.Array:
        """Return the concatenated encodings of the words in each list."""
        dict_array = words.flatten().dictionary_encode()
        distinct_words = dict_array.dictionary
        match_indices = (
            pc.index_in(self._words.cast(distinct_words.type), distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words.cast(new_words.type), new_words])
        self._codes = pa.concat_arrays([self._codes, self._encode(new_words)])
        chunk_codes = self._codes.take(cache_indices)
        if self._words.nbytes + self._codes.nbytes > WORD_TABLE_BYTES:
            self._words, self._codes = distinct_words, chunk_codes
        codes, code_offsets = ragged.unpack_binary(chunk_codes.take(dict_array.indices))
        return ragged.pack_binary(
            codes,
            code_offsets[ragged.lengths_to_offsets(words.value_lengths().to_numpy())],
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, since they are buffered off-heap. An existing setting takes precedence."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _DEFAULT_BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def _iter_chunk_bounds(values: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        ragged.runs(
            ragged.lengths_to_offsets(_estimate_row_sizes(values))[:-1] // chunk_bytes
        ).tolist()
    )


def _rechunk(batches: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Array:
        chunk = pa.concat_arrays(buffer)
        buffer.clear()
        return chunk

    for batch in batches:
        for start, end in _iter_chunk_bounds(batch, max(chunk_bytes // 8, 1)):
            buffer.append(batch[start:end])
            buffered_bytes += _estimate_row_sizes(buffer[-1]).sum()
            if buffered_bytes >= chunk_bytes:
                yield flush()
                buffered_bytes = 0
    if buffer:
        yield flush()
