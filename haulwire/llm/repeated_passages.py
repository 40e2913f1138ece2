"""Passage deduplication: remove passages that occur earlier in the corpus, using a sparse suffix array.

1. A first pass extracts the seeds at each document's anchors, about one per twenty words.
2. Only suffixes whose seed occurs more than once can match. They are extracted with their context and sorted by Spark.
3. Tasks compare adjacent suffixes and extend the matches left and right.
4. The suffixes of a frequent seed are salted into several parts. The few windows that are first within their part are
   then resolved by a grouped minimum, so even a passage found in a third of all documents is never sent to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.llm import ragged
from haulwire.llm.chunks import map_chunks
from haulwire.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    stored,
    generate_temp_column_names,
)
from haulwire.llm.sparse_suffixes import Anchors, SortedSuffixes
from haulwire.llm.words import Words
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import get_shuffle_partitions

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class PassageDeduplicator:
    """Removes every word in a window of ``min_words`` words that also starts at an earlier position in the corpus.

    Occurrences are ordered by ``doc_id``, nulls last, and then by position, so the first copy of a passage is kept.
    Words are split on ASCII whitespace and compared by case-sensitive 32-bit hashes. ``seed_words`` and ``part_rows``,
    the number of suffixes with the same seed that one task compares at a time, affect performance but not the result.
    """

    min_words: int = 50
    seed_words: int = 12
    part_rows: int = 250

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError(
                "a seed must have at least one word, and fewer than a passage"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from each row's ``text``, and add ``removed_words`` and ``removed_spans``.

        Spans are code point offsets into the original text. A passage is removed with its trailing whitespace, or with
        its leading whitespace at the end of a text. Null texts and texts without duplicates are unchanged; a fully
        duplicated text becomes empty. Duplicate rows count as one document and get the same result. Other columns are
        preserved, and empty input gives empty output.
        """
        *key_cols, spans_col, result_col = generate_temp_column_names(
            docs, *DOCUMENT_KEY_COLUMNS, "spans", "cut"
        )
        duplicate_spans = (
            self._repeats(select_keyed_texts(docs))
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_list(F.struct("start", "end")))
        )
        docs_with_spans = join_lookup(
            docs.withColumns(dict(zip(key_cols, document_key()))),
            duplicate_spans.toDF(*key_cols, spans_col),
            key_cols,
        )
        has_duplicates = F.col(spans_col).isNotNull()
        remove_spans_udf = F.arrow_udf(
            _remove_spans,
            f"text string, removed_words bigint, removed_spans {_SPANS_SCHEMA}",
        )
        output_columns = {
            "text": F.when(has_duplicates, F.col(result_col)["text"]).otherwise(
                F.col("text")
            ),
            "removed_words": F.col(result_col)["removed_words"],
            "removed_spans": F.col(result_col)["removed_spans"],
        }
        result = remove_spans_udf(
            F.when(has_duplicates, F.col("text")).otherwise(""), F.sort_array(spans_col)
        )
        return (
            docs_with_spans.withColumn(result_col, result)
            .withColumns(output_columns)
            .drop(*key_cols, spans_col, result_col)
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return word spans ``[start, end)`` that together cover the duplicate passages of each document."""
        tasks = _ExecutorTasks(self.min_words, self.seed_words)
        sampled = stored(
            map_chunks(
                texts,
                tasks.sample,
                f"{DOCUMENT_KEY_SCHEMA}, seeds array<bigint>, echoes {_SPANS_SCHEMA}",
            )
        )
        suffixes = map_chunks(
            join_lookup(
                texts, self._repeated_seeds(sampled), DOCUMENT_KEY_COLUMNS, "inner"
            ),
            tasks.suffixes,
            f"{DOCUMENT_KEY_SCHEMA}, place bigint, seed bigint, parts int, before binary, after binary",
        ).withColumn(
            "part", F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS, "place"), F.col("parts"))
        )
        partitioned = suffixes.repartition(
            get_shuffle_partitions(texts), "seed", "part"
        )
        sorted_suffixes = partitioned.sortWithinPartitions("seed", "part", "after")
        spans = stored(
            sorted_suffixes.mapInArrow(
                tasks.compare,
                f"{DOCUMENT_KEY_SCHEMA}, start long, end long, seed long, window long",
            )
        )

        span_cols = [*DOCUMENT_KEY_COLUMNS, "start", "end"]
        candidates = spans.where("window IS NOT NULL")
        first_occurrences = (
            candidates.groupBy("seed", "window")
            .agg(F.min(F.struct(*span_cols)).alias("first"))
            .select("first.*")
        )
        later_occurrences = candidates.join(
            first_occurrences, span_cols, "left_anti"
        ).select(*span_cols)
        return (
            spans.where("window IS NULL")
            .select(*span_cols)
            .union(later_occurrences)
            .union(sampled.select(*DOCUMENT_KEY_COLUMNS, F.inline("echoes")))
        )

    def _repeated_seeds(self, sampled: DataFrame) -> DataFrame:
        """Return each document's seeds that occur more than once in the corpus, with their number of salted parts."""
        entries = sampled.select(
            *DOCUMENT_KEY_COLUMNS, F.explode("seeds").alias("seed")
        ).withColumn("spread", F.hash(*DOCUMENT_KEY_COLUMNS))
        counts = entries.groupBy("seed").count().where("count > 1")
        seeds = counts.select(
            "seed", F.ceil(F.col("count") / self.part_rows).cast("int").alias("parts")
        )
        repeated = join_lookup(
            entries,
            seeds,
            ["seed"],
            "inner",
            hot=find_hot_keys(entries, ["seed"], "spread"),
        )
        return stored(
            repeated.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.collect_set(F.struct("seed", "parts")).alias("wanted")
            )
        )


@dataclass(frozen=True)
class _ExecutorTasks:
    """The steps that run on the executors."""

    min_words: int
    seed_words: int

    def sample(self, chunk: pa.RecordBatch) -> dict:
        """Return each document's seeds, and the spans fully duplicated within it, which need no further comparison."""
        anchors = Anchors.of(chunk["text"], self.min_words, self.seed_words)
        is_local_duplicate = anchors.echoes()

        def group_by_text(values: pa.Array, mask: np.ndarray) -> pa.Array:
            counts = np.bincount(anchors.texts[mask], minlength=len(chunk))
            return ragged.to_list_array(
                values.filter(mask), ragged.lengths_to_offsets(counts)
            )

        spans = ragged.to_struct_array(
            start=anchors.starts - anchors.text_starts,
            end=anchors.ends - anchors.text_starts,
        )
        doc_keys = {name: chunk[name] for name in DOCUMENT_KEY_COLUMNS}
        return {
            **doc_keys,
            "seeds": group_by_text(pa.array(anchors.seeds), ~is_local_duplicate),
            "echoes": group_by_text(spans, is_local_duplicate),
        }

    def suffixes(self, chunk: pa.RecordBatch) -> dict:
        """Extract the suffixes at the repeated seeds listed in ``wanted``, with their surrounding context."""
        anchors = Anchors.of(chunk["text"], self.min_words, self.seed_words)
        seed_lookup = chunk["wanted"].flatten().sort(by="seed")
        seeds = seed_lookup.field("seed").to_numpy()
        seed_indices = np.minimum(np.searchsorted(seeds, anchors.seeds), len(seeds) - 1)
        selected = np.flatnonzero(
            (seeds[seed_indices] == anchors.seeds) & ~anchors.echoes()
        )
        before, after = anchors.contexts(selected)
        return {
            **{
                name: chunk[name].take(anchors.texts[selected])
                for name in DOCUMENT_KEY_COLUMNS
            },
            "place": (anchors.places - anchors.text_starts)[selected],
            "seed": anchors.seeds[selected],
            "parts": seed_lookup.field("parts").take(seed_indices[selected]),
            "before": before,
            "after": after,
        }

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a span per suffix with duplicate windows and, for salted seeds, each ``window``'s first local occurrence."""
        for batch in _align_batches_to_parts(batches):
            positions = batch["place"].to_numpy()
            suffixes = SortedSuffixes(
                batch["before"], batch["after"], self.min_words, self.seed_words
            )
            sort_keys = [
                positions,
                *(batch[name].to_numpy() for name in reversed(DOCUMENT_KEY_COLUMNS)),
            ]
            order = np.lexsort(sort_keys)
            # Deduplicate by document and position so that a duplicate input row does not match itself.
            corpus_order = order[
                ragged.runs(*(values[order] for values in sort_keys))[:-1]
            ]
            is_duplicate = suffixes.repeats(corpus_order)

            matched = np.flatnonzero(is_duplicate.any(axis=1))
            min_distances = is_duplicate[matched].argmax(axis=1)
            max_distances = (
                is_duplicate.shape[1] - 1 - is_duplicate[matched, ::-1].argmax(axis=1)
            )
            yield self._spans(
                batch,
                matched,
                positions[matched] - max_distances,
                positions[matched] - min_distances,
                pa.nulls(len(matched), pa.int64()),
            )

            salted = corpus_order[batch["parts"].to_numpy()[corpus_order] > 1]
            indices, distances = np.nonzero(
                suffixes.windows[salted] & ~is_duplicate[salted]
            )
            starts = positions[salted[indices]] - distances
            yield self._spans(
                batch,
                salted[indices],
                starts,
                starts,
                suffixes.window_hashes(salted)[indices, distances],
            )

    def _spans(
        self,
        batch: pa.RecordBatch,
        indices: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
        windows: pa.Array | np.ndarray,
    ) -> pa.RecordBatch:
        doc_keys = {name: batch[name].take(indices) for name in DOCUMENT_KEY_COLUMNS}
        seeds = batch["seed"].take(indices)
        return pa.record_batch(
            {
                **doc_keys,
                "start": first_starts,
                "end": last_starts + self.min_words,
                "seed": seeds,
                "window": windows,
            }
        )


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no ``(seed, part)`` group is split across a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_part_start = int(
            ragged.runs(rows["seed"].to_numpy(), rows["part"].to_numpy())[-2]
        )
        pending = [rows[last_part_start:]]
        if last_part_start:
            yield rows[:last_part_start]
    yield from pending


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    results = []
    for text_id, spans in enumerate(sorted_spans):
        first_word, end_word = words.offsets[text_id : text_id + 2]
        position = words.text_offsets[text_id]
        text_end = words.text_offsets[text_id + 1] - 1
        fragments = []
        removed_spans = []
        removed_words = 0
        char_offset = 0
        for start, end in first_word + _merged(spans.values) if spans.is_valid else ():
            if end < end_word:
                byte_start = words.starts[start]
                byte_end = words.starts[end]
            else:
                byte_start = words.ends[start - 1] if start > first_word else position
                byte_end = text_end
            fragments.append(words.data[position:byte_start].tobytes().decode())
            span_start = char_offset + len(fragments[-1])
            char_offset = span_start + len(
                words.data[byte_start:byte_end].tobytes().decode()
            )
            removed_spans.append((span_start, char_offset))
            position = byte_end
            removed_words = removed_words + end - start
        fragments.append(words.data[position:text_end].tobytes().decode())
        results.append(("".join(fragments), removed_words, removed_spans))
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merged(spans: pa.StructArray) -> np.ndarray:
    """Merge sorted spans that overlap or are adjacent, and return them as ``(start, end)`` rows."""
    starts = spans.field("start").to_numpy()
    ends = np.maximum.accumulate(spans.field("end").to_numpy())
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )
