"""Benchmark decontamination using one FM-index per shard of the training text.

Each task indexes its documents one shard at a time, runs a backward search for every benchmark window,
locates the matches and merges them into spans. The search does not require a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from pantrylake.llm.arrays import (
    to_bytes_and_offsets,
    list_array,
    merge_spans,
    lengths_to_parent_indices,
    positions_to_parent_indices,
    concat_ranges,
    struct_array,
)
from pantrylake.llm.columns import (
    digest,
    apply_batched_udf,
    temp_column_name,
    sanitize_text,
    with_text,
)
from pantrylake.llm.fm_index import SENTINEL, FMIndex, build_suffix_array
from pantrylake.llm.spans import remove_byte_spans
from pantrylake.llm.words import split_normalized_words
from pantrylake.operators.joins import lookup_join, broadcast_if_small

WINDOW_WORDS = 10
SHARD_WORDS = 2**18
BLOCK_BYTES = 8 * 2**20

_HITS_SCHEMA = (
    "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,"
    "spans:array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>>"
)
_BYTES_PER_WORD = 5
# Symbol for document boundaries and out-of-vocabulary words. Benchmark words use the symbols above it.
_OOV_SYMBOL = SENTINEL + 1


class _BenchmarkWindows(NamedTuple):
    """A dictionary-encoded benchmark block, with the start, length and item index of each window."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Annotate documents with their overlap with a benchmark that has `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter; see
    `split_normalized_words`. A document word is a hit if it is part of a window match. Adds `n_words`,
    `n_hit`, `item_ids` (the matched items' IDs as sorted strings) and `spans` (the maximal runs of matched
    words, as half-open ranges of word indices and UTF-8 offsets).

    Null and empty texts have no words in either input. An item with a null ID produces hits but is omitted
    from `item_ids`, and duplicate IDs are listed once. Every row is evaluated independently and in full,
    including long and duplicate rows. An empty benchmark produces no hits; an empty input produces no rows.

    The `shard_words` and `block_bytes` options bound memory and do not affect the result. The benchmark is
    broadcast in blocks of `block_bytes`, with one pass over the documents per block. Only the hits are
    materialized between passes.
    """
    hits_col = temp_column_name()
    annotated_df = _with_hits(docs_df, benchmark, hits_col, **options)
    return (
        annotated_df.drop(*annotated_df.schema[hits_col].dataType.names)
        .select("*", f"{hits_col}.*")
        .drop(hits_col)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents in which `find_contamination` reports any hits, leaving the rest unchanged."""
    hits_col = temp_column_name()
    return (
        _with_hits(docs_df, benchmark, hits_col, **options)
        .filter(col(hits_col)["n_hit"] == 0)
        .drop(hits_col)
    )


def cut_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the text spans reported by `find_contamination`, keeping every document."""
    hits_col = temp_column_name()
    clean_text = remove_byte_spans(sanitize_text(), col(hits_col)["spans"])[
        "kept"
    ].cast("string")
    return with_text(
        _with_hits(docs_df, benchmark, hits_col, **options),
        when(col(hits_col)["n_hit"] > 0, clean_text),
    ).drop(hits_col)


def _with_hits(
    docs_df: DataFrame,
    benchmark: DataFrame,
    name: str,
    window_words: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    def search_block(df: DataFrame, windows: _BenchmarkWindows) -> DataFrame:
        broadcast_windows = docs_df.sparkSession.sparkContext.broadcast(tuple(windows))
        previous_hits_col = temp_column_name()
        hits = apply_batched_udf(
            lambda: partial(
                _search_batch, _BenchmarkWindows(*broadcast_windows.value), shard_words
            ),
            _HITS_SCHEMA,
            shard_words * _BYTES_PER_WORD,
            sanitize_text(),
            col(previous_hits_col),
        )
        # Use a generator expression so that a downstream filter on the hits does not rerun the search.
        return (
            df.withColumnRenamed(name, previous_hits_col)
            .withColumn(name, explode(array(hits)))
            .drop(previous_hits_col)
        )

    annotated_df = docs_df.withColumn(name, lit(None).cast(_HITS_SCHEMA))
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        annotated_df = search_block(
            (
                _with_stored_hits(docs_df, annotated_df, name)
                if block_idx
                else annotated_df
            ),
            _build_windows(block, window_words),
        )
    return annotated_df


def _with_stored_hits(
    docs_df: DataFrame, annotated_df: DataFrame, name: str
) -> DataFrame:
    """Left join the hits found so far onto the documents, storing one row per distinct contaminated text."""
    join_key = temp_column_name()
    text_digest = digest(sanitize_text())
    hits_df = (
        annotated_df.filter(col(name)["n_hit"] > 0)
        .select(text_digest.alias(join_key), name)
        .dropDuplicates([join_key])
    )
    return lookup_join(
        docs_df.withColumn(join_key, text_digest),
        broadcast_if_small(hits_df),
        join_key,
        "left",
    ).drop(join_key)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the items in one or more blocks. A block exceeds `block_bytes` only if it is a single oversized item."""
    block, block_size = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), sanitize_text()
    ).toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if block and block_size + item_bytes > block_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += item_bytes
    yield block


def _build_windows(
    block: list[tuple[str | None, str]], window_words: int
) -> _BenchmarkWindows:
    words = split_normalized_words(pa.array([text for _, text in block], pa.string()))
    encoded = words.spellings.dictionary_encode()
    word_counts = np.diff(words.offsets)
    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_indices = lengths_to_parent_indices(window_counts)
    return _BenchmarkWindows(
        vocabulary=encoded.dictionary,
        symbols=encoded.indices.to_numpy() + _OOV_SYMBOL + 1,
        starts=concat_ranges(words.offsets[:-1], window_counts),
        lengths=np.minimum(word_counts, window_words)[item_indices],
        items=item_indices,
        item_ids=pa.array([item_id for item_id, _ in block], pa.string()),
    )


def _search_batch(
    windows: _BenchmarkWindows, shard_words: int, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Search a batch of texts for one benchmark block and merge the hits with those from earlier blocks."""
    words = split_normalized_words(texts)
    symbols = (
        pc.index_in(words.spellings, windows.vocabulary).fill_null(-1).to_numpy()
        + _OOV_SYMBOL
        + 1
    )
    symbols = np.insert(symbols, words.offsets[1:], _OOV_SYMBOL)
    offsets = words.offsets + np.arange(len(words.offsets))

    *_, previous_ids, previous_spans = earlier.flatten()
    base_offsets = np.repeat(offsets[:-1], previous_spans.value_lengths().fill_null(0))
    starts, ends = (
        [previous_spans.flatten().field(field_name).to_numpy() + base_offsets]
        for field_name in ("first_word", "end_word")
    )
    item_tables = [
        pa.table(
            {
                "row": lengths_to_parent_indices(
                    previous_ids.value_lengths().fill_null(0)
                ),
                "id": previous_ids.flatten(),
            }
        )
    ]

    overlap = int(windows.lengths.max(initial=1)) - 1
    for shard_start in range(0, len(symbols), shard_words):
        shard = np.append(
            symbols[shard_start : shard_start + shard_words + overlap], SENTINEL
        )
        positions, lengths, rows, item_indices = _search_shard(
            windows, shard, offsets - shard_start
        )
        starts.append(shard_start + positions)
        ends.append(shard_start + positions + lengths)
        item_tables.append(
            pa.table({"row": rows, "id": windows.item_ids.take(item_indices)})
        )

    starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
    rows = positions_to_parent_indices(starts, offsets)
    text_byte_offsets = to_bytes_and_offsets(texts)[1][rows]
    spans = struct_array(
        first_word=starts - offsets[rows],
        end_word=ends - offsets[rows],
        start=words.starts[starts - rows] - text_byte_offsets,
        end=words.ends[ends - rows - 1] - text_byte_offsets,
    )
    matched_items = (
        pa.concat_tables(item_tables)
        .drop_null()
        .group_by(["row", "id"], use_threads=False)
        .aggregate([])
    )
    matched_items = matched_items.sort_by([("row", "ascending"), ("id", "ascending")])
    return struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        item_ids=list_array(
            matched_items["row"].to_numpy(),
            matched_items["id"].combine_chunks(),
            len(texts),
        ),
        spans=list_array(rows, spans, len(texts)),
    )


def _search_shard(
    windows: _BenchmarkWindows, shard: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions and lengths of all matches in a shard, then the paired text and item indices."""
    index = FMIndex(
        shard, build_suffix_array(shard), len(windows.vocabulary) + _OOV_SYMBOL + 1
    )
    range_starts, range_ends = index.search(
        windows.symbols, windows.starts, windows.lengths
    )
    matched_windows = np.flatnonzero(range_starts < range_ends)
    # Deduplicate phrases shared by several items, so each is located once and recorded once per text.
    (range_starts, range_ends, lengths), window_to_phrase = np.unique(
        np.stack([range_starts, range_ends, windows.lengths])[:, matched_windows],
        axis=1,
        return_inverse=True,
    )
    positions = index.locate(concat_ranges(range_starts, range_ends - range_starts))
    phrase_ids = lengths_to_parent_indices(range_ends - range_starts)
    row_phrase_ids, rows = np.divmod(
        np.unique(
            phrase_ids * len(offsets) + positions_to_parent_indices(positions, offsets)
        ),
        len(offsets),
    )
    low, high = np.searchsorted(
        row_phrase_ids, [window_to_phrase, window_to_phrase + 1]
    )
    return (
        positions,
        lengths[phrase_ids],
        rows[concat_ranges(low, high - low)],
        np.repeat(windows.items[matched_windows], high - low),
    )
