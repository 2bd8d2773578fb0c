"""Exact substring deduplication across a corpus, using a distributed depth-limited suffix sort.

Shuffling each suffix with its window would move hundreds of times the corpus size. Instead, the first
sort digit is a window's *anchor* (minimizer), shared by identical windows and most adjacent ones. A run
of windows with the same anchor is shuffled as one text *segment* and only expanded when it is sorted.

1. List segments without their bytes. Duplicates are counted and shuffled once. An anchor that
   occurs only once needs no further sorting, so its text is never shuffled.
2. Split buckets that are too large for one task by additional digits: the bytes around the anchor.
3. Radix-sort each bucket's suffixes by their bytes, up to the window length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterhouse.llm import arrays, radix
from meterhouse.llm.expressions import ROW_KEY, bind_once, text_key
from meterhouse.llm.tasks import Columns, checkpoint, map_batches, map_groups
from meterhouse.llm.texts import split_text_batch
from meterhouse.operators.joins import broadcast_if_small, join_null_safe
from meterhouse.sources.scratch import Stored

# These limits bound per-task memory and do not affect results.
BUCKET_SEGMENTS = 4096
WINDOWS_PER_BATCH = 1 << 17

# Segments are compared by two 64-bit hashes: one of the anchor and one of the full content.
_SEGMENT_KEY = ("anchor", "digest")
_SEGMENT_SCHEMA = "doc_id long, text_key long, start int, n_windows int, lead int, copies int, anchor long, digest long"
_REPEATED_RUNS_SCHEMA = "anchor long, digest long, first int, last int"


def remove_repeated_substrings(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may be in the same document and may overlap, but never
    cross document boundaries. Matching runs on the original input, and all occurrences are removed.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``
    and exclusive ``end``) and the ``kept`` bytes, which may begin or end mid-character. Other columns
    are ignored. Null text is treated as empty, and text shorter than the window is unchanged. Duplicate
    rows match each other, and rows with null or duplicate ids are still separate documents. Empty input
    produces empty output.
    """
    if not 0 < window <= radix.MAX_ANCHORED_BYTES - WINDOWS_PER_BATCH:
        raise ValueError(
            "The window must be at least one byte, and at most a few million"
        )
    encoded = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text_key(), encoded)
    anchor_bytes = -(-window // 4)
    segments = checkpoint(
        map_batches(
            texts, partial(_split_into_segments, window, anchor_bytes), _SEGMENT_SCHEMA
        )
    )
    candidates = checkpoint(
        _with_segment_bytes(_distinct_candidates(segments.rows), texts, window)
    )
    pieces = _split_skewed_buckets(candidates, window, anchor_bytes)
    repeated_runs = map_groups(
        pieces, "bucket", partial(_sort_buckets, window), _REPEATED_RUNS_SCHEMA
    )

    last_start = (
        F.col("start") + F.col("last") + (F.col("copies") - 1) * F.col("n_windows")
    )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (last_start + window).alias("end"),
    )
    spans = checkpoint(
        segments.rows.join(repeated_runs, list(_SEGMENT_KEY))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
        .withColumn("spans", bind_once(F.col("spans"), _merge_spans))
    )
    segments.release()
    candidates.release()
    return (
        join_null_safe(texts, spans.rows, ROW_KEY, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            bind_once(F.col("text"), partial(_remove_spans, F.col("spans"))).alias(
                "kept"
            ),
        )
    )


def _split_into_segments(
    window: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Split texts into segments. ``lead`` is the anchor's offset from the segment's ``start``.

    Periodic text produces runs of identical segments. Each run becomes one row with a ``copies`` count.
    """
    for docs in split_text_batch(batch, WINDOWS_PER_BATCH):
        data, offsets = arrays.from_binary_column(docs["text"])
        for base in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
            chunk = data[base : base + WINDOWS_PER_BATCH + window - 1]
            anchor_pos = radix.find_anchors(chunk, window, anchor_bytes)
            # Split at the start of each text and at the first window that would extend past its end.
            bounds = np.concatenate([offsets, offsets - window + 1]) - base
            is_start = arrays.run_start_mask(anchor_pos)
            is_start[bounds[(bounds >= 0) & (bounds < len(is_start))]] = True
            starts = np.flatnonzero(is_start)
            n_windows, doc_idx = (
                np.diff(starts, append=len(is_start)),
                np.searchsorted(offsets, base + starts, "right") - 1,
            )
            in_bounds = base + starts + window <= offsets[doc_idx + 1]
            starts, n_windows, doc_idx = (
                starts[in_bounds],
                n_windows[in_bounds],
                doc_idx[in_bounds],
            )

            digests = _digests(chunk, starts, n_windows + window - 1)
            runs = arrays.run_starts(doc_idx, digests)
            copies, starts, doc_idx = (
                np.diff(runs, append=len(starts)),
                starts[runs],
                doc_idx[runs],
            )
            yield {name: docs[name].take(doc_idx) for name in ROW_KEY} | {
                "start": base + starts - offsets[doc_idx],
                "n_windows": n_windows[runs],
                "lead": anchor_pos[starts] - starts,
                "copies": copies,
                "anchor": _digests(chunk, anchor_pos[starts], anchor_bytes),
                "digest": digests[runs],
            }


def _digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    content, ends = data.tobytes(), starts + lengths
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _distinct_candidates(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment whose anchor occurs more than once, with a ``has_copies`` flag."""
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("copies").alias("uses")).filter("uses > 1")
    )
    occurrence = F.struct(*ROW_KEY, "start", "n_windows", "lead")
    return (
        segments.join(repeated_anchors, "anchor", "left_semi")
        # Grouping by a struct does not rely on partitioning by anchor, so a skewed anchor can be split.
        .groupBy(F.struct(*_SEGMENT_KEY).alias("segment"))
        .agg(
            F.min(occurrence).alias("occurrence"),
            (F.sum("copies") > 1).alias("has_copies"),
        )
        .select("segment.*", "occurrence.*", "has_copies")
    )


def _with_segment_bytes(
    candidates: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Attach bytes to candidates to form sortable pieces. A piece holds its segment's windows from index ``skipped``."""
    doc_segments = F.collect_list(
        F.struct(*_SEGMENT_KEY, "start", "n_windows", "lead", "has_copies")
    ).alias("wanted")

    def extract_piece(text: Column, segment: Column) -> Column:
        content = F.substring(
            text, segment["start"] + 1, segment["n_windows"] + (window - 1)
        ).alias("bytes")
        return F.struct(
            *(
                segment[name].alias(name)
                for name in (*_SEGMENT_KEY, "lead", "has_copies")
            ),
            content,
        )

    pieces = bind_once(
        F.col("text"),
        lambda text: F.transform(
            "wanted", lambda segment: extract_piece(text, segment)
        ),
    )
    exploded = join_null_safe(
        texts, candidates.groupBy(*ROW_KEY).agg(doc_segments), ROW_KEY
    ).select(F.inline(pieces))
    return exploded.withColumns({"bucket": F.col("anchor"), "skipped": F.lit(0)})


def _split_skewed_buckets(pieces: Stored, window: int, anchor_bytes: int) -> DataFrame:
    """Split oversized buckets until all fit. Identical windows stay together or are flagged with ``has_copies``."""
    bounded_dfs = []
    while (
        skewed := checkpoint(
            pieces.rows.groupBy("bucket").count().filter(f"count > {BUCKET_SEGMENTS}")
        )
    ).size:
        skewed_keys = broadcast_if_small(skewed)
        bounded_dfs.append(pieces.rows.join(skewed_keys, "bucket", "left_anti"))
        digit_bytes = (window - anchor_bytes + 1) // 2
        rebucketed = _rebucket_by_next_digit(
            pieces.rows.join(skewed_keys, "bucket", "left_semi"),
            window,
            anchor_bytes,
            digit_bytes,
        )
        pieces = checkpoint(_isolate_duplicates(rebucketed))
        anchor_bytes = anchor_bytes + digit_bytes
    return reduce(DataFrame.unionByName, bounded_dfs, pieces.rows)


def _rebucket_by_next_digit(
    pieces: DataFrame, window: int, anchor_bytes: int, digit_bytes: int
) -> DataFrame:
    """Rebucket by extending the anchor one digit: to the left if the window has room, otherwise to the right."""
    n_windows = F.length("bytes") - (window - 1)
    lead = F.col("lead")
    n_left = F.greatest(F.least(lead - (digit_bytes - 1), n_windows), F.lit(0))

    def slice_piece(first: Column, count: Column, anchor_start: Column) -> Column:
        return F.struct(
            F.substring("bytes", first + 1, count + (window - 1)).alias("bytes"),
            F.xxhash64(
                F.substring(
                    "bytes", anchor_start + 1, F.lit(anchor_bytes + digit_bytes)
                )
            ).alias("bucket"),
            (anchor_start - first).alias("lead"),
            (F.col("skipped") + first).alias("skipped"),
        )

    slices = F.array(
        slice_piece(F.lit(0), n_left, lead - digit_bytes),
        slice_piece(n_left, n_windows - n_left, lead),
    )
    return pieces.select(*_SEGMENT_KEY, "has_copies", F.inline(slices)).filter(
        F.length("bytes") >= window
    )


def _isolate_duplicates(pieces: DataFrame) -> DataFrame:
    """Keep one of each set of identical pieces in its bucket, and move each duplicate to its own bucket."""
    piece_key = F.struct(*_SEGMENT_KEY, "skipped")
    content_hash = F.unhex(F.md5("bytes")).alias("content")
    distinct = pieces.distinct().select("*", content_hash)
    groups = distinct.groupBy("bucket", "content").agg(
        F.min(piece_key).alias("stays"), F.count("*").alias("n_equal")
    )
    return distinct.join(groups, ["bucket", "content"]).select(
        *_SEGMENT_KEY,
        "lead",
        (F.col("has_copies") | (F.col("n_equal") > 1)).alias("has_copies"),
        "bytes",
        F.when(piece_key == F.col("stays"), F.col("bucket"))
        .otherwise(F.xxhash64(piece_key))
        .alias("bucket"),
        "skipped",
    )


def _sort_buckets(window: int, pieces: pa.Table) -> Iterator[Columns]:
    """Yield runs of repeated windows as ``first`` and ``last`` indices relative to the start of their segment."""
    data, offsets = arrays.from_binary_column(pieces["bytes"])
    bucket, lead, skipped, has_copies = (
        pieces[n].to_numpy() for n in ("bucket", "lead", "skipped", "has_copies")
    )
    key_columns = {name: pieces[name].to_numpy() for name in _SEGMENT_KEY}
    n_windows = np.diff(offsets) - (window - 1)
    bucket_rank = np.cumsum(arrays.run_start_mask(bucket))
    bounds = np.append(arrays.run_starts(bucket), len(bucket))
    for bucket_slice in arrays.batch_slices(
        arrays.segment_sums(n_windows, bounds), WINDOWS_PER_BATCH
    ):
        rows = np.arange(bounds[bucket_slice.start], bounds[bucket_slice.stop])
        piece_idx = np.repeat(rows, n_windows[rows])
        window_idx = arrays.concat_ranges(0, n_windows[rows])
        group_ids = bucket_rank[piece_idx] * window + lead[piece_idx] - window_idx
        is_repeated = radix.find_repeated_windows(
            data[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[piece_idx] - offsets[rows[0]] + window_idx,
            group_ids,
            has_copies[piece_idx],
            window,
        )
        runs = np.append(arrays.run_starts(piece_idx, is_repeated), len(piece_idx))
        first = runs[:-1][is_repeated[runs[:-1]]]
        last = runs[1:][is_repeated[runs[:-1]]] - 1
        run_piece_idx = piece_idx[first]
        yield {name: column[run_piece_idx] for name, column in key_columns.items()} | {
            "first": skipped[run_piece_idx] + window_idx[first],
            "last": skipped[run_piece_idx] + window_idx[last],
        }


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted by both start and end."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(spans: Column, text: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
