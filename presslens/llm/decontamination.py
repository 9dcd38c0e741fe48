"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span
that contains a fraction ``t`` of these ``n`` shingles must contain at least one of any
``n - ceil(t n) + 1`` of them (Chaudhuri et al., 2006), so only that many of the rarest are joined.
A matching shingle's offset aligns the window with the document. If the aligned span is within the
document's bounds, its words are compared with the window's.

Texts are scanned twice, to count and to probe, and are never shuffled. A size-capped Bloom filter
drops nearly all non-matching shingles before the join, so the benchmark can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.llm import arrays, tables
from presslens.operators.grouping import explode_non_null
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize

# Maximum number of 64-bit cells in the Bloom filter. Saturation only adds false positives.
MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_SHINGLE = 4

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ITEMS = "item_id string, text string, width int, shingles array<long>"
_PROBED = (
    "doc_id long, n_words long, "
    "probes array<struct<shingle:long, position:long, lead:long, context:string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Find benchmark passages in each document.

    Returns ``doc_id, n_words, n_hit, passages, item_ids`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item in ``benchmark`` (``item_id, text``), or all
    words of a shorter item. It matches a document span of the same length if at least the fraction
    ``min_containment`` of its shingles appear at the same offsets; 1.0 requires an exact match.

    ``passages`` holds the half-open word ranges (``start``, ``end``) of all matches, ``n_hit`` is
    the number of words they cover, and ``item_ids`` lists the matched items, sorted as strings.

    Null or empty texts have no words, and items without words never match. Items with a null id
    count towards ``n_hit`` but are omitted from ``item_ids``. Duplicate items count once. Documents
    with null or duplicate ids each get their own row. Either input may be empty, and other columns
    are ignored.
    """
    if not 0 < min_containment <= 1 or not 1 <= shingle_words <= window_words:
        raise ValueError(
            "need 0 < min_containment <= 1 and 1 <= shingle_words <= window_words"
        )
    texts = tables.select_doc_texts(docs)
    windows = materialize(
        _windows(benchmark, window_words, shingle_words), "benchmark-windows"
    )
    widths = sorted(width for (width,) in windows.select("width").distinct().collect())

    shingles = _explode_window_shingles(windows, Fraction(str(min_containment)))
    count_fn = partial(
        _count_shingles, widths=widths, sieve=_broadcast_bloom_filter(shingles)
    )
    counts = texts.select("text").mapInArrow(count_fn, "shingle long, n long")
    prefixes = materialize(
        _select_prefix_shingles(shingles, counts), "benchmark-prefixes"
    )

    probe_fn = partial(
        _probe_documents,
        widths=widths,
        sieve=_broadcast_bloom_filter(prefixes),
        reach=window_words,
    )
    probed_docs = texts.mapInArrow(probe_fn, _PROBED).withColumn(
        "row", F.monotonically_increasing_id()
    )
    probed_docs = materialize(probed_docs, "benchmark-probes")
    hits = _aggregate_hits_by_row(
        materialize(_find_window_matches(probed_docs, prefixes), "benchmark-hits"),
        windows,
    )
    return probed_docs.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_count_covered_words(F.col("passages")), F.lit(0)).alias("n_hit"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return ``item_id, window, width, shingles`` per sliding window, with words space-joined."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.mapInArrow(
        partial(_shingle_items, shingle_words=shingle_words), _ITEMS
    )
    length = F.least(F.size("words"), F.lit(window_words))

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice("words", start, length), " ").alias("window"),
            F.slice("shingles", start, length - F.col("width") + 1).alias("shingles"),
        )

    window_array = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), build_window
    )
    windows = explode_non_null(
        items.withColumn("words", _tokenize("text")),
        window_array,
        "cut",
        "item_id",
        "width",
    )
    return windows.select("item_id", "width", "cut.*")


def _explode_window_shingles(windows: DataFrame, share: Fraction) -> DataFrame:
    """Explode distinct windows into shingles, with their offsets and the required match count."""
    n_shingles = F.size("shingles")
    return windows.dropDuplicates(["window"]).select(
        "window",
        "width",
        n_shingles.alias("n_shingles"),
        F.ceil(n_shingles.cast("long") * share.numerator / share.denominator).alias(
            "n_needed"
        ),
        F.posexplode("shingles").alias("place", "shingle"),
    )


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's prefix, ranking its shingles by ascending corpus frequency."""
    frequencies = materialize(
        counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts"
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy("n", "shingle", "place")
    )
    ranked = lookup(shingles, frequencies, "shingle", how="left").withColumn(
        "rank", rank
    )
    in_prefix = F.col("rank") <= F.col("n_shingles") - F.col("n_needed") + 1
    return ranked.filter(in_prefix & F.col("n").isNotNull()).drop("n", "rank")


def _find_window_matches(probed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row, window, start, end`` for every verified window match."""
    probes = probed_docs.select("row", "n_words", F.inline("probes"))
    length = F.col("n_shingles") + F.col("width") - 1
    start = F.col("position") - F.col("place")
    candidates = lookup(probes, prefixes, "shingle").withColumns(
        {"start": start, "end": start + length}
    )
    in_bounds = (F.col("start") >= 0) & (F.col("end") <= F.col("n_words"))

    span_words = F.slice(
        _tokenize("context"), (F.col("lead") - F.col("place") + 1).cast("int"), length
    )
    word_matches = F.zip_with(
        span_words, F.split("window", " "), lambda actual, expected: actual == expected
    )
    is_contained = _count_aligned_shingles(word_matches, F.col("width")) >= F.col(
        "n_needed"
    )
    return candidates.filter(F.when(in_bounds, is_contained)).select(
        "row", "window", "start", "end"
    )


def _count_aligned_shingles(word_matches: Column, width: Column) -> Column:
    """Count the positions where ``width`` consecutive words match."""

    def merge(acc: Column, is_match: Column) -> Column:
        streak = F.when(is_match, acc.streak + 1).otherwise(0)
        return F.struct(
            streak.alias("streak"), (acc.n + (streak >= width).cast("int")).alias("n")
        )

    return F.aggregate(
        word_matches, F.struct(F.lit(0).alias("streak"), F.lit(0).alias("n")), merge
    ).n


def _aggregate_hits_by_row(matches: DataFrame, windows: DataFrame) -> DataFrame:
    passages = F.array_sort(F.collect_set(F.struct("start", "end"))).alias("passages")
    window_items = windows.select("window", "item_id").distinct()
    matched_items = lookup(
        matches.select("row", "window").distinct(), window_items, "window"
    )
    item_ids = matched_items.groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return matches.groupBy("row").agg(passages).join(item_ids, "row")


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of the given ranges, which must be sorted by start."""

    def merge(acc: Column, passage: Column) -> Column:
        end = F.greatest(acc.end, passage.end)
        n_covered = acc.n + end - F.greatest(acc.end, passage.start)
        return F.struct(end.alias("end"), n_covered.alias("n"))

    zero = F.lit(0).cast("long")
    return F.aggregate(passages, F.struct(zero.alias("end"), zero.alias("n")), merge).n


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(column, F.lit(_WORD), 0)


def _broadcast_bloom_filter(rows: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the ``shingle`` column, using three bits in one cell per value."""
    target_cells = max(_CELLS_PER_SHINGLE * rows.count(), 1)
    cells = np.zeros(
        min(1 << math.ceil(math.log2(target_cells)), MAX_FILTER_CELLS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (0, 6, 12)
    )
    cell_index = F.shiftright("shingle", 18).bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        rows.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _filter_shingles(
    words: arrays.TokenizedTexts, widths: list[int], bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start word indices and hashes of shingles passing the Bloom filter, in text order."""
    word_hashes = words.hashes()
    positions = [np.zeros(0, np.int64)]
    candidates = [np.zeros(0, np.uint64)]
    for width in widths:
        shingles = arrays.hash_shingles(words, word_hashes, width)
        cells = bloom_filter[
            ((shingles >> 18) & (len(bloom_filter) - 1)).view(np.int64)
        ]
        indices = np.flatnonzero((cells >> (shingles & 63)) & 1)
        for shift in (6, 12):
            indices = indices[
                (cells[indices] >> ((shingles[indices] >> shift) & 63)) & 1 == 1
            ]
        positions.append(indices)
        candidates.append(shingles[indices])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(candidates)[order].view(
        np.int64
    )


def _shingle_items(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Normalize and shingle benchmark items, skipping those without words.

    An item shorter than ``shingle_words`` becomes a single shingle.
    """
    for block in arrays.blocks(batches, "text"):
        words = arrays.split_words(block["text"], arrays.AT_PUNCTUATION)
        widths = np.minimum(words.counts, shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            n_shingles = words.counts[item_indices] - width + 1
            shingles = arrays.hash_shingles(words, words.hashes(), width).view(np.int64)
            shingles = shingles[
                arrays.concat_ranges(words.first[item_indices], n_shingles)
            ]
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].take(item_indices),
                    "text": words.passages(
                        words.first[item_indices], words.first[item_indices + 1]
                    ),
                    "width": np.full(len(item_indices), width, np.int32),
                    "shingles": arrays.to_list_array(shingles, n_shingles),
                }
            )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], widths: list[int], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "text"):
        words = arrays.split_words(block["text"], arrays.AT_PUNCTUATION)
        shingles, counts = np.unique_counts(
            _filter_shingles(words, widths, sieve.value)[1]
        )
        yield pa.record_batch({"shingle": shingles, "n": counts})


def _probe_documents(
    batches: Iterator[pa.RecordBatch], widths: list[int], sieve: Broadcast, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix shingles, with enough context to verify a window."""
    for block in arrays.blocks(batches, "text"):
        words = arrays.split_words(block["text"], arrays.AT_PUNCTUATION)
        positions, shingles = _filter_shingles(words, widths, sieve.value)
        doc_indices = np.searchsorted(words.first, positions, side="right") - 1
        context_start = np.maximum(positions - reach + 1, words.first[doc_indices])
        context_end = np.minimum(positions + reach, words.first[doc_indices + 1])
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions - words.first[doc_indices],
                positions - context_start,
                words.passages(context_start, context_end),
            ],
            ["shingle", "position", "lead", "context"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "probes": arrays.to_list_array(
                    probes, np.bincount(doc_indices, minlength=len(block))
                ),
            }
        )
