"""Edit-tolerant text fingerprints and near-duplicate detection by edit distance.

Texts are embedded using shared random walks, LSH bands of sampled steps generate candidate pairs,
and each candidate's edit distance is verified (Zhang and Zhang, "EmbedJoin", KDD 2017).
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from presslens.llm import arrays, linking, tables
from presslens.llm.edit_embedding import RandomWalk, edit_distance, scale_for_length
from presslens.operators.joins import SaltedJoin
from presslens.sources.workspace import materialize

_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "n_bands": pa.int32(),
        "n_edits": pa.int32(),
    }
)


def compare_texts(
    df: DataFrame,
    columns: Sequence[str] = ("text",),
    max_edits: int = 16,
    n_bands: int = 8,
    band_width: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Fingerprint the full text in each of ``columns`` and compare it with the first column.

    Each of these columns is replaced by a struct of ``fingerprint``, ``likeness`` (similarity to
    the first column's fingerprint, from 0 to 1), ``n_bands`` (number of matching bands) and
    ``n_edits`` (verified edit distance). ``n_edits`` is null unless the texts share a band and are
    within ``max_edits``. Identical texts have identical fingerprints and a ``likeness`` of 1. No
    shuffle is required.

    Null texts are treated as empty. Rows are processed independently, and other columns pass
    through unchanged regardless of their names, including nulls and duplicates. Empty input
    produces empty output.
    """
    texts = df.withColumns({name: tables.text_or_empty(name) for name in columns})
    result_fields = [
        StructField(name, from_arrow_type(_COMPARISON_TYPE)) for name in columns
    ]
    make_walk = partial(RandomWalk, seed, n_bands, band_width)
    compare_fn = partial(
        _compare_batches,
        columns=list(columns),
        make_walk=make_walk,
        max_edits=max_edits,
    )
    return texts.mapInArrow(
        compare_fn, StructType([*df.drop(*columns).schema, *result_fields])
    )


def find_near_duplicates_by_edit_distance(
    docs: DataFrame,
    max_edits: int = 16,
    n_walks: int = 4,
    n_bands: int = 8,
    band_width: int = 16,
) -> linking.NearDuplicates:
    """Group documents into connected components, linking texts within ``max_edits`` edits.

    ``groups`` has ``doc_id, component_id`` for every row, and ``links`` has ``n_edits, doc_id,
    other_id`` for enough pairs to connect each group. Every link is verified. A pair is missed only
    if no band matches in any walk, which is rare when edits are few relative to the text length.

    Null texts are treated as empty. Rows with null or duplicate ids are preserved, but a null id is
    never chosen to identify a group. Empty input produces empty output. Other columns are ignored.
    """
    make_walks = [
        partial(RandomWalk, seed, n_bands, band_width) for seed in range(n_walks)
    ]
    key_columns = {
        "node": F.monotonically_increasing_id(),
        "digest": F.unhex(F.sha2("text", 256)),
    }
    keyed_docs = materialize(
        tables.select_doc_texts(docs).withColumns(key_columns), "texts"
    )
    distinct_texts = keyed_docs.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("text").alias("text")
    )
    emit_postings = partial(
        _emit_band_postings, make_walks=make_walks, max_edits=max_edits
    )
    postings = distinct_texts.mapInArrow(
        emit_postings, "bucket long, node long, size long, reach long"
    )
    verify = partial(
        _verify_candidate_pairs,
        texts=keyed_docs.select("node", "text"),
        max_edits=max_edits,
    )
    links, labels = linking.connect(materialize(postings, "bands"), verify)
    return linking.assign_component_ids(keyed_docs.drop("text"), links, labels)


def _compare_batches(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    make_walk: partial,
    max_edits: int,
) -> Iterator[pa.RecordBatch]:
    walk = make_walk()
    # Cache fingerprints because adjacent rows often contain the same text in different columns.
    fingerprint = lru_cache(2 * len(columns))(walk.fingerprint)

    def compare_pair(reference_text: str, text: str) -> tuple:
        ref_fp = fingerprint(reference_text)
        text_fp = fingerprint(text)
        keys = walk.band_keys(ref_fp.at_scale(text_fp.scale)), walk.band_keys(
            text_fp.at_scale(ref_fp.scale)
        )
        n_bands = np.count_nonzero(keys[0] == keys[1])
        n_edits = edit_distance(reference_text, text, max_edits) if n_bands else None
        return str(text_fp), text_fp.likeness(ref_fp), n_bands, n_edits

    for block in arrays.blocks(batches, columns[0]):
        rows = zip(*(block[name].to_pylist() for name in columns))
        comparisons = [
            [compare_pair(texts[0], text) for text in texts] for texts in rows
        ]
        result = block.drop_columns(columns)
        for name, values in zip(columns, zip(*comparisons)):
            result = result.append_column(name, pa.array(values, _COMPARISON_TYPE))
        yield result


def _emit_band_postings(
    batches: Iterator[pa.RecordBatch], make_walks: list[partial], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Emit a posting per text and band, including at scales a longer near-duplicate could have."""
    walks = [make_walk() for make_walk in make_walks]

    def iter_band_keys(text: str) -> Iterator[np.ndarray]:
        for walk in walks:
            fingerprint = walk.fingerprint(text)
            for scale in range(
                fingerprint.scale, scale_for_length(len(text) + max_edits) + 1
            ):
                yield walk.band_keys(fingerprint.at_scale(scale))

    for block in arrays.blocks(batches, "text"):
        texts = block["text"].to_pylist()
        keys = [np.concatenate(list(iter_band_keys(text))) for text in texts]
        doc_indices = np.repeat(np.arange(len(texts)), list(map(len, keys)))
        sizes = np.array(list(map(len, texts)))[doc_indices]
        columns = [
            np.concatenate(keys),
            block["node"].take(doc_indices),
            sizes,
            sizes + max_edits,
        ]
        yield pa.record_batch(columns, ["bucket", "node", "size", "reach"])


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    @F.arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        distances = [
            edit_distance(a.as_py(), b.as_py(), max_edits)
            for a, b in zip(left_texts, right_texts)
        ]
        return pa.array(distances, pa.int32())

    text_pairs = (
        SaltedJoin(pairs, "a")
        .join(texts.toDF("a", "one"))
        .join(texts.toDF("b", "other"), "b")
    )
    return text_pairs.select(
        "a", "b", edit_distance_udf("one", "other").alias("n_edits")
    ).dropna()
