"""Score documents with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in sequence, and each model also takes the probabilities of the preceding
categories as inputs. In training, those inputs are out-of-fold predictions, so a later model
weights them by how well they generalize to unseen text. Decision thresholds are tuned on the same
predictions.

Each model uses sparse binary features (cues) and dense text statistics (``shape``). A cue is a word
or word stem, or the repeated use of one, that is significantly more common in the category. Other
words have zero weight, so a long clean text does not accumulate enough noise to look toxic, and
one insult in a long text is not diluted.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm import arrays, logistic, tables
from presslens.sources.workspace import materialize

# Minimum likelihood-ratio (G) statistic for a cue. Four words in a million reach it by chance.
MIN_EVIDENCE = 20.0

_STEM_BYTES = 5
_N_STRONGEST = 3
_ROW_BITS = 11
_N_SHAPE_FEATURES = 4
_FEW_WORDS = 20

# The intercept feature is large so that its weight is only lightly regularized.
_INTERCEPT = 10.0


class Link(NamedTuple):
    """The model for one category. ``strengths`` are log odds ratios, zero for unselected cues."""

    strengths: np.ndarray
    weights: np.ndarray

    def predict(self, design: logistic.DesignMatrix) -> np.ndarray:
        """Return the probability of the category for each row."""
        return logistic.predict_proba(
            _build_category_design(self.strengths, design), self.weights
        )


class ClassifierChain(NamedTuple):
    """A fitted chain. ``cues`` are the sorted hashes of its candidate word and stem features."""

    categories: tuple[str, ...]
    cues: np.ndarray
    links: tuple[Link, ...]
    thresholds: tuple[float, ...]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled_rows: int = 20_000,
    n_folds: int = 5,
    penalty: float = 0.5,
) -> ClassifierChain:
    """Fit a chain on ``labels``, which has ``doc_id`` and a 0/1 column for each category.

    At most ``max_labelled_rows`` labelled documents are used, sampled by a hash of their ids. Words
    are extracted and counted in Spark; only candidate cues are collected to the driver for fitting.

    A null label excludes the document from that category's fit. Labels with a null id or no
    matching document are ignored, and a positive label takes precedence among duplicates. Texts are
    deduplicated, so they cannot leak across folds. A category without positive examples flags
    nothing. Other columns are ignored.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, categories, max_labelled_rows),
        "examples",
    )
    cues, design, targets, text_hashes = _collect_training_data(
        examples, len(categories)
    )
    folds = text_hashes % n_folds
    models, thresholds = [], []
    for target in targets.T:
        is_labelled, is_positive = target >= 0, target > 0
        oof_predictions = np.zeros(len(target))
        for fold in range(n_folds):
            model = _fit_link(
                design, is_positive, is_labelled & (folds != fold), penalty
            )
            oof_predictions[folds == fold] = model.predict(design)[folds == fold]
        models.append(_fit_link(design, is_positive, is_labelled, penalty))
        threshold = logistic.find_best_threshold(
            oof_predictions[is_labelled], is_positive[is_labelled]
        )
        thresholds.append(threshold if is_positive.any() else 1.0)
        design = _append_dense_columns(design, oof_predictions)
    return ClassifierChain(tuple(categories), cues, tuple(models), tuple(thresholds))


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a ``junk``, ``toxic`` chain from labels with ``quality`` and ``toxic`` columns."""
    return fit_chain(
        docs, labels.withColumn("junk", 1 - F.col("quality")), ["junk", "toxic"]
    )


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each full text without a shuffle, returning ``doc_id``, flags and probabilities.

    A text is flagged only if it scores strictly above the threshold, and never if it is null or has
    no words. Rows are scored independently, so null and duplicate ids pass through unchanged. Empty
    input yields empty output, and other columns are ignored.
    """
    scored = docs.select("doc_id", classify_text(chain).alias("judged"))
    return scored.select("doc_id", "judged.*")


def classify_text(chain: ClassifierChain, text: str = "text") -> Column:
    """Return a struct with a ``<category>`` flag and ``p_<category>`` probability per category."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        blocks = arrays.blocks(
            [pa.record_batch({"text": texts})], "text", 1 << _ROW_BITS
        )
        return pa.concat_arrays(
            [_classify_batch(chain, block["text"]) for block in blocks]
        )

    schema = ", ".join(
        f"`{name}` boolean, `p_{name}` double" for name in chain.categories
    )
    return F.arrow_udf(predict_batch, schema)(tables.text_or_empty(text))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a sample as ``lot`` (text hash), ``targets, features, shape``; -1 means unlabelled."""
    targets = [
        F.coalesce(F.max(F.col(name).cast("int")), F.lit(-1)) for name in categories
    ]
    texts = tables.select_doc_texts(docs)
    doc_labels = labels.groupBy("doc_id").agg(F.array(*targets).alias("targets"))
    doc_labels = materialize(doc_labels.join(texts, "doc_id", "left_semi"), "labels")
    # Prefilter to the lowest hashes so only about twice the sample size reaches the top-k task.
    id_hash = F.xxhash64("doc_id")
    is_candidate = (id_hash / 2.0**64 + 0.5) * doc_labels.count() <= 2 * max_rows + 100
    sample = doc_labels.filter(is_candidate).orderBy(id_hash).limit(max_rows)
    labelled = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "lot", F.xxhash64("text")
    )
    schema = "lot long, targets array<int>, features array<long>, shape array<double>"
    merged_targets = F.array(
        *(F.max(F.col("targets")[i]) for i in range(len(categories)))
    )
    feature_aggs = [F.first(name).alias(name) for name in ("features", "shape")]
    featurized = labelled.mapInArrow(_featurize_examples, schema)
    return featurized.groupBy("lot").agg(merged_targets.alias("targets"), *feature_aggs)


def _select_candidate_features(examples: DataFrame, n_categories: int) -> np.ndarray:
    """Return features reaching half ``MIN_EVIDENCE`` on the full sample, for per-fold selection."""
    count_aggs = [
        F.count_if(F.col("targets")[i] == value).alias(f"n_{i}_{value}")
        for i in range(n_categories)
        for value in (1, 0)
    ]
    class_totals = np.reshape(examples.agg(*count_aggs).first(), (n_categories, 2))

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.reshape(batch.columns[1:], (n_categories, 2, -1))
            g_stats = [
                _g_statistic(*pair, *total) for pair, total in zip(counts, class_totals)
            ]
            yield batch.select(["feature"]).filter(
                np.max(g_stats, axis=0) >= MIN_EVIDENCE / 2
            )

    by_feature = examples.select(
        "targets", F.explode("features").alias("feature")
    ).groupBy("feature")
    candidates = (
        by_feature.agg(*count_aggs)
        .mapInArrow(filter_candidates, "feature long")
        .toArrow()
    )
    return np.sort(candidates["feature"].to_numpy())


def _collect_training_data(
    examples: DataFrame, n_categories: int
) -> tuple[np.ndarray, logistic.DesignMatrix, np.ndarray, np.ndarray]:
    """Collect the candidate cues, design matrix, targets and text hashes to the driver."""
    cues = _select_candidate_features(examples, n_categories)

    @F.arrow_udf("array<long>")
    def to_cue_indices(features: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(features)), features.value_lengths())
        rows, cue_indices = _lookup_feature_indices(
            cues, rows, features.flatten().to_numpy()
        )
        return arrays.to_list_array(
            cue_indices, np.bincount(rows, minlength=len(features))
        )

    sample = (
        examples.withColumn("features", to_cue_indices("features"))
        .toArrow()
        .sort_by("lot")
    )
    cue_indices, text_stats, targets = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("features", "shape", "targets")
    )
    rows = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["features"]).to_numpy()
    )
    design = logistic.DesignMatrix(
        rows, cue_indices, len(cues), text_stats.reshape(-1, _N_SHAPE_FEATURES)
    )
    return cues, design, targets.reshape(-1, n_categories), sample["lot"].to_numpy()


def _g_statistic(
    pos_counts: np.ndarray, neg_counts: np.ndarray, n_positive: int, n_negative: int
) -> np.ndarray:
    """Return the G statistic for features more common in positive examples, and zero otherwise."""
    observed = np.array(
        [[pos_counts, neg_counts], [n_positive - pos_counts, n_negative - neg_counts]],
        float,
    )
    expected = (
        observed.sum(0)[None]
        * observed.sum(1)[:, None]
        / max(n_positive + n_negative, 1)
    )
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return 2 * (observed * np.log(ratio)).sum((0, 1)) * (ratio[0, 0] > 1)


def _fit_link(
    design: logistic.DesignMatrix, target: np.ndarray, used: np.ndarray, penalty: float
) -> Link:
    is_positive = used & target
    is_negative = used & ~target
    pos_counts = design.cue_sums(is_positive)
    neg_counts = design.cue_sums(is_negative)
    prior = (is_positive.sum() + 1) / (used.sum() + 2)
    strengths = np.log(
        (pos_counts + prior) / (neg_counts + 1 - prior) * (1 - prior) / prior
    )
    strengths *= (
        _g_statistic(pos_counts, neg_counts, is_positive.sum(), is_negative.sum())
        >= MIN_EVIDENCE
    )
    return Link(
        strengths,
        logistic.fit(_build_category_design(strengths, design), target, used, penalty),
    )


def _build_category_design(
    strengths: np.ndarray, design: logistic.DesignMatrix
) -> logistic.DesignMatrix:
    """Select one category's cues and append each row's top-k cue strengths as dense features.

    These features let rare cues share weights, and distinguish one isolated cue from several.
    """
    selected = np.flatnonzero(strengths[design.cues] > 0)
    selected = selected[
        np.lexsort([-strengths[design.cues[selected]], design.rows[selected]])
    ]
    rows = design.rows[selected]
    cues = design.cues[selected]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    is_top_k = ranks < _N_STRONGEST
    top_strengths = np.zeros((len(design.dense), _N_STRONGEST))
    top_strengths[rows[is_top_k], ranks[is_top_k]] = strengths[cues[is_top_k]]
    return _append_dense_columns(design._replace(rows=rows, cues=cues), top_strengths)


def _append_dense_columns(
    design: logistic.DesignMatrix, values: np.ndarray
) -> logistic.DesignMatrix:
    return design._replace(dense=np.column_stack([design.dense, values]))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and hash of each distinct word, stem and repeat feature, plus text statistics.

    The statistics are an intercept and three measures from 0 to 1: shortness, distinct word ratio
    and letter ratio. None of them can outweigh a cue, regardless of text length.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = arrays.split_words(normalized, arrays.AT_PUNCTUATION)
    doc_indices = words.owners()
    lengths = words.ends - words.starts

    def build_occurrence_features(
        hashes: np.ndarray, rows: np.ndarray
    ) -> list[np.ndarray]:
        pairs = np.sort(hashes.view(np.int64) << _ROW_BITS | rows)
        run_starts, counts = arrays.find_runs(pairs)
        rows = pairs[run_starts] & ((1 << _ROW_BITS) - 1)
        hashes = pairs[run_starts] >> _ROW_BITS
        return [np.stack([rows, hashes]), np.stack([rows, hashes + 1])[:, counts > 1]]

    has_stem = lengths > _STEM_BYTES
    starts = words.starts[has_stem]
    stem_hashes = ~arrays.hash_spans(words.data, starts, starts + _STEM_BYTES)
    stem_features = build_occurrence_features(stem_hashes, doc_indices[has_stem])
    word_features, repeat_features = build_occurrence_features(
        words.hashes(), doc_indices
    )
    text_stats = [
        np.full(len(texts), _INTERCEPT),
        _FEW_WORDS / (_FEW_WORDS + words.counts),
        np.bincount(word_features[0], minlength=len(texts))
        / np.maximum(words.counts, 1),
        np.bincount(doc_indices, lengths, len(texts))
        / np.maximum(pc.binary_length(normalized), 1),
    ]
    return *np.hstack(
        [word_features, repeat_features, *stem_features]
    ), np.column_stack(text_stats)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "text", 1 << _ROW_BITS):
        rows, features, text_stats = _extract_features(block["text"])
        features_by_row = features[np.argsort(rows.astype(np.int16), kind="stable")]
        yield pa.record_batch(
            {
                "lot": block["lot"],
                "targets": block["targets"],
                "features": arrays.to_list_array(
                    features_by_row, np.bincount(rows, minlength=len(block))
                ),
                "shape": arrays.to_list_array(
                    text_stats.ravel(), np.full(len(block), _N_SHAPE_FEATURES)
                ),
            }
        )


def _lookup_feature_indices(
    cues: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cue_indices = np.searchsorted(cues, features)
    is_cue = np.append(cues, np.iinfo(np.int64).max)[cue_indices] == features
    return rows[is_cue], cue_indices[is_cue]


def _classify_batch(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    rows, features, text_stats = _extract_features(texts)
    has_words = np.bincount(rows, minlength=len(texts)) > 0
    design = logistic.DesignMatrix(
        *_lookup_feature_indices(chain.cues, rows, features),
        len(chain.cues),
        text_stats,
    )
    fields = {}
    for name, model, threshold in zip(chain.categories, chain.links, chain.thresholds):
        probabilities = model.predict(design)
        fields |= {
            name: has_words & (probabilities > threshold),
            f"p_{name}": probabilities,
        }
        design = _append_dense_columns(design, probabilities)
    return pa.record_batch(fields).to_struct_array()
