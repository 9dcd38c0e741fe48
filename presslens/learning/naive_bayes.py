"""A sparse naive Bayes classifier that is cross-fitted in one pass.

The model is built from counts, so holding out a fold only means excluding its counts. A single
aggregation therefore trains one model per fold and one on all examples, whereas an iterative
algorithm would scan the corpus dozens of times for each. Only statistically significant
(feature, class) weights are kept, which removes noise from rare words and keeps the model small.

Examples have ``features`` (distinct 64-bit hashes) and a nullable string ``label``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.functions.numbers import (
    G_CRITICAL_VALUE,
    g_statistic,
    may_be_significant,
    zero_if_null,
    sum_if,
)
from presslens.kernels import scoring
from presslens.operators.articles import filter_not_null
from presslens.operators.grouping import apply_cogrouped, get_shuffle_partitions
from presslens.operators.joins import lookup
from presslens.sources.tables import save_table
from presslens.sources.workspace import materialize

N_FOLDS = 5

# Fold ID of the model trained on all folds.
FULL_MODEL = N_FOLDS

# Examples are scored in blocks of about this many features to bound memory per task.
FEATURES_PER_BLOCK = 1 << 22

# Minimum effect size: in a large corpus, even tiny differences in frequent words are significant.
_MIN_WEIGHT = 0.1

_MIN_EXAMPLES_PER_FEATURE = 2
_UNSEEN_COUNT = 1e-300
_WEIGHTS = "feature long, fold int, class string, weight double"

# Bias feature added to every example; its weights are the class priors.
_ALWAYS = 0


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model stored as weights per feature, held-out fold and class."""

    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "NaiveBayes":
        """Fit on the labelled examples, which need a ``fold``, and save the model at ``path``."""
        return cls(save_table(_fit(filter_not_null(examples, "label")), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a saved model."""
        return cls(spark.read.schema(_WEIGHTS).parquet(path))

    def predict(self, examples: DataFrame, prediction_expr: Column) -> DataFrame:
        """Replace ``features`` with a :func:`predicted_class` or :func:`class_probability` column.

        Each example is scored by the model that held out its ``fold``, or by the full model if
        there is no such column. The remaining columns must form a unique key.

        Examples are shuffled as whole rows into blocks, and each block is joined once to the
        weights of its distinct features. This avoids shuffling a row per (example, feature) pair,
        regardless of model size.
        """
        if "fold" not in examples.columns:
            examples = materialize(
                examples.withColumn("fold", F.lit(FULL_MODEL)), "examples"
            )
        key_schema = examples.drop("features", "fold").schema
        blocks = _partition_by_block(examples, key_schema.names)
        block_features = _explode_features(
            blocks.select("block", "fold", "features")
        ).distinct()
        class_weights = F.sort_array(F.collect_list(F.struct("class", "weight")))
        feature_weights = self.weights.groupBy("feature", "fold").agg(
            class_weights["class"].alias("classes"),
            class_weights["weight"].alias("weights"),
        )
        block_weights = materialize(
            block_features.join(feature_weights, ["feature", "fold"]).drop("fold"),
            "weights",
        )
        scored = apply_cogrouped(
            blocks.select(
                "block", *key_schema.names, _features_with_bias().alias("features")
            ),
            block_weights,
            scoring.add_up,
            f"{key_schema.toDDL()}, log_scores map<string, double>",
        )
        return scored.select(*key_schema.names, prediction_expr)


def assign_fold(label: Column, *content: Column | str) -> Column:
    """Assign a fold by hashing the content, so duplicates cannot leak across folds."""
    fold = F.pmod(F.xxhash64(*content), N_FOLDS).cast("int")
    return F.when(label.isNull(), FULL_MODEL).otherwise(fold)


def predicted_class() -> Column:
    """Return the most likely class (lowest label on ties), or null if the model has no classes."""
    negated_scores = F.transform(
        F.map_entries("log_scores"),
        lambda entry: F.struct(-entry.value, entry.key.alias("class")),
    )
    return F.array_min(negated_scores)["class"]


def class_probability(yes: str, no: str, temperature: float = 1.0) -> Column:
    """Return the probability of class ``yes`` versus ``no``; a temperature above 1 softens it."""

    def get_log_score(class_name: str) -> Column:
        log_score = F.try_element_at("log_scores", F.lit(class_name))
        return F.coalesce(log_score, F.log(F.lit(_UNSEEN_COUNT)))

    return 1 / (1 + F.exp((get_log_score(no) - get_log_score(yes)) / temperature))


def _features_with_bias() -> Column:
    return F.array_append(
        F.coalesce("features", F.array()), F.lit(_ALWAYS).cast("long")
    )


def _explode_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("feature", F.explode(_features_with_bias())).drop(
        "features"
    )


def _partition_by_block(examples: DataFrame, key: list[str]) -> DataFrame:
    """Repartition the examples by ``block``, a size-bounded subset of a single fold."""
    fold_sizes = examples.groupBy("fold").agg(
        F.sum(zero_if_null(F.array_size("features")) + 1)
    )
    block, n_blocks = F.lit(0).cast("long"), 0
    for fold, n_features in fold_sizes.collect():
        n_fold_blocks = math.ceil(n_features / FEATURES_PER_BLOCK)
        fold_block = n_blocks + F.pmod(F.xxhash64(*key), n_fold_blocks)
        block = F.when(F.col("fold") == fold, fold_block).otherwise(block)
        n_blocks = n_blocks + n_fold_blocks
    n_partitions = max(n_blocks, get_shuffle_partitions(examples))
    return examples.withColumn("block", block).repartition(n_partitions, "block")


def _fit(labelled: DataFrame) -> DataFrame:
    """Compute the weights of all models, aggregating their counts in one array indexed by fold."""
    folds = range(N_FOLDS + 1)
    training_counts = F.array(
        [F.count_if(F.col("fold") != fold) for fold in folds]
    ).alias("outside")
    by_class = _explode_features(labelled).groupBy(
        "feature", F.col("label").alias("class")
    )
    counts = materialize(by_class.agg(training_counts), "counts")

    class_stats = materialize(
        counts.select("feature", "class", F.posexplode("outside").alias("fold", "n"))
        .groupBy("fold", "class")
        .agg(
            F.sum("n").alias("n"),
            sum_if(F.col("feature") == _ALWAYS).alias("n_examples"),
        )
        .withColumn(
            "base_rate", F.try_divide("n", F.sum("n").over(Window.partitionBy("fold")))
        )
        .drop("n"),
        "classes",
    )
    log_prior = F.log(F.greatest("n_examples", F.lit(_UNSEEN_COUNT)))
    priors = class_stats.select(
        F.lit(_ALWAYS).alias("feature"), "fold", "class", log_prior.alias("weight")
    )

    feature_counts = (
        counts.filter(F.col("feature") != _ALWAYS)
        .groupBy("feature")
        .agg(
            F.array([F.sum(F.col("outside")[fold]) for fold in folds]).alias("totals"),
            F.map_from_entries(F.collect_list(F.struct("class", "outside"))).alias(
                "by_class"
            ),
        )
        .select("feature", "by_class", F.posexplode("totals").alias("fold", "n_all"))
        .filter(F.col("n_all") >= _MIN_EXAMPLES_PER_FEATURE)
    )
    n = F.col("n")
    n_all = F.col("n_all")
    base_rate = F.col("base_rate")
    log_lift = F.log((n + base_rate) / (n_all + 1) / base_rate)
    weights = (
        lookup(
            feature_counts,
            class_stats.filter((base_rate > 0) & (base_rate < 1)),
            "fold",
        )
        .withColumn("n", zero_if_null(F.col("by_class")[F.col("class")][F.col("fold")]))
        .filter(may_be_significant(n, n_all, base_rate))
        .withColumn("evidence", g_statistic(n, n_all, base_rate))
        .filter(F.col("evidence") > G_CRITICAL_VALUE)
        .withColumn("weight", log_lift * (1 - G_CRITICAL_VALUE / F.col("evidence")))
        .filter(F.abs("weight") >= _MIN_WEIGHT)
    )
    return weights.select(priors.columns).unionByName(priors)
