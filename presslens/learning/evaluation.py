"""Evaluation metrics for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log odds are clipped to this magnitude and binned in steps of 0.01, giving at most 8,001 bins.
_MAX_LOG_ODDS = 40.0


def accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str = "predicted"
) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or ``None`` if none is labelled."""
    return predictions.agg(
        F.avg((F.col(label_col) == F.col(prediction_col)).cast("double"))
    ).first()[0]


def compute_roc_auc(
    predictions: DataFrame, label_col: str, score_col: str = "score"
) -> float | None:
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as half.

    Uses a histogram of the scores to avoid sorting the rows or comparing them pairwise.
    """
    probability = F.col(score_col)
    log_odds = F.log(probability + 1e-300) - F.log(1 - probability + 1e-300)
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    histogram = predictions.groupBy(F.round(clipped, 2)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    u_statistic, n_positives, n_negatives = 0.0, 0, 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (n_negatives + bin_negatives / 2)
        n_positives = n_positives + bin_positives
        n_negatives = n_negatives + bin_negatives
    return (
        u_statistic / (n_positives * n_negatives)
        if n_positives and n_negatives
        else None
    )
