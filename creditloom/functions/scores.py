"""Column expressions for probabilities, predicted classes, confusion counts and classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log odds) to a probability."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(
    probability: Column, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0. Nulls are preserved."""
    return (probability > threshold).cast("int")


def confusion_counts(
    prediction: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn, weighting each row by its `positives` and `negatives`.

    Rows with a null prediction are ignored.
    """
    cells = ((1, positives), (1, negatives), (0, positives), (0, negatives))
    return [
        F.coalesce(F.sum(F.when(prediction == predicted, weight)), F.lit(0)).alias(name)
        for name, (predicted, weight) in zip(CONFUSION_COLUMNS, cells, strict=True)
    ]


def classification_metrics() -> dict[str, Column]:
    """Return metric expressions over the columns tp, fp, fn and tn; metrics are null when all counts are zero.

    `f1_binary` is the F1 of class 1. `f1_weighted` averages the F1 of both classes weighted by
    support, so it looks good even for a model that never predicts a default. A class that is neither
    present nor predicted has an F1 of 0.
    """
    total = "(tp + fp + fn + tn)"
    f1_positive = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"
    f1_negative = "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0D)"
    return {
        "accuracy": F.expr(f"try_divide(tp + tn, {total})"),
        "f1_binary": F.expr(f"IF({total} > 0, {f1_positive}, NULL)"),
        "f1_weighted": F.expr(
            f"try_divide((tp + fn) * {f1_positive} + (tn + fp) * {f1_negative}, {total})"
        ),
    }
