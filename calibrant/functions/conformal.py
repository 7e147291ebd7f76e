"""Row-level expressions for split conformal prediction.

Threshold comparisons use the same expression as the score. ``1 - p <= qhat`` and
``p >= 1 - qhat`` differ in floating point, and only the first is guaranteed to include the
calibration row that set the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    get,
    lit,
    rint,
    transform,
    when,
    zip_with,
)

from calibrant.functions.numeric import (
    ColumnOrName,
    as_written,
    column,
    exact_share,
    is_finite,
)


def validate_alpha(alpha: float) -> None:
    """Raise ``ValueError`` unless the miscoverage rate is strictly between 0 and 1."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}.")


def threshold_rank(n: int, alpha: float) -> int:
    """Return the 1-based rank ``ceil((n + 1)(1 - alpha))`` of the threshold among ``n`` scores."""
    validate_alpha(alpha)
    return math.ceil((n + 1) * (1 - as_written(alpha)))


def threshold_rank_column(n: ColumnOrName, alpha: float) -> Column:
    """Compute :func:`threshold_rank` for a column of calibration set sizes."""
    validate_alpha(alpha)
    return ceil(exact_share(column(n) + 1, 1 - as_written(alpha))).cast("long")


def is_evaluable(
    predicted: ColumnOrName = "y_pred", observed: ColumnOrName = "y_obs"
) -> Column:
    """Check whether both the prediction and the observation are finite."""
    return is_finite(predicted) & is_finite(observed)


def absolute_error(
    predicted: ColumnOrName = "y_pred", observed: ColumnOrName = "y_obs"
) -> Column:
    """Return the regression score ``|observed - predicted|``, or null unless both are finite."""
    return when(
        is_evaluable(predicted, observed), F.abs(column(observed) - column(predicted))
    )


def interval_covers(
    qhat: ColumnOrName = "qhat",
    predicted: ColumnOrName = "y_pred",
    observed: ColumnOrName = "y_obs",
) -> Column:
    """Check whether the observation lies in the closed interval ``[predicted - qhat, predicted + qhat]``."""
    centre = column(predicted)
    half_width = column(qhat)
    return column(observed).between(centre - half_width, centre + half_width)


def is_probability_array(probs: ColumnOrName, n_labels: Column) -> Column:
    """Check whether the array contains exactly one value in [0, 1] per label. Never returns null."""
    in_range = (array_min(probs) >= 0) & (array_max(probs) <= 1)
    # For an absent value, array_contains returns null if and only if the array has a null element.
    has_no_nulls = array_contains(probs, -1.0).isNotNull()
    return coalesce(
        (array_size(probs) == n_labels) & in_range & has_no_nulls, lit(False)
    )


def label_score(
    probs: ColumnOrName = "probs", label: ColumnOrName = "y_true"
) -> Column:
    """Return the classification score: one minus the probability of the 0-based ``label``."""
    return 1 - get(probs, column(label))


def most_probable_label(probs: ColumnOrName = "probs") -> Column:
    """Return the 0-based argmax of the probabilities, breaking ties by lowest index."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def rounded_probabilities(probs: ColumnOrName = "probs", decimals: int = 3) -> Column:
    """Round probabilities for display, using half-to-even rounding."""
    scale = 10.0**decimals
    return transform(probs, lambda p: rint(p * scale) / scale)


def set_mask(probs: ColumnOrName = "probs", qhat: ColumnOrName = "qhat") -> Column:
    """Return a boolean mask of the labels whose score is at most the global threshold."""
    return transform(probs, lambda p: 1 - p <= column(qhat))


def per_label_mask(
    probs: ColumnOrName = "probs", qhats: ColumnOrName = "qhats"
) -> Column:
    """Return a boolean mask of the labels whose score is at most their per-label threshold."""
    return zip_with(probs, qhats, lambda p, qhat: 1 - p <= qhat)


def set_members(mask: ColumnOrName, labels: ColumnOrName | None = None) -> Column:
    """Return the labels selected by ``mask`` in index order, or their indices if ``labels`` is None. May be empty."""
    candidates = (
        transform(mask, lambda _, index: index) if labels is None else column(labels)
    )
    pairs = arrays_zip(candidates.alias("label"), column(mask).alias("flagged"))
    return F.filter(pairs, lambda pair: pair["flagged"])["label"]


def set_size(mask: ColumnOrName) -> Column:
    """Count the labels in the prediction set."""
    return array_size(array_remove(mask, False)).cast("long")
