"""Jobs that process class probabilities logged by external classifiers."""

from calibrant.plans.classifiers.audits import (
    calibration_stability,
    class_sizes,
    classifier_accuracy,
    compare_calibrations,
    coverage_by_calibration_size,
    coverage_by_set_size,
    coverage_density_audit,
    holdout_resplit,
    set_coverage,
)
from calibrant.plans.classifiers.sets import (
    classifier_thresholds,
    per_label_prediction_sets,
    per_label_thresholds,
    prediction_set_summary,
)
from calibrant.plans.classifiers.streams import (
    stream_label_recalibration,
    stream_prediction_sets,
)

__all__ = [
    "calibration_stability",
    "class_sizes",
    "classifier_accuracy",
    "classifier_thresholds",
    "compare_calibrations",
    "coverage_by_calibration_size",
    "coverage_by_set_size",
    "coverage_density_audit",
    "holdout_resplit",
    "per_label_prediction_sets",
    "per_label_thresholds",
    "prediction_set_summary",
    "set_coverage",
    "stream_label_recalibration",
    "stream_prediction_sets",
]
