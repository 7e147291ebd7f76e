"""Jobs on the logged numeric predictions of external models."""

from calibrant.plans.forecasts.audits import (
    adaptive_level_backtest,
    backtest_fixed_model,
    backtest_vs_law,
    coverage_by_prediction_decile,
    covered_count_vs_law,
    interval_coverage,
    interval_score_audit,
    monthly_recalibration_backtest,
    region_conditional_coverage,
    shuffled_calibration_batches,
    width_vs_coverage,
)
from calibrant.plans.forecasts.diagnostics import (
    approx_lift_table,
    forecast_rmse,
    lift_table,
    predicted_vs_observed_totals,
    residual_decile_sample,
)
from calibrant.plans.forecasts.intervals import (
    interval_diagnostic_sample,
    multi_alpha_intervals,
    nonnegative_intervals,
    prediction_intervals,
)
from calibrant.plans.forecasts.shifts import (
    covariate_shift_intervals,
    exchangeability_audit,
    outcome_outlier_screen,
)
from calibrant.plans.forecasts.streams import (
    stream_outcome_coverage,
    stream_prediction_intervals,
    stream_weekly_coverage,
)
from calibrant.plans.forecasts.thresholds import (
    approx_thresholds,
    jittered_thresholds,
    regression_thresholds,
    threshold_table_refresh,
)

__all__ = [
    "adaptive_level_backtest",
    "approx_lift_table",
    "approx_thresholds",
    "backtest_fixed_model",
    "backtest_vs_law",
    "covariate_shift_intervals",
    "coverage_by_prediction_decile",
    "covered_count_vs_law",
    "exchangeability_audit",
    "forecast_rmse",
    "interval_coverage",
    "interval_diagnostic_sample",
    "interval_score_audit",
    "jittered_thresholds",
    "lift_table",
    "monthly_recalibration_backtest",
    "multi_alpha_intervals",
    "nonnegative_intervals",
    "outcome_outlier_screen",
    "predicted_vs_observed_totals",
    "prediction_intervals",
    "region_conditional_coverage",
    "regression_thresholds",
    "residual_decile_sample",
    "shuffled_calibration_batches",
    "stream_outcome_coverage",
    "stream_prediction_intervals",
    "stream_weekly_coverage",
    "threshold_table_refresh",
    "width_vs_coverage",
]
