"""Jobs that fit and evaluate models on noisy observations of a curve."""

from calibrant.plans.curves.fits import (
    backtest_refit,
    conformal_vs_classical,
    curve_conformal_intervals,
    curve_coverage_study,
    curve_coverage_trials,
    polynomial_fit,
    prediction_band_grid,
    refit_coverage_study,
)

__all__ = [
    "backtest_refit",
    "conformal_vs_classical",
    "curve_conformal_intervals",
    "curve_coverage_study",
    "curve_coverage_trials",
    "polynomial_fit",
    "prediction_band_grid",
    "refit_coverage_study",
]
