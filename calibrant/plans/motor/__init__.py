"""Jobs for motor insurance policies and claims, from raw file ingestion to loss intervals."""

from calibrant.plans.motor.book import (
    claim_amount_log_histogram,
    claim_amount_quantile_bins,
    claim_count_distribution,
    claim_count_mismatches,
    claim_level_rows,
    orphan_claims,
    policy_claim_history,
    policy_claim_match_summary,
    policy_stratified_split,
    stable_policy_split,
    stream_policy_loss_upsert,
)
from calibrant.plans.motor.classes import claim_class_sets
from calibrant.plans.motor.features import (
    policy_feature_vectors,
    policy_one_hot,
    policy_ordinal_codes,
    policy_standardized,
)
from calibrant.plans.motor.ingest import (
    claim_csv_scan,
    duplicate_policy_keys,
    motor_csv_load,
    motor_set_aside_lines,
    policy_csv_scan,
)
from calibrant.plans.motor.interval_choice import claim_interval_selection
from calibrant.plans.motor.models import (
    claim_frequency_model,
    claim_severity_model,
    frequency_early_stopping,
    frequency_model_tuning,
    frequency_rating_baseline,
    motor_model_lift,
    policy_loss_scoring,
    rating_relativities,
    severity_model_tuning,
    severity_rating_baseline,
)
from calibrant.plans.motor.study import motor_study_report
from calibrant.plans.motor.tariffs import tariff_cell_rates

__all__ = [
    "claim_amount_log_histogram",
    "claim_amount_quantile_bins",
    "claim_class_sets",
    "claim_count_distribution",
    "claim_count_mismatches",
    "claim_csv_scan",
    "claim_frequency_model",
    "claim_interval_selection",
    "claim_level_rows",
    "claim_severity_model",
    "duplicate_policy_keys",
    "frequency_early_stopping",
    "frequency_model_tuning",
    "frequency_rating_baseline",
    "motor_csv_load",
    "motor_model_lift",
    "motor_set_aside_lines",
    "motor_study_report",
    "orphan_claims",
    "policy_claim_history",
    "policy_claim_match_summary",
    "policy_csv_scan",
    "policy_feature_vectors",
    "policy_loss_scoring",
    "policy_one_hot",
    "policy_ordinal_codes",
    "policy_standardized",
    "policy_stratified_split",
    "rating_relativities",
    "severity_model_tuning",
    "severity_rating_baseline",
    "stable_policy_split",
    "stream_policy_loss_upsert",
    "tariff_cell_rates",
]
