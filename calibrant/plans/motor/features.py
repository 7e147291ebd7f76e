"""Numeric encodings of the nine rating features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibrant.models.encoding import (
    FeatureSpec,
    OneHotEncoding,
    OrdinalEncoding,
    Standardization,
    TabularEncoding,
)
from calibrant.plans.motor.book import read_policies_and_claims
from calibrant.session import materialize
from calibrant.sources.tables import read_table

RATING_FEATURES = FeatureSpec(
    unordered=("veh_brand", "veh_gas", "region_code"),
    numeric=("veh_age", "driv_age", "bonus_malus", "density"),
    ordinal=("veh_power", "area"),
)


def policy_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each policy's vehicle brand, fuel type and region."""
    policies = read_table(spark, folder, "motor_policies")
    return (
        OneHotEncoding.fit(policies, RATING_FEATURES.unordered)
        .transform(policies)
        .select("policy_id", "indicators")
    )


def policy_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the numeric policy features to zero mean and unit population standard deviation."""
    policies = read_table(spark, folder, "motor_policies").select(
        "policy_id", *RATING_FEATURES.numeric
    )
    return (
        Standardization.fit(policies, RATING_FEATURES.numeric)
        .transform(policies)
        .drop(*RATING_FEATURES.numeric)
    )


def policy_ordinal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode each policy's vehicle power and area by rank among the sorted distinct values."""
    policies = read_table(spark, folder, "motor_policies").select(
        "policy_id", *RATING_FEATURES.ordinal
    )
    return (
        OrdinalEncoding.fit(policies, RATING_FEATURES.ordinal)
        .transform(policies)
        .drop(*RATING_FEATURES.ordinal)
    )


def policy_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the full encoding on policies with claims and apply it to all policies, flagging unseen categories."""
    policies, claims = read_policies_and_claims(spark, folder)
    policies_with_claims = policies.join(
        claims.select("policy_id").distinct(), "policy_id"
    )
    train_df = materialize(policies_with_claims.select(*RATING_FEATURES.names))
    encoded = TabularEncoding.fit(train_df, RATING_FEATURES).transform(policies)
    encoded = encoded.select("policy_id", "features", "has_unseen")
    return encoded.filter("false") if train_df.isEmpty() else encoded
