"""Reconciliation, profiling and dataset splits for the typed policy and claim tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from calibrant.functions.numeric import is_finite
from calibrant.operators import claims as claim_ops
from calibrant.operators.binning import jittered_quantile_bins
from calibrant.operators.profiles import log_histogram, value_counts
from calibrant.operators.splits import part, split_by_fractions, stable_split
from calibrant.plans import SEED
from calibrant.session import materialize, materialize_columns, new_scratch_folder
from calibrant.sources.outputs import register_run_settings
from calibrant.sources.tables import read_table, stream_table
from calibrant.streaming.policy_ledger import maintain_policy_ledger


def policy_claim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's ordered claim amounts, reconciled claim count, total loss and annual claim frequency."""
    history = claim_ops.claim_history(*read_policies_and_claims(spark, folder))
    return history.select(
        "policy_id", "exposure", "claims", "claim_nb", "total_loss", "frequency"
    )


def policy_claim_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize join keys by match status: policies with claims, policies without claims, and orphan claims."""
    return claim_ops.match_summary(*read_policies_and_claims(spark, folder))


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return ids with claims but no matching policy, and the impact of dropping them. Warn if any are found."""
    orphans = materialize(
        claim_ops.orphan_claims(*read_policies_and_claims(spark, folder))
    )
    claim_ops.warn_on_orphan_claims(orphans)
    return orphans


def claim_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies whose declared claim count does not match their claim records. Warn if any are found."""
    mismatches = materialize(
        claim_ops.find_count_mismatches(read_reconciled_policies(spark, folder))
    )
    claim_ops.warn_on_count_mismatches(mismatches)
    return mismatches


def claim_level_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per claim with its position and its policy's columns, for severity modelling."""
    return claim_ops.claim_rows(*read_policies_and_claims(spark, folder))


def claim_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count policies by reconciled claim count, on linear and log scales."""
    return count_profile(read_reconciled_policies(spark, folder))


def claim_amount_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 30-bin log-scale histogram of the heavy-tailed claim amounts, excluding orphan claims."""
    policies, claims = read_policies_and_claims(spark, folder)
    return amount_profile(
        materialize(claim_ops.join_policies(claims, policies).select("claim_amount"))
    )


def claim_amount_quantile_bins(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Assign claims to 100 equal-frequency bins by amount; ties, such as flat settlements, can span several bins."""
    claims = read_table(spark, folder, "motor_claims").filter(is_finite("claim_amount"))
    return jittered_quantile_bins(
        claims.select("claim_id", "claim_amount"), "claim_amount", 100, "claim_id", seed
    )


def policy_stratified_split(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Split policies 30/10/20/40 into train, test, calib and valid, stratified by loss decile."""
    return split_policies(
        read_reconciled_policies(spark, folder).select("policy_id", "total_loss"),
        seed=seed,
    )


def stable_policy_split(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Split policies approximately 30/10/20/40; adding new policies never changes existing assignments."""
    policies = read_table(spark, folder, "motor_policies").select("policy_id")
    return stable_split(
        policies, "policy_id", {"train": 0.3, "test": 0.1, "calib": 0.2}, seed
    )


def stream_policy_loss_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each policy's claim count, loss and frequency into a stored table as claims stream in.

    Pass the same ``output`` folder again to resume, reading only new files.
    """
    policies = read_table(spark, folder, "motor_policies")
    claims = stream_table(spark, folder, "motor_claims")
    output = output or new_scratch_folder(spark, "policy-ledger")
    register_run_settings(spark, output, {"source": folder})
    job = maintain_policy_ledger(policies, claims, output)
    return job.wait().read("ledger").drop("exposure")


def read_policies_and_claims(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the policy and claim tables."""
    return read_table(spark, folder, "motor_policies"), read_table(
        spark, folder, "motor_claims"
    )


def read_reconciled_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Read policies with their claim count and total loss computed from the claim records."""
    return claim_ops.reconcile(*read_policies_and_claims(spark, folder))


def split_policies(
    policies: DataFrame,
    train: float = 0.3,
    test: float = 0.1,
    calib: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add each policy's ``loss_bin`` (its ``total_loss`` decile) and a ``split_name`` stratified by that bin.

    Large losses are rare, so stratification keeps them proportionally represented in each split. Policies
    not assigned to ``train``, ``test`` or ``calib`` go to ``valid``.
    """
    policies = materialize_columns(policies)
    binned = jittered_quantile_bins(
        policies, "total_loss", 10, "policy_id", seed, output="loss_bin"
    )
    return split_by_fractions(
        binned,
        "policy_id",
        {"train": train, "test": test, "calib": calib},
        seed,
        ["loss_bin"],
    )


def stored_split(
    policies: DataFrame, seed: int = SEED, sets: Sequence[str] = ()
) -> DataFrame:
    """Materialize :func:`split_policies` output partitioned by ``split_name``, so each split can be read separately.

    Splits are computed over all policies. If ``sets`` is given, only those splits are written and returned.
    """
    split_df = (
        split_policies(policies, seed=seed)
        .filter("policy_id IS NOT NULL")
        .drop("loss_bin")
    )
    return materialize_columns(
        part(split_df, *sets) if sets else split_df, "split_name"
    )


def count_profile(policies: DataFrame) -> DataFrame:
    """Count reconciled policies by ``claim_nb``."""
    return value_counts(policies, "claim_nb").toDF(
        "claim_nb", "n_policies", "log10_policies"
    )


def amount_profile(claims: DataFrame) -> DataFrame:
    """Build a log-scale histogram of ``claim_amount``."""
    bins = log_histogram(claims, "claim_amount")
    return bins.withColumnsRenamed({"n_rows": "n_claims", "log10_rows": "log10_claims"})
