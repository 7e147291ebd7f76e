"""Estimate claim rates for a portfolio with many sparsely populated tariff cells."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from calibrant.functions.numeric import is_finite_positive
from calibrant.models.tariff import Tariff, fit_tariff
from calibrant.plans.motor.book import read_reconciled_policies
from calibrant.plans.reporting import with_report
from calibrant.session import (
    materialize_columns,
    new_scratch_folder,
    create_small_dataframe,
)
from calibrant.sources.outputs import (
    register_run_settings,
    write_if_absent,
    materialize_table,
)

MAIN_EFFECTS = (
    "area",
    "veh_power",
    "veh_age",
    "driv_age",
    "bonus_malus",
    "veh_brand",
    "veh_gas",
    "region_code",
)
INTERACTION_FACTORS = ("region_code", "veh_brand", "veh_power", "driv_age")
L2_PENALTY = 5.0


def tariff_cell_rates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Predict each insured policy's claim rate from eight main effects and a cell multiplier regularised towards 1.

    Writes the ``tariff`` (the factor, level and coefficient for each feature index) and the ``rated`` policies with
    their sparse ``indicators`` vectors to ``output``. The ``fit`` report records convergence. Returns no rows if the
    portfolio has no claims, since the model then has no finite solution.
    """
    output = output or new_scratch_folder(spark, "tariff")
    register_run_settings(spark, output, {"source": folder, "penalty": penalty})
    insured = read_reconciled_policies(spark, folder).filter(
        is_finite_positive("exposure")
    )
    cell_key = to_json(
        struct(*INTERACTION_FACTORS), {"ignoreNullFields": "false"}
    ).alias("cell")
    policies = materialize_columns(
        insured.select("policy_id", "claim_nb", "exposure", *MAIN_EFFECTS, cell_key)
    )

    def fit_and_save_tariff(staging_path: str) -> None:
        fit_tariff(
            policies, [*MAIN_EFFECTS, "cell"], "claim_nb", "exposure", penalty
        ).save(spark, staging_path)

    write_if_absent(spark, f"{output}/tariff", fit_and_save_tariff)
    tariff = Tariff.load(spark, f"{output}/tariff")
    if tariff.n_steps and not tariff.converged:
        warnings.warn(
            f"The tariff has not converged in {tariff.n_steps} steps.", stacklevel=2
        )
    columns = [
        "policy_id",
        "claim_nb",
        "exposure",
        "indicators",
        "cell_factor",
        "pred_rate",
    ]
    scored = materialize_table(
        spark, f"{output}/rated", lambda: tariff.transform(policies).select(columns)
    )
    n_levels = lit(tariff.n_levels).cast("long").alias("n_levels")
    result = scored.select(
        "policy_id", "claim_nb", n_levels, "cell_factor", "pred_rate"
    )
    fit_summary = create_small_dataframe(
        spark, [(tariff.converged, tariff.n_steps)], "converged boolean, n_steps int"
    )
    return with_report(result.filter(lit(tariff.n_steps > 0)), "fit", fit_summary)
