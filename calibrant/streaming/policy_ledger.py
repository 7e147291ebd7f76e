"""Incrementally update each policy's claim count, loss and frequency from a stream of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from calibrant.operators.claims import claim_totals, yearly_frequency
from calibrant.operators.joins import salted_join
from calibrant.session import materialize
from calibrant.sources.keyed_table import KeyedTable
from calibrant.streaming.running import BatchLog, RunningJob, start

_LEDGER_SCHEMA = "policy_id bigint, exposure double, claim_nb bigint, total_loss double, frequency double"


def maintain_policy_ledger(
    policies: DataFrame, claims: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Merge a stream of claims into the ``ledger`` output, initialized with zero totals for every policy.

    Each batch upserts only the policies it changes. Claims with no matching policy go to ``unknown_claims``.
    """
    spark = policies.sparkSession
    ledger = KeyedTable(spark, f"{output_dir}/ledger", ["policy_id"], _LEDGER_SCHEMA)
    unknown_claims = BatchLog(
        spark, f"{output_dir}/unknown_claims", claims.schema.toDDL()
    )
    initial_df = policies.selectExpr(
        "policy_id", "exposure", "0L AS claim_nb", "0d AS total_loss"
    )
    ledger.upsert(initial_df.withColumn("frequency", yearly_frequency()), version=0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        deltas = materialize(
            claim_totals(batch_df).toDF("policy_id", "added_nb", "added_loss")
        )
        totals = {
            "claim_nb": expr("claim_nb + added_nb"),
            "total_loss": expr("total_loss + added_loss"),
        }
        updates = materialize(
            ledger.read_keys(deltas, before=version)
            .join(deltas, "policy_id")
            .withColumns(totals)
        )
        unknown_claims.append(
            salted_join(
                batch_df, updates.select("policy_id"), ["policy_id"], "left_anti"
            ),
            batch_id,
        )
        ledger.upsert(updates.withColumn("frequency", yearly_frequency()), version)

    query = start(
        claims.writeStream.foreachBatch(merge_batch),
        f"{output_dir}/progress/ledger",
        interval,
    )
    return RunningJob(
        [query], {"ledger": ledger.read, "unknown_claims": unknown_claims.read}
    )
