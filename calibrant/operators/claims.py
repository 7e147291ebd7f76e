"""Reconcile insurance policies with their claim records.

Policies have a unique ``policy_id``, a declared ``claim_nb`` and an ``exposure`` in years. Claims have
a unique ``claim_id`` that defines their order, a ``policy_id`` and a ``claim_amount``. Claims can be
heavily skewed towards one policy id, such as a fleet or a suspense account, so they are aggregated
before joining, or salted when a row-level join is required.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from calibrant.functions.numeric import finite_or_null, is_finite_positive
from calibrant.operators.joins import Lookup, lookup_join, salted_join
from calibrant.operators.ordering import number_rows
from calibrant.session import materialize

MATCH_STATUSES = ("both", "left_only", "right_only")
CLAIMS_PER_TASK = 100_000

_JOIN_KEY = ["policy_id"]


def claim_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claims by ``policy_id``: ``claim_nb`` counts all claims and ``total_loss`` sums the finite amounts."""
    loss = coalesce(F.sum(finite_or_null("claim_amount")), lit(0.0))
    return claims.groupBy("policy_id").agg(
        count("*").alias("claim_nb"), loss.alias("total_loss")
    )


def yearly_frequency() -> Column:
    """Return claims per year of exposure, or null unless the exposure is finite and positive."""
    return when(is_finite_positive("exposure"), expr("claim_nb / exposure"))


def reconcile(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return every policy with ``claim_nb``, ``total_loss`` and ``frequency`` computed from its claims.

    The policy's original claim count is preserved as ``declared_nb``.
    """
    return _attach_totals(policies, claim_totals(claims))


def claim_history(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Like :func:`reconcile`, but add ``claims``, an ordered array of amounts (null if there are no claims).

    Very large arrays are sorted in chunks across tasks, and only for known policies. Each still ends
    up in a single row, so prefer :func:`reconcile` or :func:`claim_rows` when totals or rows are enough.
    """
    skewed_ids = _find_skewed_ids(claims)
    amounts = expr(
        "sort_array(collect_list(struct(claim_id, claim_amount))).claim_amount AS claims"
    )
    lists = (
        skewed_ids.attach(claims, _JOIN_KEY, "left_anti")
        .groupBy(_JOIN_KEY)
        .agg(amounts)
    )
    if skewed_ids.size_bytes:
        matched_ids = materialize(
            skewed_ids.attach(policies.select(_JOIN_KEY), _JOIN_KEY, "left_semi")
        )
        numbered = number_rows(
            lookup_join(claims, matched_ids, _JOIN_KEY, "left_semi"),
            ["claim_id"],
            _JOIN_KEY,
        )
        chunks = numbered.groupBy(
            *_JOIN_KEY, expr(f"row_index div {CLAIMS_PER_TASK} AS piece")
        ).agg(amounts)
        merged_amounts = expr(
            "flatten(sort_array(collect_list(struct(piece, claims))).claims) AS claims"
        )
        lists = lists.unionByName(chunks.groupBy(_JOIN_KEY).agg(merged_amounts))
    loss = aggregate(
        "claims",
        lit(0.0),
        lambda total, amount: total + zeroifnull(finite_or_null(amount)),
    )
    return _attach_totals(
        policies,
        lists.withColumns(
            {"claim_nb": size("claims").cast("long"), "total_loss": loss}
        ),
    )


def join_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Inner join claims to their policies, salting skewed policy ids."""
    return salted_join(claims, policies, _JOIN_KEY)


def claim_rows(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row per claim that has a matching policy and an amount, including the policy's columns.

    ``claim_pos`` and ``claim_nb`` count all of the policy's claims, including those with a missing amount.
    Claims are numbered with a window, except for skewed policies, which are distributed across tasks.
    """
    skewed_ids = _find_skewed_ids(claims)
    policies = policies.drop("claim_nb")
    window = Window.partitionBy(_JOIN_KEY)
    exprs = {
        "row_index": row_number().over(window.orderBy("claim_id")) - 1,
        "group_size": count("*").over(window),
    }
    rows = (
        skewed_ids.attach(claims, _JOIN_KEY, "left_anti")
        .withColumns(exprs)
        .join(policies, _JOIN_KEY)
    )
    if skewed_ids.size_bytes:
        skewed_policies = Lookup(
            materialize(skewed_ids.attach(policies, _JOIN_KEY, "left_semi"))
        )
        numbered = number_rows(
            skewed_policies.attach(claims, _JOIN_KEY, "left_semi"),
            ["claim_id"],
            _JOIN_KEY,
        )
        rows = rows.unionByName(skewed_policies.attach(numbered, _JOIN_KEY))
    claim_cols = [
        expr("int(row_index) AS claim_pos"),
        "claim_amount",
        col("group_size").alias("claim_nb"),
    ]
    return rows.dropna(subset=["claim_amount"]).select(
        *_JOIN_KEY, *claim_cols, *policies.drop(*_JOIN_KEY).columns
    )


def orphan_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return ``n_claims`` and ``total_amount`` for each ``policy_id`` with no matching policy."""
    # Force a sort-merge join: Spark estimates the ids as a fraction of the compressed files and would broadcast millions.
    orphans = claim_totals(claims).join(
        policies.select(_JOIN_KEY).hint("merge"), _JOIN_KEY, "left_anti"
    )
    return orphans.withColumnsRenamed(
        {"claim_nb": "n_claims", "total_loss": "total_amount"}
    )


def warn_on_orphan_claims(orphans: DataFrame) -> tuple[int, int]:
    """Count the unmatched ids and their claims from :func:`orphan_claims`, and warn if there are any."""
    n_ids, n_claims = orphans.selectExpr(
        "count(*)", "coalesce(sum(n_claims), 0)"
    ).first()
    if n_ids:
        warnings.warn(
            f"{n_ids:,} unknown policy id(s) carry {n_claims:,} claim(s), which are left out.",
            stacklevel=2,
        )
    return n_ids, n_claims


def find_count_mismatches(reconciled: DataFrame) -> DataFrame:
    """Return the reconciled policies whose ``declared_nb`` differs from ``actual_nb``."""
    return reconciled.filter("declared_nb != claim_nb").selectExpr(
        "policy_id", "declared_nb", "claim_nb AS actual_nb"
    )


def warn_on_count_mismatches(mismatches: DataFrame) -> int:
    """Count the rows from :func:`find_count_mismatches`, and warn if there are any."""
    n_policies = mismatches.count()
    if n_policies:
        warnings.warn(
            f"The declared claim count of {n_policies:,} policy(ies) must be corrected.",
            stacklevel=2,
        )
    return n_policies


def match_summary(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return ``n_ids``, ``n_claims`` and ``total_amount`` per ``match_status``, accounting for every input row."""
    status = "CASE WHEN _known IS NULL THEN 'right_only' WHEN claim_nb IS NULL THEN 'left_only' ELSE 'both' END"
    joined = policies.selectExpr("policy_id", "true AS _known").join(
        claim_totals(claims), "policy_id", "full"
    )
    status_structs = ", ".join(
        f"""struct('{name}' AS match_status,
                   count_if(_status = '{name}') AS n_ids,
                   coalesce(sum(claim_nb) FILTER (WHERE _status = '{name}'), 0) AS n_claims,
                   coalesce(sum(total_loss) FILTER (WHERE _status = '{name}'), 0) AS total_amount)"""
        for name in MATCH_STATUSES
    )
    summary = joined.withColumn("_status", expr(status)).selectExpr(
        f"array({status_structs}) AS _lines"
    )
    return summary.select(inline("_lines"))


def _find_skewed_ids(claims: DataFrame) -> Lookup:
    """Return the policy ids with too many claims to sort in a single task."""
    return Lookup(
        materialize(
            claims.groupBy(_JOIN_KEY)
            .count()
            .filter(f"count > {CLAIMS_PER_TASK}")
            .select(_JOIN_KEY)
        )
    )


def _attach_totals(policies: DataFrame, totals: DataFrame) -> DataFrame:
    return (
        policies.withColumnRenamed("claim_nb", "declared_nb")
        .join(totals, "policy_id", "left")
        .withColumns(
            {"claim_nb": zeroifnull("claim_nb"), "total_loss": zeroifnull("total_loss")}
        )
        .withColumn("frequency", yearly_frequency())
    )
