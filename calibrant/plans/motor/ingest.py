"""Ingest raw policy and claim CSV files into a validated policy table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from calibrant.operators import claims as claim_ops
from calibrant.operators.joins import lookup_join
from calibrant.operators.keys import find_duplicate_keys
from calibrant.session import run_concurrently, materialize, new_scratch_folder
from calibrant.sources.csv import CsvLayout, scan_csv, materialize_csv
from calibrant.sources.landing import land_lines, with_archive_line_numbers
from calibrant.sources.outputs import (
    register_run_settings,
    materialize_json,
    materialize_table,
)
from calibrant.sources.tables import read_table

log = logging.getLogger(__name__)

# Schemas of the two CSV exports, as (header name, column name, data type).
POLICY_CSV = CsvLayout(
    (
        ("IDpol", "policy_id", "bigint"),
        ("ClaimNb", "claim_nb", "bigint"),
        ("Exposure", "exposure", "double"),
        ("Area", "area", "string"),
        ("VehPower", "veh_power", "bigint"),
        ("VehAge", "veh_age", "bigint"),
        ("DrivAge", "driv_age", "bigint"),
        ("BonusMalus", "bonus_malus", "bigint"),
        ("VehBrand", "veh_brand", "string"),
        ("VehGas", "veh_gas", "string"),
        ("Density", "density", "double"),
        ("Region", "region_code", "string"),
    )
)
CLAIM_CSV = CsvLayout(
    (("IDpol", "policy_id", "bigint"), ("ClaimAmount", "claim_amount", "double"))
)

POLICY_FILE = "policies.csv"
CLAIM_FILE = "claims.csv"


@dataclass(frozen=True)
class PolicyBook:
    """Validated contents of the policy and claim exports. Every line is in exactly one of the tables.

    Attributes:
        policies: Well-formed policies with a unique id.
        claims: Well-formed claims for these policies; ``claim_id`` is the line number.
        set_aside: Rejected lines, keyed by ``source`` and ``line_no``, with their ``raw_line`` and
            ``reason``: ``malformed``, ``repeated_id`` or ``unknown_policy``.
        findings: Data quality counts: rejections per reason and incorrect declared claim counts.
    """

    policies: DataFrame
    claims: DataFrame
    set_aside: DataFrame
    findings: dict[str, int]


def policy_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the policy CSV file with its declared schema, flagging malformed lines."""
    return scan_csv(
        spark,
        land_policy_file(spark, folder, new_scratch_folder(spark, "motor-files")),
        POLICY_CSV,
    )


def claim_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the claim CSV file with its declared schema, flagging malformed lines."""
    return scan_csv(
        spark,
        _land_claims(spark, folder, new_scratch_folder(spark, "motor-files")),
        CLAIM_CSV,
    )


def duplicate_policy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find policy ids that appear on multiple well-formed lines and would duplicate their claims in a join."""
    policies = (
        policy_csv_scan(spark, folder)
        .filter("line_status = 'ok'")
        .select(POLICY_CSV.names)
    )
    return find_duplicate_keys(policies, "policy_id").withColumnRenamed(
        "n_rows", "n_lines"
    )


def motor_csv_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load both raw CSV files and write a policy table with claim lists, corrected counts and total loss."""
    output = output or new_scratch_folder(spark, "motor-load")
    return write_policy_table(
        spark, land_motor_files(spark, folder, f"{output}/input"), output
    )


def motor_set_aside_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every rejected policy or claim line with its rejection reason, so it can be fixed upstream.

    ``line_no`` and ``raw_line`` refer to the original line in the ``policy_lines`` or ``claim_lines`` table.
    """
    output = output or new_scratch_folder(spark, "motor-load")
    rejected = load_policy_book(
        spark, land_motor_files(spark, folder, f"{output}/input"), output
    ).set_aside
    rejected_policies, rejected_claims = (
        with_archive_line_numbers(
            rejected.filter(col("source") == file_name),
            read_table(spark, folder, table),
        )
        for file_name, table in (
            (POLICY_FILE, "policy_lines"),
            (CLAIM_FILE, "claim_lines"),
        )
    )
    return rejected_policies.union(rejected_claims)


def land_motor_files(spark: SparkSession, folder: str, target_dir: str) -> str:
    """Restore both CSV exports from their archived lines into ``target_dir``, unless they already exist."""
    run_concurrently(
        spark,
        [
            lambda: land_policy_file(spark, folder, target_dir),
            lambda: _land_claims(spark, folder, target_dir),
        ],
    )
    return target_dir


def write_policy_table(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Run :func:`load_policy_book` and write one row per policy with its claim history."""
    book = load_policy_book(spark, source, output, strict, by_name)
    columns = [*POLICY_CSV.names, "claims", "total_loss", "frequency"]
    return materialize_table(
        spark,
        f"{output}/policy_table",
        lambda: claim_ops.claim_history(book.policies, book.claims).select(columns),
    )


def load_policy_book(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    by_name: bool = False,
) -> PolicyBook:
    """Read and validate ``policies.csv`` and ``claims.csv`` in ``source``, reusing what is in ``output``.

    With ``by_name`` the files may have their columns in any order, further columns, and quoted line breaks.

    Raises:
        ValueError: A header names other columns or, with ``strict``, a line is malformed or an id repeats.
    """
    register_run_settings(spark, output, {"source": source, "by_name": by_name})

    def parse_csv(table: str, file_name: str, layout: CsvLayout) -> DataFrame:
        return materialize_csv(
            spark,
            f"{source}/{file_name}",
            replace(layout, by_name=by_name),
            f"{output}/{table}",
        )

    scans = [
        ("policy_lines", POLICY_FILE, POLICY_CSV),
        ("claim_lines", CLAIM_FILE, CLAIM_CSV),
    ]
    policy_lines, claim_lines = run_concurrently(
        spark, [partial(parse_csv, *scan) for scan in scans]
    )
    rejected = materialize_table(
        spark, f"{output}/set_aside", lambda: _rejected_lines(policy_lines, claim_lines)
    )

    def drop_rejected(lines: DataFrame, file_name: str) -> DataFrame:
        return lookup_join(
            lines,
            rejected.filter(col("source") == file_name).select("line_no"),
            ["line_no"],
            "left_anti",
        )

    policies = drop_rejected(policy_lines, POLICY_FILE).select(POLICY_CSV.names)
    claims = drop_rejected(claim_lines, CLAIM_FILE).selectExpr(
        "line_no AS claim_id", *CLAIM_CSV.names
    )
    findings = materialize_json(
        spark,
        f"{output}/findings.json",
        lambda: _data_quality_counts(policies, claims, rejected),
    )
    log.info("Validated %s: %s", source, findings)
    if strict and (findings["malformed_lines"] or findings["repeated_id_lines"]):
        raise ValueError(
            f"{source} has malformed lines or repeated policy ids ({findings}); see {output}/set_aside."
        )
    return PolicyBook(policies, claims, rejected, findings)


def load_new_policies(
    spark: SparkSession, path: str, output: str, by_name: bool = False
) -> DataFrame:
    """Load policies for pricing from a CSV export, keeping well-formed lines with a unique id and positive exposure.

    Rejected lines are written to the ``set_aside`` table in ``output``, with ``line_no``, ``reason`` and ``raw_line``.
    """
    register_run_settings(spark, output, {"source": path, "by_name": by_name})
    lines = materialize_csv(
        spark, path, replace(POLICY_CSV, by_name=by_name), f"{output}/policy_lines"
    )
    duplicate_keys = materialize(
        find_duplicate_keys(
            lines.filter("line_status = 'ok'").select("policy_id"), "policy_id"
        )
    )
    reason_expr = """CASE WHEN line_status != 'ok' THEN 'malformed'
                     WHEN n_rows > 1 THEN 'repeated_id'
                     WHEN exposure IS NULL OR exposure <= 0 THEN 'no_exposure' END"""
    flagged = lookup_join(lines, duplicate_keys, ["policy_id"], "left").withColumn(
        "reason", expr(reason_expr)
    )
    rejected = flagged.filter("reason IS NOT NULL").select(
        "line_no", "reason", "policy_id", "raw_line"
    )
    log.info(
        "Set aside %d line(s) of %s",
        materialize_table(spark, f"{output}/set_aside", lambda: rejected).count(),
        path,
    )
    return flagged.filter("reason IS NULL").select(POLICY_CSV.names)


def _rejected_lines(policy_lines: DataFrame, claim_lines: DataFrame) -> DataFrame:
    def select_policy_ids(lines: DataFrame, policy_flag: int) -> DataFrame:
        return lines.filter("line_status = 'ok'").select(
            "policy_id", lit(policy_flag).alias("as_policy")
        )

    # Duplicate or unknown policy ids are normally rare, so joining on just those avoids shuffling the full lines.
    grouped_ids = (
        select_policy_ids(policy_lines, 1)
        .unionByName(select_policy_ids(claim_lines, 0))
        .groupBy("policy_id")
    )
    invalid_ids = materialize(
        grouped_ids.agg(expr("sum(as_policy) != 1 AS is_bad")).filter("is_bad")
    )

    def select_rejected(
        lines: DataFrame, file_name: str, invalid_id_reason: str
    ) -> DataFrame:
        return (
            lookup_join(lines, invalid_ids, ["policy_id"], "left")
            .filter("is_bad OR line_status != 'ok'")
            .select(
                lit(file_name).alias("source"),
                "line_no",
                expr(f"IF(is_bad, '{invalid_id_reason}', 'malformed') AS reason"),
                "policy_id",
                "raw_line",
            )
        )

    rejected_policies = select_rejected(policy_lines, POLICY_FILE, "repeated_id")
    return rejected_policies.unionByName(
        select_rejected(claim_lines, CLAIM_FILE, "unknown_policy")
    )


def _data_quality_counts(
    policies: DataFrame, claims: DataFrame, rejected: DataFrame
) -> dict[str, int]:
    mismatch_count = (
        claim_ops.find_count_mismatches(claim_ops.reconcile(policies, claims))
        .agg(count("*"))
        .scalar()
    )
    counts = rejected.selectExpr(
        "count_if(reason = 'malformed') AS malformed_lines",
        "count_if(reason = 'repeated_id') AS repeated_id_lines",
        "count(DISTINCT IF(reason = 'unknown_policy', policy_id, NULL)) AS unknown_policy_ids",
        "count_if(reason = 'unknown_policy') AS unmatched_claims",
    )
    return counts.withColumn("corrected_counts", mismatch_count).first().asDict()


def land_policy_file(spark: SparkSession, folder: str, target_dir: str) -> str:
    """Restore only the policy export into ``target_dir`` and return its path."""
    return land_lines(
        read_table(spark, folder, "policy_lines"), f"{target_dir}/{POLICY_FILE}"
    )


def _land_claims(spark: SparkSession, folder: str, target_dir: str) -> str:
    return land_lines(
        read_table(spark, folder, "claim_lines"), f"{target_dir}/{CLAIM_FILE}"
    )
