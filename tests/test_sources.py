"""Test strict parsing of raw files and recovery from interrupted writes. All test data is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from calibrant.functions.text import parse_iso_timestamp, title_case
from calibrant.operators.keys import require_unique
from calibrant.sources import keyed_table
from calibrant.sources.csv import CsvLayout, scan_csv
from calibrant.sources.jsonl import parse_json_lines
from calibrant.sources.keyed_table import KeyedTable
from calibrant.sources.landing import land_lines
from calibrant.sources.outputs import register_run_settings, materialize_table
from calibrant.sources.text_files import read_lines
from tests.support import get_physical_plan, collect_sorted_rows

LAYOUT = CsvLayout(
    (("Id", "id", "bigint"), ("Size", "size", "double"), ("Name", "name", "string"))
)


def test_csv_lines_are_parsed_or_rejected(spark, tmp_path):
    valid = {
        "1,2.5, padded ": (1, 2.5, " padded "),
        '"-2","1E2","a, ""b"" \\"': (-2, 100.0, 'a, "b" \\'),
        '+3,,""': (3, None, None),
        '4,5.,5" disk': (4, 5.0, '5" disk'),
        "5,.5," + "x" * 200_000: (5, 0.5, "x" * 200_000),
    }
    invalid = [
        ",1,a",
        "1.0,1,a",
        "٣,1,a",
        " 1,1,a",
        "1,NaN,a",
        "1,1e400,a",
        "1,1f,a",
        "1,1",
        "1,1,a,",
        '1,1,"open',
        " ",
    ]
    path = tmp_path / "things.csv"
    path.write_bytes(
        "\r\n".join(
            ["\N{BYTE ORDER MARK}" + LAYOUT.header, *valid, "", LAYOUT.header, *invalid]
        ).encode()
    )
    parsed_df = scan_csv(spark, str(path), LAYOUT)
    assert collect_sorted_rows(
        parsed_df.filter("line_status = 'ok'"), *LAYOUT.names
    ) == sorted(valid.values())
    assert collect_sorted_rows(parsed_df.filter("line_status = 'rejected'")) == [
        (None,) * 3 + ("rejected", x) for x in sorted(invalid)
    ]


def test_csv_accepts_quoted_header_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Id","Size","Name"\n1,1,a\n')
    (tmp_path / "empty.csv").write_text("")
    assert collect_sorted_rows(scan_csv(spark, str(tmp_path), LAYOUT)) == [
        (1, 1.0, "a", "ok", None)
    ]
    (tmp_path / "b.csv").write_text("Id,Name,Size\n1,a,1\n")
    with pytest.raises(ValueError, match="b.csv does not open with the header"):
        scan_csv(spark, str(tmp_path), LAYOUT)


def test_line_order_is_preserved_across_files_and_blocks(
    spark, as_if_huge, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "700")
    lines_df = spark.range(1, 1001).selectExpr(
        "concat('line ', id) AS raw_line", "id AS line_no"
    )
    landing_dir = land_lines(lines_df.repartition(3), str(tmp_path / "landed"))
    land_lines(lines_df.limit(1), landing_dir)
    assert len(list((tmp_path / "landed").glob("part-*"))) > 1
    assert collect_sorted_rows(
        read_lines(spark, landing_dir, numbered=True)
    ) == collect_sorted_rows(lines_df)


def test_json_line_must_contain_a_single_object(table):
    valid = {
        ' {"b": "x", "a": "\\u00e9", "c": 1} ': ("é", "x"),
        '{"a":true,"b":[1,2]}': ("true", "[1,2]"),
    }
    valid["{}"] = (None, None)
    invalid = [
        '{"a": "x"',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', "3"]
    parsed = parse_json_lines(
        table("raw_line string", zip([*valid, "", *invalid])), ["a", "b"]
    ).collect()
    expected = [(*fields, "ok", None) for fields in valid.values()] + [
        (None, None, "rejected", line) for line in invalid
    ]
    assert list(map(tuple, parsed)) == expected


def test_timestamps_are_parsed_strictly_and_truncated_to_microseconds(table):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        *(f"2024-01-05{time}" for time in ("T24:00:00", "T10:00", "T10:00:00Z", "\n")),
    ]
    df = table(
        "text string", zip(["2024-02-29", "2024-12-31T23:59:59.999999999", *invalid])
    )
    parsed = [row[0] for row in df.select(parse_iso_timestamp("text")).collect()]
    assert parsed == [
        datetime(2024, 2, 29),
        datetime(2024, 12, 31, 23, 59, 59, 999_999),
        *[None] * len(invalid),
    ]


def test_title_case_matches_python_str_title(table):
    texts = [
        "U.S. NEWS",
        "3D MAKING",
        "KIDS' éCOLE ",
        "O'NEIL\nx_y",
        "İZMİR",
        "ΟΔΟΣ",
        "",
    ]
    titles = table("text string", zip(texts)).select(title_case("text")).collect()
    assert [row[0] for row in titles] == [text.title() for text in texts]


def test_require_unique_rejects_duplicate_keys(spark):
    require_unique(spark.range(5), "id")
    with pytest.raises(ValueError, match="4 stands on 2 rows"):
        require_unique(spark.range(5).union(spark.range(4, 6)), "id")


def test_materialize_table_discards_failed_write_and_reuses_completed_write(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    with pytest.raises(PySparkException):
        materialize_table(
            spark,
            path,
            lambda: spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stop')) AS id"
            ),
        )
    assert materialize_table(spark, path, lambda: spark.range(3)).count() == 3
    assert materialize_table(spark, path, pytest.fail).count() == 3


def test_resuming_with_different_settings_raises(spark, tmp_path):
    register_run_settings(spark, str(tmp_path), {"alpha": 0.1})
    register_run_settings(spark, str(tmp_path), {"alpha": 0.1})
    with pytest.raises(ValueError, match="other settings"):
        register_run_settings(spark, str(tmp_path), {"alpha": 0.2})


def test_upserts_replace_by_key_across_snapshots_replays_and_failures(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_SNAPSHOT", 3)
    target = KeyedTable(spark, str(tmp_path), ["key"], "key string, n bigint")
    expected = {}
    assert target.read().isEmpty()
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {"b": 3, None: 3}, {"a": 4}, {}, {"b": 5}]
    ):
        target.upsert(table(target.schema, changes.items()), version)
        target.upsert(table(target.schema, [("replayed", 0)]), version)
        expected |= changes
        assert dict(target.read().collect()) == expected
    with pytest.raises(PySparkException):
        target.upsert(
            spark.range(9).selectExpr(
                "string(id) AS key", "IF(id < 8, id, raise_error('stop')) AS n"
            ),
            6,
        )
    assert dict(target.read().collect()) == expected
    assert dict(target.read(before=2).collect()) == {"a": 2, None: 1}
    assert dict(
        target.plus(table(target.schema, [("a", 1), ("a", 2), ("c", 1)])).collect()
    ) == {"a": 7, "c": 1}


def test_plus_pushes_key_range_filters_down_to_snapshot_and_delta_scans(
    spark, table, tmp_path, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    target = KeyedTable(
        spark, str(tmp_path), ["id", "zone"], "id bigint, zone string, n bigint"
    )
    target.upsert(
        table(
            target.schema,
            [(key, zone, 1) for key in [*range(1000), None] for zone in "ab"],
        ),
        0,
    )
    target.upsert(table(target.schema, [(7, "a", 10), (500, "a", 10)]), 1)
    sums_df = target.plus(
        table(
            target.schema,
            [(7, "a", 1), (7, "a", 2), (901, "b", 1), (901, "c", 1), (None, "a", 4)],
        )
    )
    scans = [
        line.partition("PushedFilters")[2]
        for line in get_physical_plan(sums_df).splitlines()
        if "FileScan" in line
    ]
    assert (
        sum(
            "n:bigint" in scan and "GreaterThanOrEqual(id,901)" in scan
            for scan in scans
        )
        == 2
    )
    assert set(collect_sorted_rows(sums_df)) == {
        (7, "a", 13),
        (901, "b", 2),
        (901, "c", 1),
        (None, "a", 5),
    }
    assert target.plus(table(target.schema, [])).isEmpty()
