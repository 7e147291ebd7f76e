"""Tests for reading CSV with reordered columns and multiline quoted fields. All test records are synthetic."""

import csv
import random
from datetime import datetime

import pytest

from calibrant.plans.motor.ingest import POLICY_CSV, write_policy_table
from calibrant.plans.news.ingest import read_article_csv_files
from calibrant.sources import csv_records
from calibrant.sources.csv import CsvLayout, read_csv_by_name, scan_csv, write_csv
from calibrant.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows

LAYOUT = CsvLayout(
    (("Id", "id", "bigint"), ("Size", "size", "double"), ("Name", "name", "string")),
    by_name=True,
)


def generate_edge_case_texts(n_texts: int) -> list[str]:
    rng = random.Random(9)
    fragments = [
        '"',
        '"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        ",",
        "\\",
        " ",
        "é🙂",
        "word",
        '7,1.5,"x"',
        "Id,Size,Name",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(173, "\n"), (401, "\r\n"), (10**8, "\n")]
)
def test_reads_multiline_records_across_partition_boundaries(
    spark, tmp_path, setting, block_bytes, line_end
):
    texts = [*generate_edge_case_texts(150), "a field over many blocks\n" * 60, "last"]
    with open(tmp_path / "rows.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [
                ["Size", "An\nother", "Id", "Name"],
                *([row_id / 2, "", row_id, text] for row_id, text in enumerate(texts)),
            ]
        )
    setting("spark.sql.files.maxPartitionBytes", str(block_bytes))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines_df = spark.read.text(str(tmp_path / "rows.csv"))
    assert (lines_df.rdd.getNumPartitions() > 10) == (block_bytes < 1000)

    original_materialize = csv_records.materialize_columns

    def materialize_and_reset_partition_size(df):
        materialized_df = original_materialize(df)
        setting("spark.sql.files.maxPartitionBytes", "128m")
        return materialized_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            csv_records, "materialize_columns", materialize_and_reset_partition_size
        )
        result_df = read_csv_by_name(spark, str(tmp_path / "rows.csv"), LAYOUT)
    line_counts = [text.count("\n") + 1 for text in texts]
    expected = [
        (row_id, row_id / 2, text, line_counts[row_id], 3 + sum(line_counts[:row_id]))
        for row_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "id", "size", "name", "n_lines", "line_no")
        == expected
    )


def test_distinguishes_null_from_empty_string_and_rejects_malformed_records(
    spark, tmp_path, as_if_huge
):
    malformed_records = [
        "4,1",
        "5,1,a,b",
        ",1,a",
        "6,1d,a",
        "7,1e999,a",
        "9223372036854775808,1,a",
        '8,1,"a"b',
        '9,1,a"\n"b',
    ]
    valid_lines = ["1,,", '"2","",""', "", "Id,Size,Name", "3,-.5, a "]
    (tmp_path / "1.csv").write_text(
        "\n".join(["", "Id,Size,Name", *valid_lines, *malformed_records])
    )
    (tmp_path / "2.csv").write_text('"Name",Id,Size\n')
    (tmp_path / "3.csv").write_text("")
    assert collect_sorted_rows(scan_csv(spark, str(tmp_path), LAYOUT)) == [
        *[(None, None, None, "rejected", line) for line in sorted(malformed_records)],
        (1, None, None, "ok", None),
        (2, None, "", "ok", None),
        (3, -0.5, " a ", "ok", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("Id,name\n1,a", "once: Size, Name"),
        ("Id,Size,Name,Id\n", "once: Id"),
        ('Id,Size,Name\n1,2,"open\n2,3,b\n', "ends within quotes"),
        ('Id,Size,Name\n1,2,"' + "x\n" * 60 + '"\n', "127 bytes from line 2"),
    ],
)
def test_raises_on_invalid_header_unclosed_quote_or_oversized_record(
    spark, tmp_path, monkeypatch, content, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_csv_by_name(spark, str(tmp_path), LAYOUT)


def test_article_csv_round_trip_is_lossless(spark, table, tmp_path):
    timestamps = [
        None,
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        datetime(1, 1, 1),
        datetime(2020, 3, 29, 2, 30, 0, 10),
    ]
    rows = [
        (i - 5, None, text, "", text[::-1], "\\N", timestamps[i % 4])
        for i, text in enumerate(generate_edge_case_texts(80))
    ]
    articles_df = table(SCHEMAS["news_articles"], rows).repartition(3)
    write_csv(articles_df.filter("article_id < 30"), f"{tmp_path}/a")
    write_csv(
        articles_df.filter("article_id >= 30").selectExpr(
            "'x' AS `a,b`", *articles_df.columns[::-1]
        ),
        f"{tmp_path}/b",
    )
    write_csv(articles_df.filter("false"), f"{tmp_path}/c")
    expected = [(*row, 1 + 2 * row[2].count("\n")) for row in rows]
    assert (
        collect_sorted_rows(read_article_csv_files(spark, f"{tmp_path}/*")) == expected
    )


def test_resolves_policy_and_claim_columns_by_name(spark, tmp_path):
    column_names = POLICY_CSV.header.split(",")
    policy = [
        "1",
        "2",
        "0.5",
        "A",
        "4",
        "1",
        "30",
        "50",
        "K1",
        "Petrol",
        "1.5",
        '"Z1\nnorth"',
    ]
    (tmp_path / "policies.csv").write_text(
        "\n".join(",".join(fields[::-1]) for fields in (column_names, policy))
    )
    (tmp_path / "claims.csv").write_text(
        'Note,ClaimAmount,IDpol\n"two\nlines",300,1\n,100,1\n'
    )
    policies_df = write_policy_table(
        spark, str(tmp_path), str(tmp_path / "out"), strict=True, by_name=True
    )
    assert collect_sorted_rows(
        policies_df, "policy_id", "driv_age", "region_code", "claims"
    ) == [(1, 30, "Z1\nnorth", [300, 100])]
