"""Small test tables with a known signal, one skewed key, and many edge cases.

All data is synthetic, including the articles and the deliberately malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calibrant.plans.motor.ingest import CLAIM_CSV, POLICY_CSV
from calibrant.sources.tables import SCHEMAS
from tests.support import INF, NAN

CATEGORIES = [
    "CIVIC AFFAIRS",
    "CAFÉ LIFE",
    "D.I.Y. HOME",
    "3D MAKING",
    "KIDS' CORNER",
    "Q&A",
    "A",
    "B",
    "C",
    "D",
]
STOP_WORDS = ["the", "and", "of"]
SUSPENSE_ID = 999_999

_START_DATE = datetime(2023, 11, 1)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_part(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_part(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = random.Random(7)
    policies, claims = _generate_motor_data(rng)
    articles = _generate_articles(rng)
    forecasts = _generate_forecasts(rng)
    return {
        "motor_policies": policies,
        "motor_claims": claims,
        "policy_lines": _build_policy_lines(policies),
        "claim_lines": _build_claim_lines(claims),
        "news_articles": articles,
        "article_lines": _build_article_lines(articles),
        "stop_words": [(word,) for word in STOP_WORDS],
        "curve_points": _generate_curve_points(rng),
        "model_catalog": [
            (1, "losses", "loss", True, None),
            (2, "counts", "count", True, None),
            (3, "changes", "change", False, None),
            (4, None, None, None, None),
            (11, "three labels", "class", None, ["é", "b", "a"]),
            (12, "two labels", "class", None, ["no", "yes"]),
            (13, "never used", "class", None, ["x", "y"]),
            (14, "no labels", "class", None, []),
        ],
        "forecasts": forecasts,
        "late_outcomes": _generate_outcomes(rng, forecasts),
        "class_scores": _generate_class_scores(rng),
    }


def _maybe_inject_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _generate_motor_data(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate policies and claims, with high claim frequency for young drivers and high severity for diesel cars."""
    policies, losses = [], []
    for policy_id in range(10, 6010, 3):
        age, fuel, exposure = (
            rng.randint(18, 80),
            rng.choice(["Diesel", "Petrol"]),
            rng.randint(20, 100) / 100,
        )
        n_claims = sum(
            rng.random() < exposure * (0.4 if age < 45 else 0.04) for _ in range(6)
        )
        n_claims = 30 if policy_id == 13 else n_claims
        for _ in range(n_claims):
            amount = round(rng.gammavariate(4, 1000 if fuel == "Diesel" else 150), 2)
            losses.append(
                (
                    policy_id,
                    _maybe_inject_edge_case(
                        rng,
                        rng.choice([amount] * 4 + [575.0]),
                        None,
                        NAN,
                        INF,
                        0.0,
                        -5.5,
                    ),
                )
            )
        policies.append(
            (
                policy_id,
                _maybe_inject_edge_case(rng, n_claims, 0, 7),
                _maybe_inject_edge_case(rng, exposure, None, NAN, INF, 0.0, -0.1),
                _maybe_inject_edge_case(rng, rng.choice("ABC"), None, "É"),
                rng.randint(8, 11),
                3,
                age,
                rng.randint(50, 120),
                _maybe_inject_edge_case(rng, rng.choice(["K1", "K2", "K10"]), None),
                _maybe_inject_edge_case(rng, fuel, None, "diesel", "Petrol "),
                _maybe_inject_edge_case(
                    rng, float(rng.randint(1, 30000)), None, NAN, -INF
                ),
                _maybe_inject_edge_case(rng, "Z1", "Z2, Îles"),
            )
        )
    policies.append((7, 0, 1.0, "new", 99, 3, 50, 50, "new", "Petrol", 1.0, None))
    losses += [(SUSPENSE_ID, 575.0)] * (len(losses) // 2) + [(5, None)]
    rng.shuffle(losses)
    return policies, [(2 * i, *loss) for i, loss in enumerate(losses)]


def _format_csv_line(values: tuple) -> str:
    return ",".join(
        "" if value is None else f'"{value}"' if "," in str(value) else str(value)
        for value in values
    )


def _build_policy_lines(policies: list[tuple]) -> list[tuple]:
    trailing_fields = "A,4,1,30,50,K1,Petrol,1.5,Z1"
    edge_cases = [
        *[_format_csv_line(policies[3])] * 40,
        f"16,0,0.5,{trailing_fields}",
        f'"+16","0","5e-1",{trailing_fields}',
        f"9223372036854775807,0,.5,{trailing_fields}",
        f"9223372036854775808,0,0.5,{trailing_fields}",
        f"2,0,1e999,{trailing_fields}",
        f'2,0,"0,5",{trailing_fields}',
        f"2,,0.5,{trailing_fields}",
        f"2,0,0.5,{trailing_fields},extra",
        "2,0,0.5",
        "",
        " ",
        POLICY_CSV.header,
    ]
    return list(
        enumerate([POLICY_CSV.header, *map(_format_csv_line, policies), *edge_cases], 1)
    )


def _build_claim_lines(claims: list[tuple]) -> list[tuple]:
    edge_cases = [
        "",
        "10",
        "10,1,2",
        "ten,1",
        "10,1.2.3",
        '"10",""',
        "10, 1",
        "10,1d",
        CLAIM_CSV.header,
    ]
    return list(
        enumerate(
            [
                CLAIM_CSV.header,
                *edge_cases,
                *(_format_csv_line(claim[1:]) for claim in claims),
            ],
            1,
        )
    )


def _generate_articles(rng: random.Random) -> list[tuple]:
    """Generate articles that mix a few category-specific words with a larger shared vocabulary."""
    rows = []
    category_typos = {1: "café life", 2: "A "}
    for article_id in range(700):
        topic = rng.choices(range(10), [8, 3, 2, 2, 2, 1, 1, 1, 1, 1])[0]
        topic_words = [
            f"Topic{topic}_{rng.randrange(3)}"
            for _ in range(rng.choice([0, 2, 2, 3, 3]))
        ]
        shared_words = [f"word{rng.randrange(40)}" for _ in range(5)] + rng.sample(
            STOP_WORDS, 2
        )
        rows.append(
            (
                3 * article_id,
                f"https://news.example/{article_id % 690}",
                _maybe_inject_edge_case(
                    rng, " ".join(topic_words), None, "", "Café ﬁne straße™ 岚屿 🙂 x"
                ),
                category_typos.get(article_id % 200)
                or _maybe_inject_edge_case(rng, CATEGORIES[topic], None),
                _maybe_inject_edge_case(
                    rng,
                    ", ".join(shared_words),
                    None,
                    "",
                    "the\tof\nand",
                    "long " * 3000 + "ending",
                ),
                _maybe_inject_edge_case(rng, "A. Writer", None),
                _maybe_inject_edge_case(
                    rng,
                    _START_DATE + timedelta(days=rng.choice([0, 29, 30, 61, 130])),
                    None,
                ),
            )
        )
    return rows


def _build_article_lines(articles: list[tuple]) -> list[tuple]:
    fields = ("link", "headline", "category", "short_description", "authors", "date")
    records = [
        dict(zip(fields, (*row[1:6], row[6] and row[6].isoformat())))
        for row in articles
    ]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-01-05T10:00:00.9999999",
        "2024-01-05 10:00:00",
        "2024-1-5",
        "",
        20240105,
    ]
    records += [
        {"date": date, "category": "CAFÉ LIFE", "headline": 17, "extra": {"a": [1]}}
        for date in dates
    ]
    lines = [
        json.dumps(record, ensure_ascii=i % 2 == 0) for i, record in enumerate(records)
    ]
    edge_cases = [
        "",
        " ",
        "17",
        "null",
        "{}",
        lines[0][:40],
        lines[0] + lines[1],
        lines[0] + " x",
        f"[{lines[0]}]",
        lines[0],
    ]
    return list(enumerate(lines + edge_cases, 1))


def _generate_curve_points(rng: random.Random) -> list[tuple]:
    rows = []
    for point_id in range(1500):
        x = 1.0 if point_id < 120 else round(rng.uniform(-5, 5), 2)
        y = 0.5 + 0.5 * x + 0.1 * x * x + rng.gauss(0, 0.1 + 0.1 * abs(x))
        sample_set = rng.choice(["train", "calib", "calib", "valid", "valid"])
        rows.append(
            (
                2 * point_id,
                sample_set,
                _maybe_inject_edge_case(rng, x, None, INF),
                _maybe_inject_edge_case(rng, y, None, NAN),
            )
        )
    return rows


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    """Generate forecasts skewed towards model 1.

    Model 2 has tied errors, model 4 has no calibration rows, and model 5 has few rows and no catalog entry.
    """
    rows = []
    for forecast_id in range(3000):
        model_id = rng.choices([1, 2, 3, 4, 5], [50, 25, 20, 3, 0.4])[0]
        predicted = (
            float(rng.randint(-1, 1))
            if model_id == 2
            else round(rng.gauss(300, 400), 2)
        )
        observed = (
            float(rng.randint(0, 2))
            if model_id == 2
            else round(predicted + rng.gauss(0, 90), 2)
        )
        observed = max(observed, 0.0) if model_id == 1 else observed
        sample_set = rng.choices(
            ["train", "calib", "valid", "live"], [1, 0 if model_id == 4 else 4, 4, 2]
        )[0]
        rows.append(
            (
                5_000_000_000 + 2 * forecast_id,
                model_id,
                sample_set,
                _maybe_inject_edge_case(rng, rng.choice(["Z1", "Z2"]), None, "z1"),
                _maybe_inject_edge_case(rng, predicted, None, NAN, INF, -INF),
                (
                    None
                    if sample_set == "live"
                    else _maybe_inject_edge_case(rng, observed, None, NAN)
                ),
                _START_DATE
                + timedelta(
                    days=rng.choice([0, 20, 45, 70, 130]), hours=rng.randrange(240)
                ),
            )
        )
    return rows


def _generate_outcomes(rng: random.Random, forecasts: list[tuple]) -> list[tuple]:
    ids = [
        row[0]
        for row in forecasts
        if rng.random() < (0.8 if row[2] == "live" else 0.02)
    ] + [1]
    ids_with_duplicates = ids + rng.choices(ids, k=300) + ids[:1] * 400
    return [
        (
            forecast_id,
            _maybe_inject_edge_case(rng, 50.0 * rng.randrange(12), None, NAN),
            _START_DATE + timedelta(rng.randrange(3)),
        )
        for forecast_id in rng.sample(ids_with_duplicates, len(ids_with_duplicates))
    ]


def _generate_class_scores(rng: random.Random) -> list[tuple]:
    """Generate class probabilities. Model 11 never has 2 as its true label, and model 12 has many ties."""
    rows = []
    for case_id in rng.sample(range(100_000), 2200):
        model_id = rng.choices([11, 12, 14, 15], [70, 28, 1, 1])[0]
        label = int(rng.random() < 0.2)
        weights = [
            rng.random() + (code == label) for code in range(3 if model_id == 11 else 2)
        ]
        probs = [
            round(weight / sum(weights), 4 if model_id == 11 else 1)
            for weight in weights
        ]
        invalid_probs = [
            None,
            [],
            probs[:1],
            [None, *probs[1:]],
            [NAN, *probs[1:]],
            [1.5, *probs[1:]],
            [-1.0, *probs[1:]],
        ]
        sample_set = rng.choices(["train", "calib", "valid", "live"], [1, 6, 3, 1])[0]
        y_true = None if sample_set == "live" else label
        rows.append(
            (
                case_id,
                model_id,
                sample_set,
                _maybe_inject_edge_case(rng, probs, *invalid_probs),
                _maybe_inject_edge_case(rng, y_true, None, -1, 3),
            )
        )
    return rows
