"""Helpers for building test inputs. All values, including the malformed ones, are synthetic."""

import datetime
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.columns import (
    DEVICE_ID_COL,
    EVENT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
    build_string_schema,
)

TABLE_NAMES = (
    "raw_events",
    "raw_listings",
    "landing_files",
    "cep_cache",
    "cep_responses",
    "prior_listing_keys",
    "recommendation_lists",
    "weight_profiles",
)

_IDS = ["a", " a ", "A", "b", "b ", "\tb", "é", "\U0001f3e0", "\uff5e", " ", "", None]
_SESSIONS = ["s1", "s1 ", "s2", "s3", "s4", " ", "", None]
_DAYS = [
    "2024-02-01",
    " 2024-02-29\t",
    "2024-03-01",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01T00:00:00",
    "",
    None,
]
_PLACES = ["Centro", "  CENTRO ", "\tCentro", "São\u00a0Tomé", "   ", "", None]
_COUNTS = ["2", " 3 ", "2.7", "-2.7", "2,5", "1e1", "3000000000", "two", "", None]
_TIMES = [
    "2024-03-01 10:20:30",
    "2024-03-01T07:20:30-03:00",
    "2024-03-01 10:20:30.1234567 UTC",
    " 2024-03-01",
    "2024-03-01 25:00:00",
    "2024-03-01 10:20",
    "1/3/2024",
    "1709288430.5",
    "",
    None,
]
_EPOCHS = [
    "1709251199999",
    "1709251200000",
    " 1709251200000.9 ",
    "1709251200",
    "0",
    "-5",
    "9" * 20,
    None,
]
_POSTAL_CODES = ["00000001", "00000002", "3", "004", "5"]

_EDGE_CASE_EVENT_VALUES = {
    LISTING_ID_COL: _IDS,
    USER_ID_COL: [
        *(f"u{i}" for i in range(10)),
        "d1",
        " u1 ",
        " ",
        "",
        None,
        None,
        None,
        None,
    ],
    DEVICE_ID_COL: [
        "kiosk",
        "kiosk",
        "kiosk",
        "d1",
        " d1",
        *(f"d{i}" for i in range(2, 12)),
        " ",
        "",
        None,
    ],
    SESSION_ID_COL: _SESSIONS,
    "collector_timestamp": _EPOCHS,
    "event_type": ["VIEW", "view", 'a,"b"', "", None],
    "dt": _DAYS,
    "event_date": _DAYS,
    "is_bot": ["true", " TRUE ", "1", "0", "no", "yes", "", None],
}
_EDGE_CASE_LISTING_VALUES = {
    LISTING_ID_COL: [*_IDS, *(f"twin{i}" for i in range(40))],
    "status": ["ACTIVE"] * 8 + ["ACTIVE ", "active", "DELETED", "DRAFT", "", None],
    "dt": _DAYS,
    "updated_at": _TIMES,
    "created_at": _TIMES,
    "state": ["XA", "xa ", "XA", "", None],
    "city": _PLACES,
    "neighborhood": _PLACES,
    "zip_code": [*_POSTAL_CODES, "00000-001", "n/a", "", None],
    "price": [
        "450000",
        "R$ 450.000,00",
        "R$ 1.234.567,8",
        "1,234.50",
        "-1",
        "0",
        "NaN",
        ".",
        "",
        None,
    ],
    "usable_areas": ["[70]", "70 m²", "70 m2", "[]", None],
    "bedrooms": _COUNTS,
    "floors": _COUNTS,
    "amenities": [
        "[]",
        "['B', 'A', 'A']",
        "[ \"it's\" ,'x, y' ]",
        "['']",
        "[POOL]",
        "['POOL'",
        "",
        None,
    ],
    "unit_type": ["HOUSE", "house", "", None],
    "description": ['say "hi"\\', "two\r\nlines", " padded ", "", None],
}
_EDGE_CASE_RESPONSE_BODIES = [
    '{"city": "Centro", "location": {"type": "Point", "coordinates": {"longitude": "10", "latitude": "20"}}}',
    ' {"CITY": "x", "state": "S\\u00e3o", "location": {}} ',
    '{"location": {"coordinates": null}, "street": "a,\\n\\"b\\""}',
    "{}",
    "[]",
    '"text"',
    "{'city': 'x'}",
    '{"city": "cut',
    "",
    None,
]


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw_events(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of raw events from the given rows."""
    return make_df(spark, rows, build_string_schema(EVENT_COLUMNS))


def raw_listings(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of raw listing versions; ``status`` defaults to ``ACTIVE``."""
    return make_df(
        spark,
        [{"status": "ACTIVE", **row} for row in rows],
        build_string_schema(LISTING_COLUMNS),
    )


def write_text_table(
    output_dir: Path, name: str, rows: Sequence[dict], columns: Sequence[str]
) -> None:
    """Write rows to a Parquet table in ``output_dir`` with an all-string schema."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(build_string_schema(columns))),
        output_dir / f"{name}.parquet",
    )


def copy_as_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    for name in TABLE_NAMES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def copy_with_edge_case_rows(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``source_dir`` and append rows with nulls, padding, ties, duplicates and malformed values."""
    rng = random.Random(7)
    noon = datetime.datetime(2024, 2, 29, 12, tzinfo=datetime.UTC)
    timestamps = [noon, noon + datetime.timedelta(hours=12), None]
    statuses = [200, 200, 404, None]

    def generate_rows(values_by_column: dict, count: int) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in values_by_column.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    responses = generate_rows(
        {
            "cep": _POSTAL_CODES,
            "fetched_at": timestamps,
            "http_status": statuses,
            "body": _EDGE_CASE_RESPONSE_BODIES,
        },
        40,
    )
    recommendation_lists = generate_rows(
        {
            "model": ["odd", "", None],
            SESSION_ID_COL: _SESSIONS,
            "served_at": timestamps,
            "base_id": _IDS,
        },
        40,
    )
    extra_rows_by_table = {
        "raw_events": generate_rows(_EDGE_CASE_EVENT_VALUES, 300) + [{}],
        "raw_listings": generate_rows(_EDGE_CASE_LISTING_VALUES, 250) + [{}],
        "cep_cache": [
            {
                "cep": "00000001",
                "city": " CENTRO",
                "latitude": " 89.999 ",
                "longitude": "+180",
            },
            {"cep": "00000002", "city": "  ", "latitude": "89.999", "longitude": "0.5"},
            {"cep": "5", "latitude": "1e1", "longitude": "181"},
        ],
        "cep_responses": [
            {**row, "response_id": -index} for index, row in enumerate(responses, 1)
        ],
        "prior_listing_keys": [
            {LISTING_ID_COL: "b ", "listing_id_numeric": 5_000_000_000}
        ],
        "recommendation_lists": [
            {
                **row,
                "list_id": -index,
                "recommended_ids": (
                    rng.choices(_IDS, k=rng.randrange(14)) if index % 9 else None
                ),
            }
            for index, row in enumerate(recommendation_lists, 1)
        ],
        "weight_profiles": [
            {"profile_name": "unset"},
            {
                "profile_name": "not finite",
                "w_price": float("nan"),
                "w_city": float("inf"),
                "w_amenities": 2.0,
            },
        ],
    }
    for name in TABLE_NAMES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            extra_rows_by_table.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
