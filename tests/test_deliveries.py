"""Tests for CSV ingestion, using Python's csv module as the reference parser."""

import csv
import io
import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from doorstep.columns import EVENT_COLUMNS, LISTING_COLUMNS
from doorstep.queries import deliveries
from doorstep.sources.csv_files import SOURCE_FILE, read_feed, write_feed
from doorstep.sources.landing import convert_to_parquet, unpack_archive
from doorstep.sources.tables import read_parquet_folders
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.tables import make_df

ARCHIVE_SCHEMA = "file_id bigint, feed string, file_name string, content string"

# Synthetic input files with unusual names, headers and records.
EDGE_CASE_FILES = [
    (
        "events",
        "same.csv.gz",
        '\n\nplatform,dt,extra.column\r\n"a,""b""", x ,1\r\n\r\nshort\n,,\n"","",3,4,5',
    ),
    ("events", "same.csv.gz", "dt,platform\ndt,platform\n#1,\\\n"),
    ("events", "../_hidden [1]: é.csv.gz", "platform\nsurplus,dropped\n"),
    ("events", "upper.CSV.GZ", "dt\nskipped\n"),
    ("events", "header_only.csv.gz", "dt,never_filled\n"),
    (
        "listings",
        "lines.csv.gz",
        'description,price\n"one\n\n""two""\\",1\n\n"\U0001f3e0\r\n ",\n',
    ),
    ("listings", "null.csv.gz", None),
    ("Other feed/", "x.csv.gz", "a b,c\n1,\n"),
]


@pytest.fixture(scope="module")
def archive(small_tables, tmp_path_factory):
    """Return the directory containing the archive table, and each data file's ID, feed, header and records."""
    table = pq.read_table(f"{small_tables}/landing_files.parquet")
    rows = table.to_pylist() + [
        dict(zip(table.schema.names, (-i, *file)))
        for i, file in enumerate(EDGE_CASE_FILES, 1)
    ]
    tables_dir = tmp_path_factory.mktemp("archive")
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tables_dir / "landing_files.parquet"
    )

    parsed_files = []
    for row in rows:
        if row["file_name"].endswith(".csv.gz"):
            lines = [
                line
                for line in csv.reader(io.StringIO(row["content"] or "", newline=""))
                if line
            ]
            header = lines[0] if lines else []
            records = [
                {name: value for name, value in zip(header, line) if value}
                for line in lines[1:]
            ]
            parsed_files.append((row["file_id"], row["feed"], header, records))
    return str(tables_dir), parsed_files


@pytest.mark.parametrize(
    "query, wanted_feed, columns",
    [
        (deliveries.read_event_files, "events", EVENT_COLUMNS),
        (deliveries.read_listing_files, "listings", LISTING_COLUMNS),
    ],
)
def test_columns_are_resolved_from_each_file_header(
    spark, archive, query, wanted_feed, columns
):
    tables_dir, parsed_files = archive
    expected = [
        {"file_id": file_id, **{name: record.get(name) for name in columns}}
        for file_id, feed, _, records in parsed_files
        for record in records
        if feed == wanted_feed
    ]
    assert_same_rows(collect_dicts(query(spark, tables_dir)), expected)


def test_conversion_reports_stats_for_every_file(spark, archive):
    tables_dir, parsed_files = archive
    expected = [
        (
            file_id,
            feed,
            header,
            len(records),
            sum(len(header) - len(record) for record in records),
        )
        for file_id, feed, header, records in parsed_files
    ]
    assert collect_sorted_tuples(
        deliveries.convert_files_to_parquet(spark, tables_dir)
    ) == sorted(expected)


def test_converted_files_are_read_with_merged_schema(spark, archive):
    tables_dir, parsed_files = archive
    row_counts, non_null_counts = Counter(), Counter()
    for _, feed, header, records in parsed_files:
        row_counts[feed] += len(records)
        non_null_counts.update(
            {
                (feed, name): sum(name in record for record in records)
                for name in header
                if records
            }
        )
    expected = [
        (feed, name, row_counts[feed], count)
        for (feed, name), count in non_null_counts.items()
    ]
    assert collect_sorted_tuples(
        deliveries.scan_merged_schemas(spark, tables_dir)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        deliveries.read_event_files,
        deliveries.convert_files_to_parquet,
        deliveries.scan_merged_schemas,
    ],
)
def test_empty_archive_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_rerunning_conversion_overwrites_previous_output(spark, tmp_path):
    landing_dir = str(tmp_path / "landing 1%")
    output_dir = tmp_path / "parquet"
    for first_csv, second_csv in (("a\n1\n2\n", "b\n3\n"), ("a\n4\n", "b\n")):
        archive_rows = [
            (1, "events", "x.csv.gz", first_csv),
            (2, "events", "x.csv.gz", second_csv),
        ]
        unpack_archive(make_df(spark, archive_rows, ARCHIVE_SCHEMA), landing_dir)
        convert_to_parquet(spark, landing_dir, str(output_dir))

    assert collect_dicts(read_parquet_folders(spark, str(output_dir / "events"))) == [
        {"a": "4", "b": None}
    ]
    stored_schema = spark.read.parquet(
        str(output_dir / "events/converted_file=1_x.parquet")
    ).schema
    assert (
        StructType.fromDDL((output_dir / "events/1_x.ddl").read_text()) == stored_schema
    )
    assert (
        StructType.fromJson(json.loads((output_dir / "events/1_x.json").read_text()))
        == stored_schema
    )


@pytest.mark.parametrize("feed", ["events", "listings"])
def test_malformed_file_does_not_affect_other_files(spark, tmp_path, feed):
    # The first two files are deliberately malformed.
    contents = ['a,b\n"open,1\n2,3\n', "a,a,A,\n1,2,3,4\n", "a,b\nsound,file\n"]
    archive_rows = [
        (file_id, feed, "x.csv.gz", content) for file_id, content in enumerate(contents)
    ]
    unpack_archive(
        make_df(spark, archive_rows, ARCHIVE_SCHEMA), str(tmp_path / "landing")
    )
    feed_df = read_feed(
        spark, str(tmp_path / "landing" / feed), multi_line=feed == "listings"
    )
    assert ("sound", "file") in collect_sorted_tuples(feed_df.select("a", "b"))
    assert (
        convert_to_parquet(
            spark, str(tmp_path / "landing"), str(tmp_path / "parquet")
        ).count()
        == 3
    )


# Per feed, maps CSV content with the header a,b to its expected records.
LINE_ENDINGS = {
    "events": {
        " \t\n\x01\r\na,b\n \nA,1\n\r\n , \n": [("A", "1"), (" ", " ")],
        'a,b\n"A\rX",1\nB\rY,"2\r"\r\nC\r,\r\n': [
            ("A\rX", "1"),
            ("B\rY", "2\r"),
            ("C\r", None),
        ],
        '\ufeff"a",b\r\n"open,1\nB,2': [('"open', "1"), ("B", "2")],
    },
    "listings": {
        "a,b\r\nA,x\nB,z\n": [("A", "x"), ("B", "z")],
        '\r\na,b\r\nA,"x\r\n\r\ny"\r\n\r\nB,"z\r"\r\n  \r\n': [
            ("A", "x\r\n\r\ny"),
            ("B", "z\r"),
            ("  ", None),
        ],
        'a,b\n5" pipe,"\n"\n"\n""\n","\n,"\nC,x\ry': [
            ('5" pipe', "\n"),
            ('\n"\n', "\n,"),
            ("C", "x\ry"),
        ],
    },
}


@pytest.mark.parametrize("feed", LINE_ENDINGS)
def test_reader_and_converter_agree_on_mixed_line_endings_and_blank_lines(
    spark, tmp_path, feed
):
    archive_rows = [
        (file_id, feed, "x.csv.gz", content)
        for file_id, content in enumerate(LINE_ENDINGS[feed])
    ]
    unpack_archive(make_df(spark, archive_rows, ARCHIVE_SCHEMA), f"{tmp_path}/landing")
    convert_to_parquet(spark, f"{tmp_path}/landing", f"{tmp_path}/parquet")
    expected = sorted(
        record for records in LINE_ENDINGS[feed].values() for record in records
    )
    feed_df = read_feed(
        spark, f"{tmp_path}/landing/{feed}", multi_line=feed == "listings"
    )
    assert collect_sorted_tuples(feed_df.drop(SOURCE_FILE)) == expected
    assert (
        collect_sorted_tuples(read_parquet_folders(spark, f"{tmp_path}/parquet/{feed}"))
        == expected
    )


def test_files_without_a_header_add_no_columns(spark, tmp_path):
    archive_rows = [
        (file_id, "events", "x.csv.gz", content)
        for file_id, content in enumerate(["a,b\n1,2", "3,4\n5,6"])
    ]
    unpack_archive(make_df(spark, archive_rows, ARCHIVE_SCHEMA), str(tmp_path))
    assert read_feed(
        spark, f"{tmp_path}/events", multi_line=False, known=["a"]
    ).columns == ["a", "b", SOURCE_FILE]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        '"',
        '""',
        "\\",
        '\\"',
        " padded ",
        "a\r\nb",
        "a\rb",
        "\n",
        "#",
        "\t",
        "é,\U0001f3e0",
        None,
    ]
    df = make_df(
        spark, [(value, value) for value in values], "first string, `last.one` string"
    )
    write_feed(df, str(tmp_path / "feed"))
    assert collect_sorted_tuples(
        read_feed(spark, str(tmp_path / "feed"), multi_line=True).drop(SOURCE_FILE)
    ) == collect_sorted_tuples(df)
