"""Readers and writers for gzip CSV feeds and CSV exports.

Spark's CSV parser matches fields by position, infers each file's line ending from its first line, and ends a record at
a lone carriage return. The feeds violate all three assumptions, so they are read as raw lines and parsed into records
and fields with column expressions.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.frames import create_empty_df, rebalance_if_few_files
from doorstep.sources import files
from doorstep.sources.workspace import materialize

FEED_SUFFIX = ".csv.gz"
SOURCE_FILE = "_source_file"

# Every file has a header and escapes quotes by doubling them. Backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so exported files are kept small.
_RECORDS_PER_FILE = 1_000_000
_RECORDS_PER_BATCH = 1_000

_OPEN_QUOTE = '"[^"]*+(?:""[^"]*+)*+'
_FIELD = f'{_OPEN_QUOTE}"[^,]*+|[^,]*+'
_ENDS_IN_QUOTES = rf'^(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


class Feed(NamedTuple):
    """A folder of CSV files, parsed into raw fields that retain their quotes.

    ``headers`` holds the ``_source_file`` and ``header`` column names of each non-empty file. ``records`` holds the
    ``_source_file`` and ``fields`` of each data record.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, folder: str, multi_line: bool) -> "Feed":
        """Scan a folder's ``*.csv.gz`` files, extracting their headers in a single pass.

        Lines end in LF or CRLF; any other CR is treated as data. With ``multi_line``, quoted fields may span lines and
        empty lines between records are skipped. Without it, each line is one record, so a malformed quote affects only
        that line, and lines containing only spaces and control characters (0x00-0x20) are skipped.
        """
        if not files.exists(spark, folder):
            empty_df = create_empty_df(
                spark, StructType.fromDDL(f"{SOURCE_FILE} string, header array<string>")
            )
            return cls(empty_df, empty_df.toDF(SOURCE_FILE, "fields"))
        header_records, records = (
            _read_multi_line_records if multi_line else _read_single_line_records
        )(spark, folder)
        column_names = F.transform(
            _split_fields(F.col("text")),
            lambda field: F.coalesce(unquote_field(field), F.lit("")),
        )
        headers = header_records.withColumn("text", column_names).withColumn(
            "header", _disambiguate_column_names(F.col("text"))
        )
        return cls(
            materialize(headers.drop("text"), "headers").select(SOURCE_FILE, "header"),
            records.select(SOURCE_FILE, _split_fields(F.col("text")).alias("fields")),
        )

    def select(self, column_names: Sequence[str]) -> DataFrame:
        """Select columns by name, plus ``_source_file``. Missing or empty fields are null; extra fields are dropped."""
        positions = F.array(
            *(F.array_position("header", name).cast("int") - 1 for name in column_names)
        )
        records_with_positions = self.records.join(
            self.headers.select(SOURCE_FILE, positions.alias("positions")), SOURCE_FILE
        )
        aliases = [f"field_{index}" for index in range(len(column_names))]
        field_exprs = (
            f"get(fields, positions[{index}]) AS {alias}"
            for index, alias in enumerate(aliases)
        )
        raw_fields = records_with_positions.selectExpr(*field_exprs, SOURCE_FILE)
        return raw_fields.select(
            *(unquote_field(F.col(alias)) for alias in aliases), SOURCE_FILE
        ).toDF(*column_names, SOURCE_FILE)


def list_feed(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's feed files without opening them. The ``_source_file`` values match those of a scan."""
    feed_files = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{FEED_SUFFIX}")
    return feed_files.selectExpr(f"_metadata.file_path AS {SOURCE_FILE}")


def read_feed(
    spark: SparkSession, folder: str, *, multi_line: bool, known: Sequence[str] = ()
) -> DataFrame:
    """Read a folder's ``*.csv.gz`` files into one DataFrame with the union of their columns, all as strings.

    Each row also has its ``_source_file``. If ``known`` column names are given, a header containing none of them adds
    no columns, so that headerless files cannot grow the schema without bound.
    """
    feed = Feed.scan(spark, folder, multi_line)
    headers = (
        feed.headers.filter(F.arrays_overlap("header", F.lit(list(known))))
        if known
        else feed.headers
    )
    column_positions = (
        headers.selectExpr("posexplode(header) AS (position, name)")
        .distinct()
        .collect()
    )
    return feed.select(
        _deduplicate_case_insensitive([row.name for row in sorted(column_positions)])
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def write_feed(df: DataFrame, folder: str) -> None:
    """Write a DataFrame unchanged to a new folder of gzip CSV files that :func:`read_feed` can read in parallel."""
    rebalance_if_few_files(df).write.options(
        **DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder, compression="gzip")


def write_sorted_csv(df: DataFrame, folder: str, *sort_columns: str) -> None:
    """Write a new folder of CSV files. If ``sort_columns`` are given, rows are globally sorted in file name order."""
    (df.orderBy(*sort_columns) if sort_columns else df).write.options(**DIALECT).csv(
        folder
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(lineSep="\n", pathGlobFilter=f"*{FEED_SUFFIX}")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines with a ``place`` ID that increases within each file, as one task reads a gzip file in order."""
    columns = (
        f"_metadata.file_path AS {SOURCE_FILE}",
        "value AS line",
        "monotonically_increasing_id() AS place",
    )
    return _reader(spark).text(folder).selectExpr(*columns)


def _read_single_line_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw ``text`` of the headers and of the data records, without shuffling the records."""
    non_blank_lines = _read_lines(spark, folder).filter(
        F.col("line").rlike(r"[^\x00-\x20]")
    )
    # The dummy collect_set forces hash aggregation. With only a string aggregate, Spark would sort all lines first.
    first_line = F.min_by("line", "place").alias("line")
    dummy_set = F.collect_set(F.lit(0)).alias("unused")
    header_lines = non_blank_lines.groupBy(SOURCE_FILE).agg(first_line, dummy_set)
    # With quoting disabled and a separator that no line can contain, the CSV reader only skips headers and blank lines.
    data_lines = _reader(spark).csv(
        folder, "line string", header=True, sep="\0\1\0", quote=""
    )
    records = data_lines.selectExpr(f"_metadata.file_path AS {SOURCE_FILE}", "line")
    text = _strip_trailing_cr(F.col("line")).alias("text")
    return header_lines.select(SOURCE_FILE, "unused", text), records.select(
        SOURCE_FILE, text
    )


def _read_multi_line_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw ``text`` of the headers and of the data records, concatenating lines within quoted fields.

    A single task reads each gzip file in order, so its lines are concatenated in that task without a shuffle.
    """
    opens_quote, quote_stays_open = (
        F.concat(F.lit(prefix), "line").rlike(_ENDS_IN_QUOTES) for prefix in ("", '"')
    )
    lines = _read_lines(spark, folder).select(
        SOURCE_FILE,
        F.col("line").cast("binary"),
        opens_quote.alias("opens"),
        quote_stays_open.alias("stays_open"),
    )
    binary_records = lines.mapInArrow(
        _join_lines, f"{SOURCE_FILE} string, is_header boolean, text binary"
    )
    records = materialize(
        binary_records.withColumn(
            "text", _strip_trailing_cr(F.col("text").cast("string"))
        ),
        "records",
    )
    return records.filter("is_header"), records.filter("NOT is_header")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble a partition's lines into records. Lines are passed as bytes because a file may contain invalid UTF-8."""
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    records = (
        {SOURCE_FILE: source_file, "is_header": index == 0, "text": text}
        for source_file, file_lines in groupby(lines, itemgetter(0))
        for index, text in enumerate(_assemble_records(file_lines))
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _assemble_records(
    lines: Iterator[tuple[str, bytes, bool, bool]],
) -> Iterator[bytes]:
    """Assemble one file's lines into CSV records.

    Each line has two flags for whether it ends inside a quoted field: the first applies if the line starts outside
    quotes, the second if it starts inside them.
    """
    buffered_lines = []
    for _, line, opens_quote, quote_stays_open in lines:
        if quote_stays_open if buffered_lines else opens_quote:
            buffered_lines.append(line)
        elif line not in (b"", b"\r"):
            yield b"\n".join([*buffered_lines, line])
            buffered_lines = []
    if buffered_lines:
        yield b"\n".join(buffered_lines)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _split_fields(text: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(text.contains('"'), quote_aware_split).otherwise(F.split(text, ","))


def _disambiguate_column_names(header: Column) -> Column:
    """Append the column position to each empty, duplicate or reserved name in the header."""

    def disambiguate(name: Column, position: Column) -> Column:
        is_duplicate = (
            F.array_position(F.transform(header, F.lower), F.lower(name)) <= position
        )
        return F.when(
            is_duplicate | name.isin("", SOURCE_FILE),
            F.format_string("%s_c%d", name, position),
        ).otherwise(name)

    return F.transform(header, disambiguate)


def _deduplicate_case_insensitive(column_names: Sequence[str]) -> list[str]:
    """Deduplicate column names case-insensitively, as Spark resolves them, keeping the first occurrence."""
    first_seen = {}
    for name in column_names:
        first_seen.setdefault(name.lower(), name)
    return list(first_seen.values())
