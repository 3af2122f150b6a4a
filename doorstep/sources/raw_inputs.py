"""Raw input sources for the preparation job."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from doorstep.columns import (
    ADDRESS_COLUMNS,
    EVENT_COLUMNS,
    GEO_COLUMNS,
    ID_COLUMNS_BY_ENTITY,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    build_string_schema,
)
from doorstep.frames import create_empty_df
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.csv_files import SOURCE_FILE, read_feed, write_feed
from doorstep.sources.geo_cache import conform_to_cache_schema, read_cache_csv
from doorstep.sources.tables import read_input


class RawInputs(Protocol):
    """Interface for reading the preparation job's inputs."""

    spark: SparkSession

    def listings(self) -> DataFrame:
        """Return all listing versions with string-typed columns."""

    def events(self) -> DataFrame:
        """Return all events with string-typed columns."""

    def geo_cache(self) -> DataFrame:
        """Return the initial postal-code cache, or an empty DataFrame if there is none."""

    def geo_responses(self) -> DataFrame | None:
        """Return the geocoder responses, or ``None`` if unavailable."""


@dataclass(frozen=True)
class DeliveredFiles:
    """Raw inputs read from a directory with ``*.csv.gz`` files under ``listings/`` and ``events/``.

    The directory may also contain ``geo_cache``, a CSV cache that seeds the first run, and ``geo_responses/``, the
    geocoder responses in Parquet format.
    """

    spark: SparkSession
    folder: str

    def listings(self) -> DataFrame:
        """Return all listing versions with string-typed columns."""
        return self._feed(
            "listings",
            LISTING_COLUMNS,
            [LISTING_ID_COL, "status", "updated_at", *ADDRESS_COLUMNS],
            multi_line=True,
        )

    def events(self) -> DataFrame:
        """Return all events with string-typed columns."""
        return self._feed(
            "events",
            EVENT_COLUMNS,
            [*ID_COLUMNS_BY_ENTITY.values(), "event_type", "dt"],
            multi_line=False,
        )

    def geo_cache(self) -> DataFrame:
        """Return the initial postal-code cache, or an empty DataFrame if there is none."""
        return read_cache_csv(self.spark, f"{self.folder}/geo_cache")

    def geo_responses(self) -> DataFrame | None:
        """Return the geocoder responses, or ``None`` if unavailable."""
        return _optional_parquet(self.spark, f"{self.folder}/geo_responses")

    def _feed(
        self,
        name: str,
        known_columns: Sequence[str],
        required_columns: Sequence[str],
        multi_line: bool,
    ) -> DataFrame:
        feed_dir = f"{self.folder}/{name}"
        if not files.exists(self.spark, feed_dir):
            raise FileNotFoundError(f"{feed_dir} does not exist.")
        df = read_feed(
            self.spark, feed_dir, multi_line=multi_line, known=known_columns
        ).drop(SOURCE_FILE)
        if not df.columns and df.isEmpty():
            return create_empty_df(self.spark, build_string_schema(known_columns))
        if missing := [
            column for column in required_columns if column not in df.columns
        ]:
            raise ValueError(f"No file in {feed_dir} has the columns {missing}.")
        return df


@dataclass(frozen=True)
class RawTables:
    """Raw inputs read from a directory with the all-string tables ``raw_listings.parquet`` and ``raw_events.parquet``.

    The directory may also contain ``cep_cache.parquet`` and ``cep_responses.parquet``. ``only`` is a filter predicate
    applied to both raw tables, for use when they contain more than one delivery.
    """

    spark: SparkSession
    folder: str
    only: Column | str = "true"

    def listings(self) -> DataFrame:
        """Return all listing versions with string-typed columns."""
        return read_input(self.spark, self.folder, "raw_listings").filter(self.only)

    def events(self) -> DataFrame:
        """Return all events with string-typed columns."""
        return read_input(self.spark, self.folder, "raw_events").filter(self.only)

    def geo_cache(self) -> DataFrame:
        """Return the initial postal-code cache, or an empty DataFrame if there is none."""
        cache_df = _optional_parquet(self.spark, f"{self.folder}/cep_cache.parquet")
        return (
            create_empty_df(self.spark, build_string_schema(GEO_COLUMNS))
            if cache_df is None
            else conform_to_cache_schema(cache_df)
        )

    def geo_responses(self) -> DataFrame | None:
        """Return the geocoder responses, or ``None`` if unavailable."""
        return _optional_parquet(self.spark, f"{self.folder}/cep_responses.parquet")

    def export(
        self, output_dir: str, *, listings: bool = True, events: bool = True
    ) -> DeliveredFiles:
        """Export the tables unchanged to a new directory. The geocoding tables are exported with the listings."""
        writes = []
        if events:
            writes.append(lambda: write_feed(self.events(), f"{output_dir}/events"))
        if listings:
            writes.append(lambda: write_feed(self.listings(), f"{output_dir}/listings"))
            writes.append(
                lambda: write_feed(self.geo_cache(), f"{output_dir}/geo_cache")
            )
            if (responses_df := self.geo_responses()) is not None:
                writes.append(
                    lambda: responses_df.write.parquet(f"{output_dir}/geo_responses")
                )
        run_concurrently(self.spark, *writes)
        return DeliveredFiles(self.spark, output_dir)


def _optional_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if files.exists(spark, path) else None
