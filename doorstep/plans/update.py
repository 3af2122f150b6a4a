"""Ingest deliveries into a prepared folder, preserving the surrogate keys that datasets and models already use.

A late-arriving login or listing can change any earlier event's user or attributes, or make an excluded event valid.
All ingested rows are therefore retained as Parquet under ``received``, and the stages are rerun from that copy.
Source files are read once, and keys come from an append-only ledger.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.keys import assign_new_keys
from doorstep.plans.prepare import KEY_LEDGER, PreparationJob
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.raw_inputs import RawInputs
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import scratch_scope

_DELIVERY = "_delivery"
_FINISHED_DELIVERIES = "_finished_deliveries"


def add_delivery(job: PreparationJob, name: str) -> dict[str, int]:
    """Ingest the job's inputs into its output folder as delivery ``name`` and return the stage counts.

    The first delivery produces the same tables as :meth:`PreparationJob.run`. Later ones produce the same rows as a
    full run over all deliveries, except that existing ids keep their keys and new ids get the next keys in ascending
    order. Deliveries may arrive in any order. The call is idempotent: an already ingested delivery is not reread, so
    an interrupted call is safe to retry, and repeating a completed one modifies no files and returns an empty dict.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(
            f"A delivery's name may hold letters, digits, '-' and '_'; got {name!r}."
        )
    cumulative_inputs = _CumulativeInputs(job.inputs, job.output("received"))
    if not cumulative_inputs.table("events").has() and files.exists(
        job.spark, job.output("listing_keys")
    ):
        raise FileExistsError(
            f"{job.output_folder} was prepared without a delivery name and has not kept its input."
        )
    finished_deliveries = (
        files.read_text(job.spark, job.output(_FINISHED_DELIVERIES)) or ""
    ).split("\n")[:-1]
    if name in finished_deliveries:
        return {}

    def ingest_feed(feed: str, reader: Callable[[], DataFrame]) -> None:
        if not (table := cumulative_inputs.table(feed)).has(name):
            table.replace_parts(
                reader().withColumn(_DELIVERY, F.lit(name)), name, rebalance=False
            )

    with scratch_scope(job.spark):
        readers = {"listings": job.inputs.listings, "events": job.inputs.events}
        run_concurrently(
            job.spark,
            *(partial(ingest_feed, feed, reader) for feed, reader in readers.items()),
        )
    ledger = _KeyLedger(job.spark, job.output(KEY_LEDGER))
    counts = replace(job, inputs=cumulative_inputs, numbering=ledger.key_maps).run()
    files.write_text(
        job.spark,
        job.output(_FINISHED_DELIVERIES),
        "".join(f"{delivery}\n" for delivery in (*finished_deliveries, name)),
    )
    return counts


@dataclass(frozen=True)
class _CumulativeInputs:
    """Listings and events from all ingested deliveries, with geocoding tables from the ``latest`` delivery."""

    latest: RawInputs
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.latest.spark

    def table(self, feed: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{feed}", key=(), part=_DELIVERY
        )

    def listings(self) -> DataFrame:
        return self.table("listings").read().drop(_DELIVERY)

    def events(self) -> DataFrame:
        return self.table("events").read().drop(_DELIVERY)

    def geo_cache(self) -> DataFrame:
        return self.latest.geo_cache()

    def geo_responses(self) -> DataFrame | None:
        return self.latest.geo_responses()


@dataclass(frozen=True)
class _KeyLedger:
    """Append-only surrogate key store with one partition per entity and batch. Keys are persisted before use."""

    spark: SparkSession
    folder: str

    def key_maps(self, df: DataFrame, id_columns: Mapping[str, str]) -> DataFrame:
        tasks = (
            partial(self._extended, df, entity, id_column)
            for entity, id_column in id_columns.items()
        )
        return reduce(DataFrame.unionByName, run_concurrently(self.spark, *tasks))

    def _extended(self, df: DataFrame, entity: str, id_column: str) -> DataFrame:
        table = VersionedTable(
            self.spark, f"{self.folder}/{entity}", key=(), part="follows"
        )
        ids = df.select(F.col(id_column).alias("source_id"))
        existing_keys = (
            table.read()
            if table.has()
            else ids.selectExpr("*", "0L AS numeric_id").limit(0)
        )
        max_key = existing_keys.agg(F.max("numeric_id")).first()[0] or 0
        new_keys = assign_new_keys(
            existing_keys, ids, "source_id", "numeric_id", max_key
        )
        table.replace_parts(
            new_keys.withColumn("follows", F.lit(max_key).cast("bigint"))
        )
        return table.read().select(
            F.lit(entity).alias("kind"), "source_id", "numeric_id"
        )
