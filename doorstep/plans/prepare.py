"""Three-stage preparation job that builds the enriched event table from raw listings and events."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, LISTING_KEY_COL
from doorstep.operators.event_table import (
    enrich_events,
    assign_surrogate_keys,
    filter_known_listing_events,
    split_visit_ids,
    prune_event_columns,
)
from doorstep.operators.geocoding import refresh_cache, replace_addresses
from doorstep.operators.identity import (
    DEFAULT_RULE,
    IdentityRule,
    build_device_profiles,
)
from doorstep.operators.keys import Numbering, key_maps, select_key_map
from doorstep.operators.listings import has_address, current_listings_full
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.geo_cache import load_cache, save_cache
from doorstep.sources.raw_inputs import RawInputs
from doorstep.sources.tables import (
    UnfinishedTableError,
    read_table,
    store_table,
    write_by_day,
    write_table,
)
from doorstep.sources.versioned import latest_version
from doorstep.sources.workspace import materialize, scratch_scope

STAGES = ("listings", "events", "merge")
KEY_LEDGER = "key_ledger"

_FINISHED_STAGES = "_finished_stages"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationJob:
    """Batch job that transforms raw ``inputs`` into prepared tables.

    Writes ``geo_cache``, ``listings``, ``listing_keys``, ``events``, ``user_keys``, ``session_keys`` and
    ``enriched_events`` to ``output_folder``. The output is deterministic, including surrogate keys.
    """

    inputs: RawInputs
    output_folder: str
    identity_rule: IdentityRule = DEFAULT_RULE
    decimal_comma: bool = False
    retry_failed_lookups: bool = False
    numbering: Numbering = key_maps

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by the job."""
        return self.inputs.spark

    def run(self, stages: Iterable[str] = STAGES) -> dict[str, int]:
        """Run the selected stages in pipeline order and return their counts.

        A skipped stage's output is reused only if a previous run completed it and no upstream stage has been
        rewritten since. This prevents reading partially written tables or tables with stale keys.
        """
        selected_stages = validate_stages(stages)
        if self.numbering is key_maps and files.exists(
            self.spark, self.output(KEY_LEDGER)
        ):
            raise FileExistsError(
                f"{self.output_folder} is made of deliveries, and a plain run would renumber it."
            )
        stage_runners = {
            "listings": self._prepare_listings,
            "events": self._prepare_events,
            "merge": self._merge,
        }
        counts = {}
        for stage in selected_stages:
            upstream_stages = STAGES[: STAGES.index(stage)]
            require_finished(self.spark, self.output_folder, upstream_stages)
            with scratch_scope(self.spark):
                stage_counts = stage_runners[stage]()
            self._record_finished([*upstream_stages, stage])
            _log.info("Finished the %s stage: %s", stage, stage_counts)
            counts |= stage_counts
        return counts

    def output(self, table: str) -> str:
        """Return the output path for ``table``."""
        return f"{self.output_folder}/{table}"

    def _prepare_listings(self) -> dict[str, int]:
        latest = materialize(
            current_listings_full(self.inputs.listings(), self.decimal_comma),
            "listings",
        )
        with_address = latest.filter(has_address())
        self._withdraw_from("listings")
        cache, n_listings, keys = run_concurrently(
            self.spark,
            lambda: self._refresh_geo_cache(with_address),
            with_address.count,
            lambda: self._store_listing_keys(latest),
        )
        # Look up keys and addresses on a narrow projection so the descriptions go through only one join.
        geocoded = replace_addresses(
            keys.join(with_address.select(LISTING_ID_COL, "cep"), LISTING_ID_COL), cache
        )
        replaced_columns = set(geocoded.columns) - {LISTING_ID_COL}
        write_table(
            with_address.drop(*replaced_columns).join(geocoded, LISTING_ID_COL),
            self.output("listings"),
        )
        return {"n_listings": n_listings}

    def _store_listing_keys(self, listings: DataFrame) -> DataFrame:
        keys = select_key_map(
            self.numbering(listings, {"listing": LISTING_ID_COL}),
            "listing",
            LISTING_ID_COL,
            LISTING_KEY_COL,
        )
        return store_table(keys, self.output("listing_keys"))

    def _refresh_geo_cache(self, listings: DataFrame) -> DataFrame:
        folder = self.output("geo_cache")
        cache = (
            load_cache(self.spark, folder)
            if latest_version(self.spark, folder)
            else self.inputs.geo_cache()
        )
        if (responses := self.inputs.geo_responses()) is not None:
            cache = refresh_cache(cache, listings, responses, self.retry_failed_lookups)
        save_cache(cache, folder)
        return load_cache(self.spark, folder)

    def _prepare_events(self) -> dict[str, int]:
        listing_keys, listings = (
            read_table(self.spark, self.output(name))
            for name in ("listing_keys", "listings")
        )
        events, visit_ids = split_visit_ids(
            materialize(prune_event_columns(self.inputs.events()), "events")
        )
        keyed = assign_surrogate_keys(
            filter_known_listing_events(events, listing_keys, listings),
            self.identity_rule,
            self.numbering,
            visit_ids,
        )
        resolved_devices = build_device_profiles(keyed.evidence).filter(
            F.col("n_users") <= self.identity_rule.max_users
        )
        self._withdraw_from("events")
        _, n_resolved, n_users, n_sessions = run_concurrently(
            self.spark,
            lambda: write_by_day(keyed.events, self.output("events")),
            resolved_devices.count,
            lambda: store_table(keyed.user_keys, self.output("user_keys")).count(),
            lambda: store_table(
                keyed.session_keys, self.output("session_keys")
            ).count(),
        )
        return {
            "n_resolved_devices": n_resolved,
            "n_users": n_users,
            "n_sessions": n_sessions,
        }

    def _merge(self) -> dict[str, int]:
        events, listings = (
            read_table(self.spark, self.output(name)) for name in ("events", "listings")
        )
        self._withdraw_from("merge")
        # Write directly from the join's tasks: repartitioning would shuffle a description with every event.
        # Sorting groups each listing's events, so its repeated attributes compress to one copy per file.
        enriched = enrich_events(events, listings).sortWithinPartitions(
            "dt", "listing_id"
        )
        write_table(enriched, self.output("enriched_events"), partition_by="dt")
        return {}

    def _withdraw_from(self, stage: str) -> None:
        """Invalidate ``stage`` and all downstream stages. Call this just before the stage's first write."""
        self._record_finished(STAGES[: STAGES.index(stage)])

    def _record_finished(self, stages: Iterable[str]) -> None:
        files.write_text(self.spark, self.output(_FINISHED_STAGES), "\n".join(stages))


def require_finished(spark: SparkSession, folder: str, stages: Iterable[str]) -> None:
    """Raise ``UnfinishedTableError`` if any of ``stages`` has incomplete or stale output in ``folder``."""
    marker_text = files.read_text(spark, f"{folder}/{_FINISHED_STAGES}")
    # Tables written by other tools have no stage marker; each table is still validated on read.
    missing = (
        []
        if marker_text is None
        else [stage for stage in stages if stage not in marker_text.split()]
    )
    if missing:
        raise UnfinishedTableError(
            f"The {missing[0]} stage has to be run first: its output is not up to date."
        )


def validate_stages(stages: Iterable[str]) -> list[str]:
    """Return ``stages`` in pipeline order. Raise ``ValueError`` if none are given or any is unknown."""
    selected_stages = set(stages)
    if not selected_stages or not selected_stages <= set(STAGES):
        raise ValueError(
            f"Choose operations from {', '.join(STAGES)}; got {sorted(selected_stages)}."
        )
    return [stage for stage in STAGES if stage in selected_stages]
