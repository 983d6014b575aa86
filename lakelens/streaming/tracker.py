"""Streaming jobs for tracker records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    input_file_name,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakelens.operators.joins import lookup, store_for_join
from lakelens.operators.ranking import top_per_group
from lakelens.plans.tracker_silver import TrackerSilver
from lakelens.session import run_concurrently
from lakelens.sources import landing
from lakelens.sources.keyed import KeyedTable
from lakelens.sources.landing import LandingZone
from lakelens.sources.storage import materialize
from lakelens.streaming.runner import TableJob
from lakelens.tracker.entities import ENTITIES, PROJECT_ITEMS, Entity

# Customer and status are both nullable. Wrapping them in a struct makes the join key null-safe.
GROUP_COLUMN = "board_group"
STATUS_COUNTS_SCHEMA = (
    f"{GROUP_COLUMN} struct<customer_name string, status string>, n_items bigint,"
    " newest array<struct<updated_at timestamp, project_item_id bigint>>"
)
MAX_RECENT_CARDS = 64


class SilverLoader(TableJob):
    """Merges one entity's landed lines into silver, quarantining malformed lines and invalid records.

    The quarantine for each ingest date in a batch is rebuilt from all of that date's landed files, so it is correct
    whether the batch appends to the date or the date was re-ingested. A date is not reread if the batch already
    contains exactly its landed files.
    """

    def __init__(self, zone: LandingZone, silver: TrackerSilver, entity: Entity):
        super().__init__(
            f"{silver.folder}/streams/{entity.name}", silver.tables[entity.name]
        )
        self._zone = zone
        self._silver = silver
        self._entity = entity

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        lines = batch.withColumn("file", struct("ingest_date", input_file_name()))
        lines = lines.observe(observation, collect_set("file").alias("files"))
        parsed = materialize(landing.parse_lines(self._entity.name, lines))
        steps = {
            "quarantine": partial(
                self._quarantine, parsed, set(observation.get["files"])
            ),
            "merge": partial(
                self._silver.merge, self._entity, landing.get_valid_records(parsed)
            ),
        }
        run_concurrently(self._silver.spark, steps)

    def _quarantine(self, parsed: DataFrame, batch_files: set[tuple[date, str]]) -> int:
        name = self._entity.name
        days = {day for day, _ in batch_files}
        if days_to_reread := {
            day for day, _ in batch_files ^ self._zone.files(name, days)
        }:
            reread = materialize(
                landing.parse_lines(name, self._zone.lines(name, days_to_reread))
            )
            parsed = parsed.filter(
                col("ingest_date").isin(days - days_to_reread)
            ).union(reread)
        malformed = landing.broken_lines(parsed).select(
            lit(name), lit(None), "ingest_date", lit(["bad_json"]), "broken_line"
        )
        quarantined = self._entity.quarantined(landing.get_valid_records(parsed)).union(
            malformed
        )
        return self._silver.quarantine(name).replace_days(quarantined, days)


def start_landing_to_silver(
    zone: LandingZone, silver: TrackerSilver, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start one streaming query per entity to load newly landed files into silver."""
    return [
        SilverLoader(zone, silver, entity).start(
            zone.stream_lines(name), trigger_interval
        )
        for name, entity in ENTITIES.items()
    ]


class CardStatusCounts(TableJob):
    """Incrementally maintains board card counts per customer and status from a stream of bronze cards.

    Each batch adds the cards that enter a group and subtracts those that leave. The maximum update time cannot be
    retracted that way, so each group buffers up to `remembered` of its most recent cards (Yi et al., ICDE 2003).
    The card table is scanned only when a non-empty group has exhausted its buffer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, remembered: int = MAX_RECENT_CARDS
    ):
        super().__init__(
            folder,
            KeyedTable(spark, f"{folder}/counts", STATUS_COUNTS_SCHEMA, [GROUP_COLUMN]),
        )
        self._cards = KeyedTable(
            spark, f"{folder}/cards", PROJECT_ITEMS.silver_schema, [PROJECT_ITEMS.key]
        )
        self._remembered = remembered

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = materialize(
            self._cards.newer(PROJECT_ITEMS.current(batch), PROJECT_ITEMS.recency)
        )
        # A completed batch writes to both tables or neither. If the counts are ahead, this retry was already counted.
        if self.table.version() == self._cards.version():
            self._count(
                _memberships(changed),
                materialize(_memberships(self._cards.read_keys(changed))),
            )
        self._cards.upsert(changed)

    def read(self) -> DataFrame:
        """Return the counts as of the last batch. Empty groups are omitted."""
        last_update = array_max("newest.updated_at").alias("last_updated_at")
        return self.table.read().select(f"{GROUP_COLUMN}.*", "n_items", last_update)

    def _count(self, added: DataFrame, removed: DataFrame) -> None:
        deltas = added.select(GROUP_COLUMN, lit(1).alias("gain")).union(
            removed.select(GROUP_COLUMN, lit(-1))
        )
        net_deltas = deltas.groupBy(GROUP_COLUMN).agg(F.sum("gain").alias("gain"))
        groups = net_deltas.join(
            self.table.read_keys(net_deltas), GROUP_COLUMN, "left"
        ).select(
            GROUP_COLUMN,
            (coalesce("n_items", lit(0)) + col("gain")).alias("n_items"),
            "newest",
            # Cards older than this cutoff are not buffered, so an added card below it cannot be ranked.
            when(size("newest") < col("n_items"), array_min("newest")).alias("horizon"),
        )
        groups = materialize(groups)
        retained = groups.select(GROUP_COLUMN, explode("newest").alias("card")).join(
            removed, [GROUP_COLUMN, "card"], "left_anti"
        )
        eligible = lookup(
            added, groups.select(GROUP_COLUMN, "horizon"), [GROUP_COLUMN]
        ).filter("horizon is null or card >= horizon")
        recent_cards = materialize(
            self._newest(retained.unionByName(eligible.drop("horizon")))
        )

        groups_to_refill = store_for_join(
            groups.filter("n_items > 0")
            .select(GROUP_COLUMN)
            .join(recent_cards, GROUP_COLUMN, "left_anti")
        )
        if not groups_to_refill.isEmpty():
            stored_cards = self._cards.read(
                only=lambda cards: lookup(
                    _with_group(cards), groups_to_refill, [GROUP_COLUMN], "left_semi"
                )
            )
            members = _memberships(stored_cards).join(
                removed, [GROUP_COLUMN, "card"], "left_anti"
            )
            recent_cards = recent_cards.union(
                self._newest(
                    members.union(
                        lookup(added, groups_to_refill, [GROUP_COLUMN], "left_semi")
                    )
                )
            )
        self.table.upsert(
            groups.select(GROUP_COLUMN, "n_items").join(recent_cards, GROUP_COLUMN),
            remove=groups,
        )

    def _newest(self, memberships: DataFrame) -> DataFrame:
        top_cards = top_per_group(
            memberships, [GROUP_COLUMN], [desc("card")], self._remembered
        )
        return top_cards.groupBy(GROUP_COLUMN).agg(collect_list("card").alias("newest"))


def _with_group(cards: DataFrame) -> DataFrame:
    return cards.withColumn(GROUP_COLUMN, struct("customer_name", "status"))


def _memberships(cards: DataFrame) -> DataFrame:
    return _with_group(cards).select(
        GROUP_COLUMN, struct("updated_at", PROJECT_ITEMS.key).alias("card")
    )
