"""Daily tracker pipeline, from the landing zone to the vector collection."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from lakelens.documents.embedding import Encoder
from lakelens.functions.times import Period
from lakelens.plans.tracker_bronze import landing_to_bronze
from lakelens.plans.tracker_gold import silver_to_gold
from lakelens.plans.tracker_silver import bronze_to_silver
from lakelens.plans.vector_sync import sync_vectors

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "vectors")


@dataclass(frozen=True)
class Locations:
    """Storage location of each layer. The vector collection is stored in the gold layer."""

    landing: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        """Return locations for all four layers as subfolders of `root`."""
        return cls(
            f"{root}/landing", f"{root}/bronze", f"{root}/silver", f"{root}/gold"
        )


def run_daily(
    spark: SparkSession,
    locations: Locations,
    dataset: str,
    days: Period,
    run_date: date,
    encoder: Encoder,
    last_stage: str = "vectors",
    retries: int = 2,
    retry_wait_seconds: float = 300,
) -> dict[str, dict]:
    """Run the stages through `last_stage` for the files landed during `days`, and return each stage's counts.

    A stage that exhausts its retries fails the run. To resume a failed or interrupted run, repeat the same
    call: completed work is detected.
    """
    stages = {
        "bronze": lambda: landing_to_bronze(
            spark, locations.landing, locations.bronze, dataset, days
        ),
        "silver": lambda: bronze_to_silver(
            spark, locations.bronze, locations.silver, dataset, days
        ),
        "gold": lambda: silver_to_gold(
            spark, locations.silver, locations.gold, dataset
        ),
        "vectors": lambda: sync_vectors(
            spark, locations.gold, dataset, encoder, run_date
        ),
    }
    stages_to_run = STAGES[: STAGES.index(last_stage) + 1]
    return {
        name: _with_retries(name, stages[name], retries, retry_wait_seconds)
        for name in stages_to_run
    }


def _with_retries(
    name: str, run_stage: Callable[[], dict], retries: int, wait_seconds: float
) -> dict:
    for _ in range(retries):
        try:
            return run_stage()
        except Exception:
            log.exception(
                "The %s stage failed; trying again in %s seconds", name, wait_seconds
            )
            time.sleep(wait_seconds)
    return run_stage()
