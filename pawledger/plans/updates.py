"""Jobs over the state-change events of notices."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.numbers import half_up_ratio
from pawledger.functions.text import contains_any
from pawledger.operators import updates as ops
from pawledger.plans.marts import MARTS
from pawledger.plans.notices import cleaned, write_clean_notices
from pawledger.plans.refresh import PUBLISHED_PREFIX
from pawledger.sources.catalog import publish_table
from pawledger.sources.storage import (
    committed_attempts, current_path, materialize, replace_table, set_current, version_name, work_dir, write_version,
)
from pawledger.sources.tables import read_table
from pawledger.vocabulary import ADOPTION, EUTHANASIA

# What is kept of a delivered event.
DELIVERED = ("update_id", "desertionNo", "processState", "changed_at")
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "notice_updates")


def merge_delivery(spark: SparkSession, clean_path: str, events: DataFrame, root: str, log: str) -> str:
    """Adds the events that were not delivered before to the stored notices and
    returns the folder of the current version of table ``notices_current``.

    Every delivery's new events are kept in the folder ``log``, one batch after
    another. The stored notices start as the cleaned ones at
    ``clean_path``; when those change, all events delivered so far are applied
    to the new ones. A version's name tells the cleaned notices and the number
    of batches in it, so a merge that stopped after its batch was written is
    finished by the next one. Repeating a delivery changes nothing. One merge
    may run at a time.
    """
    table = f"{root}/notices_current"
    batches = _delivered(spark, log)
    new = ops.distinct_events(events).select(*DELIVERED)
    if batches:
        new = new.join(spark.read.parquet(*batches).select("update_id"), "update_id", "left_anti")
    new = materialize(new, "delivery")
    if not batches or not new.isEmpty():
        batches.append(write_version(new, f"{log}/batch={len(batches):08d}"))
    base, now = clean_path.rstrip("/").rsplit("/", 2)[-2], current_path(spark, table)
    stored = re.search(rf"/{re.escape(base)}-(\d+)/", now or "")
    done = int(stored[1]) if stored else 0
    if done == len(batches):
        return now
    notices = spark.read.parquet(now) if stored else spark.read.parquet(clean_path).withColumns({
        "last_changed_at": F.lit(None).cast("timestamp_ntz"), "last_update_id": F.lit(None).cast("long"),
        "n_updates": F.lit(0).cast("long")})
    path = write_version(ops.apply_deliveries(notices, spark.read.parquet(*batches[done:])), f"{table}/{base}-{len(batches):08d}")
    set_current(spark, path)
    return path


def _delivered(spark: SparkSession, log: str) -> list[str]:
    """The written batches of delivered events, in order, one attempt of each."""
    chosen: dict[str, str] = {}
    for attempt in committed_attempts(spark, f"{log}/batch=*"):
        chosen.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return [chosen[batch] for batch in sorted(chosen)]


def _merge(spark: SparkSession, source_dir: str, clean_path: str) -> str:
    """Merges the updates of a landing folder, whose deliveries have a log of their own."""
    log = work_dir(spark, "delivered_updates", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12])
    return merge_delivery(spark, clean_path, _updates(spark, source_dir), work_dir(spark, "tables"), log)


def merge_notice_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies newly delivered state changes to the stored notices and
    returns, per notice, its state, last change and number of changes."""
    path = _merge(spark, source_dir, write_clean_notices(spark, source_dir))
    return spark.read.parquet(path).select("desertionNo", "processState", "last_changed_at", "n_updates")


def unknown_notice_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events that name no cleaned notice, for the merge report."""
    return ops.unknown_notice_events(cleaned(spark, source_dir), _updates(spark, source_dir))


def notice_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each notice's state from its change events."""
    return ops.state_history(_updates(spark, source_dir))


def open_notices_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Notices still in care at ``as_of`` with the days their notice has run."""
    return ops.open_as_of(cleaned(spark, source_dir), _updates(spark, source_dir), as_of)


def time_to_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from notice start to the first final outcome of each cleaned notice."""
    return ops.first_outcomes(cleaned(spark, source_dir), _updates(spark, source_dir))


def update_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, late events and largest delivery delay per source system."""
    return ops.delivery_lag(_updates(spark, source_dir))


def outcome_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often, and how soon, one outcome state follows another."""
    return ops.outcome_transitions(notice_state_history(spark, source_dir))


def care_survival_curve(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long animals of each species stay in care until an outcome."""
    return ops.care_survival(cleaned(spark, source_dir), _updates(spark, source_dir), as_of)


def refresh_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies delivered state changes, rebuilds and publishes the marts from
    the updated notices, and reports each authority's rates before and after."""
    clean_path, tables = write_clean_notices(spark, source_dir), work_dir(spark, "tables")
    merged_path = _merge(spark, source_dir, clean_path)
    before, after = spark.read.parquet(clean_path), spark.read.parquet(merged_path)
    after = after.select(before.columns)
    marts = {name: replace_table(build(after), tables, name, version_name(merged_path)) for name, build in MARTS.items()}
    for name, path in marts.items():
        publish_table(spark, PUBLISHED_PREFIX + name, path)
    # A cleaned notice has at most one row, also the one that may lack its id.
    states = after.select(F.col("desertionNo").alias("_id"), F.col("processState").alias("_after"))
    both = before.select("desertionNo", "orgNm", "processState").join(states, F.col("desertionNo").eqNullSafe(F.col("_id")))
    words = {"adoption": ADOPTION, "euthanasia": EUTHANASIA}
    counts = both.groupBy("orgNm").agg(
        F.count(F.lit(1)).alias("total_cases"), F.count_if(F.col("processState") != F.col("_after")).alias("n_changed"),
        *[F.count_if(contains_any(c, [w])).alias(f"{n}_{when}") for n, w in words.items()
          for when, c in (("before", "processState"), ("after", "_after"))])
    return counts.select("orgNm", "total_cases", "n_changed", *[
        half_up_ratio(F.col(c), F.col("total_cases"), scale=2, factor=100).alias(c)
        for c in ("adoption_before", "adoption_after", "euthanasia_before", "euthanasia_after")])
