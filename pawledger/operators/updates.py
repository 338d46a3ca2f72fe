"""State-change events of notices (``notice_updates``).

Delivery is at least once and in any order, so every operator first keeps
one event per ``update_id`` and orders a notice's events by event time
(``changed_at``, then ``update_id``), never by arrival. Per-notice picks
(latest, first final) are ``max``/``min`` aggregates of a struct led by that
order: partial aggregation, no sort of a notice's events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.text import contains_any
from pawledger.operators.dedup import first_per_key
from pawledger.vocabulary import CLOSED, IN_CARE

EVENT_ORDER = ("changed_at", "update_id")


def distinct_events(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (repeats are copies; the pick is stable)."""
    return first_per_key(updates, "update_id", ["received_at"])


def state_events(updates: DataFrame) -> DataFrame:
    """Distinct events that carry a state (non-NULL ``processState``)."""
    return distinct_events(updates).where(F.col("processState").isNotNull())


def _ordered(*extra: str) -> Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER], *[F.col(c) for c in extra])


def latest_states(events: DataFrame) -> DataFrame:
    """Per notice: state and time of its latest event, and its event count."""
    agg = events.groupBy("desertionNo").agg(
        F.max(_ordered("processState")).alias("_last"), F.count(F.lit(1)).alias("n_updates"))
    return agg.select("desertionNo", F.col("_last.processState").alias("processState"),
                      F.col("_last.changed_at").alias("changed_at"), "n_updates")


def apply_deliveries(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The stored notices after ``events`` that were not applied before. A
    notice takes the state of its latest event in event time, so deliveries
    give the same table in any order and in any number of steps.

    ``stored`` has ``last_changed_at``, ``last_update_id`` and ``n_updates``.
    """
    new = events.where(F.col("processState").isNotNull()).groupBy(F.col("desertionNo").alias("_notice")).agg(
        F.max(_ordered("processState")).alias("_new"), F.count(F.lit(1)).alias("_n"))
    joined = stored.join(new, F.col("desertionNo") == F.col("_notice"), "left")
    last = F.struct(F.col("last_changed_at").alias("changed_at"), F.col("last_update_id").alias("update_id"))
    newer = F.col("_new").isNotNull() & (F.col("last_update_id").isNull() | (
        F.struct("_new.changed_at", "_new.update_id") > last))
    changed = {"processState": "_new.processState", "last_changed_at": "_new.changed_at", "last_update_id": "_new.update_id"}
    return joined.select(*[
        F.when(newer, F.col(changed[c])).otherwise(F.col(c)).alias(c) if c in changed
        else (F.col(c) + F.coalesce("_n", F.lit(0))).alias(c) if c == "n_updates" else F.col(c) for c in stored.columns])


def unknown_notice_events(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct events naming a notice that the cleaned table lacks."""
    events = distinct_events(updates)
    return events.join(clean.select("desertionNo"), "desertionNo", "left_anti").select(*events.columns)


def state_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of each notice's state: events in event order,
    repeats of the state just before dropped; ``valid_to`` is the next kept
    change, NULL (and ``is_current``) on the last.

    Events are ordered within (notice, day) partitions; the links across
    days (the state that ends the previous day, kept changes before a day,
    the first kept change after it) come from one summary row per notice
    and day, so no window holds a notice's whole history, however busy.
    """
    day_key = ["desertionNo", "_day"]
    events = (state_events(updates).select("desertionNo", *EVENT_ORDER, "processState")
              .withColumn("_day", F.to_date("changed_at")))
    in_day = Window.partitionBy(*day_key).orderBy(*EVENT_ORDER)
    by_day = Window.partitionBy("desertionNo").orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)

    day_ends = (events.groupBy(*day_key).agg(F.max(_ordered("processState")).alias("_last"))
                .select(*day_key, F.lag("_last.processState").over(by_day).alias("_prev_day_state")))
    prev = F.coalesce(F.lag("processState").over(in_day), F.col("_prev_day_state"))
    kept = (events.join(day_ends, day_key).withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("processState"))))

    kept_days = (kept.groupBy(*day_key).agg(F.count(F.lit(1)).alias("_k"), F.min("changed_at").alias("_first"))
                 .select(*day_key,
                         F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_before"),
                         F.lead("_first").over(by_day).alias("_next_day_first")))
    valid_to = F.coalesce(F.lead("changed_at").over(in_day), F.col("_next_day_first"))
    return kept.join(kept_days, day_key).select(
        "desertionNo", (F.col("_before") + F.row_number().over(in_day)).cast("int").alias("seq"), "processState",
        F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def states_as_of(clean: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Each cleaned notice's state at instant ``as_of``: its latest event at
    or before then, else its cleaned state."""
    at = F.lit(as_of).cast("timestamp_ntz")
    latest = latest_states(state_events(updates).where(F.col("changed_at") <= at)).select(
        "desertionNo", F.col("processState").alias("_state"))
    joined = clean.join(latest, "desertionNo", "left")
    return joined.withColumn("state_as_of", F.coalesce("_state", "processState")).drop("_state")


def open_as_of(clean: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Notices still in care at ``as_of`` with the days their notice has run."""
    at = F.lit(as_of).cast("timestamp_ntz")
    states = states_as_of(clean, updates, as_of)
    return (states.where(contains_any("state_as_of", [IN_CARE]))
            .select("desertionNo", "state_as_of", "orgNm", "careRegNo",
                    F.datediff(F.to_date(at), F.col("start_date")).alias("days_open")))


def first_outcomes(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Per cleaned notice with a final event (state mentions closing): the
    first such event and the days from notice start to it."""
    finals = state_events(updates).where(contains_any("processState", [CLOSED]))
    first = finals.groupBy("desertionNo").agg(F.min(_ordered("processState")).alias("_first"))
    joined = clean.select("desertionNo", "start_date").join(first, "desertionNo")
    return joined.select(
        "desertionNo", F.col("_first.processState").alias("outcome_state"),
        F.col("_first.changed_at").alias("outcome_at"),
        F.datediff(F.to_date("_first.changed_at"), F.col("start_date")).alias("days_to_outcome"))


def delivery_lag(updates: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per source system: events, events delivered more than ``late_hours``
    after they happened, and the largest delay in hours."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    return (distinct_events(updates).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(lag_us > F.lit(late_hours * 3600 * 1_000_000)).alias("n_late"),
        (F.max(lag_us) / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours")))


def outcome_transitions(history: DataFrame) -> DataFrame:
    """Per pair of states that follow each other in a notice's history: how
    often, in how many notices, the share of all changes from the first state
    and the mean days between them."""
    after = history.select("desertionNo", (F.col("seq") - 1).alias("seq"), F.col("processState").alias("to_state"),
                           F.col("valid_from").alias("_changed"))
    days = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("_changed")) / F.lit(86_400_000_000.0)
    pairs = history.join(after, ["desertionNo", "seq"]).groupBy(F.col("processState").alias("from_state"), "to_state", "desertionNo").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(days).alias("_days"))
    counts = pairs.groupBy("from_state", "to_state").agg(
        F.sum("_n").alias("n_transitions"), F.count(F.lit(1)).alias("n_notices"), F.sum("_days").alias("_days"))
    # One row for each pair of states.
    share = F.lit(100.0) * F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy("from_state"))
    return counts.select("from_state", "to_state", "n_transitions", "n_notices", share.alias("share_pct"),
                         (F.col("_days") / F.col("n_transitions")).alias("mean_days"))


def care_survival(clean: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Per species and day with an outcome: animals still in care before it,
    outcomes on it, and the share still in care after it (Kaplan-Meier).

    Animals still waiting at ``as_of`` count until their day; notices closed
    without a reported outcome, and outcomes before the notice began, are left out.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    outcomes = first_outcomes(clean, updates.where(F.col("changed_at") <= at)).select(
        "desertionNo", F.col("days_to_outcome").alias("day"), F.lit(1).alias("_out"))
    waiting = open_as_of(clean, updates, as_of).select("desertionNo", F.col("days_open").alias("day"), F.lit(0).alias("_out"))
    waiting = waiting.join(outcomes.select(F.col("desertionNo").alias("_id")), F.col("desertionNo") == F.col("_id"), "left_anti")
    species = clean.select(F.col("desertionNo").alias("_notice"), "upKindNm")
    times = outcomes.unionByName(waiting).where("day >= 0").join(species, F.col("desertionNo").eqNullSafe(F.col("_notice")))
    per_day = times.groupBy("upKindNm", "day").agg(F.sum("_out").alias("n_outcomes"), F.count(F.lit(1)).alias("_n"))
    # One row for each species and day.
    by_day = Window.partitionBy("upKindNm").orderBy("day")
    later = F.sum("_n").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    risk = per_day.withColumn("n_at_risk", later).where("n_outcomes > 0")
    left = 1 - F.col("n_outcomes") / F.col("n_at_risk")
    # The product of the shares; once nobody is left it stays zero.
    log_left = F.sum(F.when(left > 0, F.log(left)).otherwise(0.0)).over(by_day)
    share = F.when(F.min(left).over(by_day) <= 0, 0.0).otherwise(F.exp(log_left))
    return risk.select("upKindNm", "day", "n_at_risk", "n_outcomes", share.alias("share_in_care"))
