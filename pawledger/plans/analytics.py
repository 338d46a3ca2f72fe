"""Analyses of cleaned notices: calendar effects, population, breeds,
weights, shelters, places, trends and order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.numbers import signed_half_up_ratio
from pawledger.functions.text import compact_date, contains_any, squeeze_spaces
from pawledger.operators.classify import weight_band
from pawledger.operators.distribution import daily_coverage, exact_percentiles
from pawledger.operators.measures import outcome_summary, top_k_groups
from pawledger.plans.notices import cleaned
from pawledger.sources.tables import read_table
from pawledger.vocabulary import ADOPTION, EUTHANASIA, IN_CARE, RETURNED, TRAIT_RULES

_WS = r"\p{IsWhite_Space}"


def _authorities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The authority list: one row per local authority of the country, a
    fixed-size dimension, which is why joins broadcast it."""
    return read_table(spark, source_dir, "authorities")


# Calendar -------------------------------------------------------------------

def daily_intake_of(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: cleaned notices found that day (valid ``happenDt``), 0 if none, with the day's
    flags."""
    found = clean.select(compact_date("happenDt").alias("day")).where(F.col("day").isNotNull())
    per_day = found.groupBy("day").agg(F.count(F.lit(1)).alias("n_found"))
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce("n_found", F.lit(0)).alias("n_found"),
        "is_holiday", "holiday_name", "is_vacation", "weekday")


def daily_intake_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals found per calendar day beside the holiday and vacation flags."""
    return daily_intake_of(cleaned(spark, source_dir), read_table(spark, source_dir, "calendar_days"))


def holiday_surge_of(daily: DataFrame) -> DataFrame:
    """Days, finds and mean finds per day for holidays, vacation days and other days, with each mean's
    ratio to that of other days."""
    day_type = F.when(F.col("is_holiday"), "holiday").when(F.col("is_vacation"), "vacation").otherwise("other")
    summary = daily.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("n_found").cast("long").alias("n_found"))
    summary = summary.withColumn("mean_per_day", F.col("n_found") / F.col("n_days"))
    # At most three rows: holiday, vacation, other.
    other = F.max(F.when(F.col("day_type") == "other", F.col("mean_per_day"))).over(Window.partitionBy())
    return summary.withColumn("ratio_to_other", F.col("mean_per_day") / F.nullif(other, F.lit(0.0)))


def holiday_surge_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily finds on holidays and in vacation season against other days."""
    return holiday_surge_of(daily_intake_calendar(spark, source_dir))


# Population -----------------------------------------------------------------

def province_incidence_of(clean: DataFrame, authorities: DataFrame) -> DataFrame:
    """Per province: population of listed authorities, notices matched to them by exact name, notices per
    10,000 residents and adoption rate."""
    per_org = clean.groupBy("orgNm").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(contains_any("processState", [ADOPTION])).alias("_a"))
    kept = authorities.where(F.col("population").isNotNull()).select("orgNm", "uprNm", "population")
    joined = kept.join(per_org, "orgNm", "left")
    prov = joined.groupBy("uprNm").agg(
        F.sum("population").cast("long").alias("population"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_cases"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("_adopted"))
    return prov.select(
        "uprNm", "population", "n_cases",
        (F.lit(10000.0) * F.col("n_cases") / F.col("population")).alias("cases_per_10k"),
        (F.lit(100.0) * F.col("_adopted") / F.nullif(F.col("n_cases"), F.lit(0))).alias("adoption_rate"))


def province_incidence_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per province: notices per 10,000 residents and adoption rate."""
    return province_incidence_of(cleaned(spark, source_dir), _authorities(spark, source_dir))


def incidence_correlation_of(provinces: DataFrame) -> DataFrame:
    """Sample Pearson correlation across provinces of notices per 10,000 residents and adoption rate; NULL
    for fewer than two provinces or a constant column."""
    rows = provinces.where(F.col("adoption_rate").isNotNull())
    x, y = F.col("cases_per_10k"), F.col("adoption_rate")
    return rows.agg(F.count(F.lit(1)).alias("n_provinces"), F.corr(x, y).alias("_r"),
                    F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy")).select(
        "n_provinces",
        F.when((F.col("n_provinces") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_r"))
        .alias("pearson_r"))


def incidence_adoption_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation across provinces of incidence and adoption rate."""
    return incidence_correlation_of(province_incidence_adoption(spark, source_dir))


def authority_rank_of(clean: DataFrame, authorities: DataFrame) -> DataFrame:
    """Per listed authority with notices: its province, notices, rank within the province (ties share a
    rank) and share of the province's notices."""
    per_org = clean.groupBy("orgNm").agg(F.count(F.lit(1)).alias("n_cases"))
    joined = per_org.join(authorities.select("orgNm", "uprNm"), "orgNm")
    by_province = Window.partitionBy("uprNm")
    return joined.select(
        "orgNm", "uprNm", "n_cases",
        F.rank().over(by_province.orderBy(F.col("n_cases").desc())).cast("int").alias("rank_in_province"),
        (F.lit(100.0) * F.col("n_cases") / F.sum("n_cases").over(by_province)).alias("share_pct"))


def authority_rank_in_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authorities ranked within their province by notices, with their share."""
    return authority_rank_of(cleaned(spark, source_dir), _authorities(spark, source_dir))


def name_variants_of(raw: DataFrame, authorities: DataFrame) -> DataFrame:
    """Authority names in raw notices that are not in the list, with their row count and the listed name
    they equal after white-space cleanup."""
    names = authorities.select("orgNm")
    per_name = raw.where(F.col("orgNm").isNotNull()).groupBy("orgNm").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = per_name.join(names, "orgNm", "left_anti")
    listed = names.select(F.col("orgNm").alias("matched_orgNm"))
    return unmatched.join(listed, squeeze_spaces("orgNm") == F.col("matched_orgNm"), "left") \
        .select("orgNm", "n_rows", "matched_orgNm")


def authority_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authority names in notices that miss the list, and the listed name
    each equals after white-space cleanup."""
    return name_variants_of(read_table(spark, source_dir, "notice_raw"), _authorities(spark, source_dir))


# Outcomes by other keys -------------------------------------------------------

def breed_of(kind: str = "kindNm"):
    """``kindNm`` without one leading bracketed tag such as ``'[개] '``,
    trimmed at both ends."""
    untagged = F.regexp_replace(F.col(kind), rf"^{_WS}*\[[^\]]*\]", "")
    return F.regexp_replace(untagged, rf"^{_WS}+|{_WS}+\z", "")


def breed_outcomes_of(clean: DataFrame) -> DataFrame:
    """Outcome rates and mean notice length per species and breed (bracketed species tag removed, trimmed)."""
    rows = clean.select("upKindNm", breed_of().alias("breed"), "stay_days", "processState")
    return outcome_summary(rows, ["upKindNm", "breed"],
                           rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA},
                           int_means={"avg_stay_days": "stay_days"})


def breed_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes and mean notice length per species and breed over the cleaned notices."""
    return breed_outcomes_of(cleaned(spark, source_dir))


def weight_band_outcomes_of(clean: DataFrame) -> DataFrame:
    """Adoption and euthanasia rates per species and body-weight band."""
    rows = clean.select("upKindNm", weight_band().alias("weight_band"), "processState")
    return outcome_summary(rows, ["upKindNm", "weight_band"],
                           rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA})


def weight_band_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per species and body-weight band over the cleaned notices."""
    return weight_band_outcomes_of(cleaned(spark, source_dir))


def sex_neuter_outcomes_of(clean: DataFrame) -> DataFrame:
    """Outcome rates and mean notice length per sex code and neutering status."""
    return outcome_summary(
        clean, ["sexCd", "neuterYn"],
        rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA, "return_owner_rate": RETURNED},
        int_means={"avg_stay_days": "stay_days"})


def sex_neuter_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per sex code and neutering status over the cleaned notices."""
    return sex_neuter_outcomes_of(cleaned(spark, source_dir))


def age_outcome_curve_of(clean: DataFrame) -> DataFrame:
    """Adoption and euthanasia rates per computed age in years, odd ages included."""
    return outcome_summary(clean, ["calculated_age"],
                           rates={"adoption_rate": ADOPTION, "euthanasia_rate": EUTHANASIA})


def age_outcome_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption and euthanasia rates by computed age over the cleaned notices."""
    return age_outcome_curve_of(cleaned(spark, source_dir))


# Places and shelters ----------------------------------------------------------

def top_happen_places_of(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` places with the most finds, ranked by count then text."""
    places = clean.where(F.col("happenPlace").isNotNull())
    return top_k_groups(places, "happenPlace", k, count_name="n_found", rank_name="rank")


def top_happen_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty places where most animals were found."""
    return top_happen_places_of(cleaned(spark, source_dir))


def shelter_volumes_of(clean: DataFrame) -> DataFrame:
    """Per shelter: its most frequent name, notices, notices still in care, adoption rate and mean notice
    length."""
    shelters = clean.where(F.col("careRegNo").isNotNull())
    summary = outcome_summary(
        shelters, ["careRegNo"], rates={"adoption_rate": ADOPTION}, int_means={"avg_stay_days": "stay_days"},
        extra={"in_care": F.count_if(contains_any("processState", [IN_CARE]))})
    # Most frequent name per shelter, ties to the smallest text: counts per
    # (shelter, name), then the smallest (-count, name) per shelter.
    names = (shelters.where(F.col("careNm").isNotNull()).groupBy("careRegNo", "careNm")
             .agg(F.count(F.lit(1)).alias("_k"))
             .groupBy("careRegNo").agg(F.min(F.struct((-F.col("_k")).alias("k"), "careNm")).alias("_top"))
             .select("careRegNo", F.col("_top.careNm").alias("careNm")))
    return summary.join(names, "careRegNo", "left").select(
        "careRegNo", "careNm", "total_cases", "in_care", "adoption_rate", "avg_stay_days")


def shelter_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices handled, still in care, adoption rate and mean notice length per shelter."""
    return shelter_volumes_of(cleaned(spark, source_dir))


def shelter_daily_load_of(clean: DataFrame) -> DataFrame:
    """Per shelter and day: notices whose notice period covers that day."""
    return daily_coverage(clean, "careRegNo", "start_date", "end_date", "n_open")


def shelter_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals under public notice per shelter and day."""
    return shelter_daily_load_of(cleaned(spark, source_dir))


# Trends and order statistics -------------------------------------------------

def monthly_species_trend_of(clean: DataFrame) -> DataFrame:
    """Finds per calendar month (``yyyy-MM`` of a valid ``happenDt``) and species."""
    found = compact_date("happenDt")
    rows = clean.where(found.isNotNull()).select(F.date_format(found, "yyyy-MM").alias("year_month"), "upKindNm")
    return rows.groupBy("year_month", "upKindNm").agg(F.count(F.lit(1)).alias("n_found"))


def monthly_species_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals found per calendar month and species."""
    return monthly_species_trend_of(cleaned(spark, source_dir))


def authority_yearly_change_of(clean: DataFrame) -> DataFrame:
    """Notices per authority and year, the previous year's count and the change in percent."""
    per_year = (clean.where(F.col("happenYear").isNotNull()).groupBy("orgNm", "happenYear")
                .agg(F.count(F.lit(1)).alias("n_cases")))
    prev = per_year.select(F.col("orgNm").alias("_org"), F.try_add("happenYear", F.lit(1)).alias("_year"),
                           F.col("n_cases").alias("prev_cases"))
    joined = per_year.join(prev, F.col("orgNm").eqNullSafe(F.col("_org")) & (F.col("happenYear") == F.col("_year")),
                           "left")
    change = signed_half_up_ratio(F.col("n_cases") - F.col("prev_cases"), F.col("prev_cases"), 2, 100)
    return joined.select("orgNm", "happenYear", "n_cases", "prev_cases", change.alias("change_pct"))


def authority_yearly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change in notices per authority."""
    return authority_yearly_change_of(cleaned(spark, source_dir))


def stay_days_percentiles_of(clean: DataFrame) -> DataFrame:
    """Per species: notices, nearest-rank median and 90th percentile of notice length, and the maximum."""
    out = exact_percentiles(clean, ["upKindNm"], "stay_days", {"p50": 0.5, "p90": 0.9}, max_name="max_days")
    return out.select("upKindNm", F.col("n").cast("long").alias("n"), F.col("p50").cast("int").alias("p50"),
                      F.col("p90").cast("int").alias("p90"), F.col("max_days").cast("int").alias("max_days"))


def stay_days_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th percentile and maximum per species."""
    return stay_days_percentiles_of(cleaned(spark, source_dir))


def keyword_hit_counts_of(clean: DataFrame) -> DataFrame:
    """Per trait keyword: notes that contain it, whatever the rule order."""
    pairs = [(word, label) for label, words in TRAIT_RULES for word in words]
    wide = clean.agg(*[F.count_if(contains_any("specialMark", [w])).alias(f"_k{i}")
                       for i, (w, _) in enumerate(pairs)])
    rows = [F.struct(F.lit(w).alias("keyword"), F.lit(label).alias("trait_class"), F.col(f"_k{i}").alias("n_rows"))
            for i, (w, label) in enumerate(pairs)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def keyword_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many notes hold each trait keyword, whatever the rule order."""
    return keyword_hit_counts_of(cleaned(spark, source_dir))


# Raw landing -------------------------------------------------------------------

def conflicting_states_of(raw: DataFrame) -> DataFrame:
    """Notices landed with at least two different states: rows, distinct states, and the states of the
    first and last rows in arrival order."""
    order = F.struct("load_id", "fetch_year", "page_no", "item_no", "processState")
    rows = raw.where(F.col("desertionNo").isNotNull())
    per_id = rows.groupBy("desertionNo").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("processState").alias("n_states"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    return per_id.where(F.col("n_states") >= 2).select(
        "desertionNo", "n_rows", "n_states",
        F.col("_first.processState").alias("first_state"), F.col("_last.processState").alias("last_state"))


def conflicting_state_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices landed more than once with different states."""
    return conflicting_states_of(read_table(spark, source_dir, "notice_raw"))


# Holiday windows -----------------------------------------------------------------

def holiday_periods(calendar: DataFrame) -> DataFrame:
    """Runs of consecutive holiday days with the same name, as (holiday_name,
    first_day, last_day). The calendar has one row per day, so the window
    runs over a fixed-size table."""
    days = calendar.where(F.col("is_holiday")).select("day", F.coalesce("holiday_name", F.lit("")).alias("name"))
    by_day = Window.partitionBy("name").orderBy("day")
    starts = days.withColumn("_new", F.when(
        F.coalesce(F.datediff("day", F.lag("day").over(by_day)), F.lit(2)) > 1, 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("name", "_run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .select(F.col("name").alias("holiday_name"), "first_day", "last_day"))


def holiday_window_intake_of(daily: DataFrame, margin: int = 3) -> DataFrame:
    """Per holiday period: finds in the ``margin`` days before it, during it
    and in the ``margin`` days after it, against the mean finds of ordinary
    days (neither holiday nor vacation) with the same weekdays as the
    period's days."""
    periods = holiday_periods(daily)
    ordinary = daily.where(~F.col("is_holiday") & ~F.col("is_vacation"))
    by_weekday = ordinary.groupBy("weekday").agg(F.avg("n_found").alias("_weekday_mean"))
    # One row per (period, calendar day within the margins): a range join of
    # a few dozen periods with the fixed-size calendar.
    days = daily.select("day", "n_found", "weekday")
    near = F.broadcast(periods).join(
        days, (days["day"] >= F.date_sub(periods["first_day"], margin))
        & (days["day"] <= F.date_add(periods["last_day"], margin)))
    phase = (F.when(F.col("day") < F.col("first_day"), "before")
              .when(F.col("day") > F.col("last_day"), "after").otherwise("during"))
    rows = near.withColumn("_phase", phase).join(F.broadcast(by_weekday), "weekday", "left")
    during = F.col("_phase") == "during"
    out = rows.groupBy("holiday_name", "first_day", "last_day").agg(
        F.sum(F.when(during, 1).otherwise(0)).cast("long").alias("n_days"),
        F.sum(F.when(F.col("_phase") == "before", F.col("n_found")).otherwise(0)).cast("long").alias("finds_before"),
        F.sum(F.when(during, F.col("n_found")).otherwise(0)).cast("long").alias("finds_during"),
        F.sum(F.when(F.col("_phase") == "after", F.col("n_found")).otherwise(0)).cast("long").alias("finds_after"),
        F.avg(F.when(during, F.col("_weekday_mean"))).alias("baseline_per_day"))
    mean_during = F.col("finds_during") / F.col("n_days")
    return out.select("holiday_name", "first_day", "last_day", "n_days", "finds_before", "finds_during",
                      "finds_after", mean_during.alias("mean_during_per_day"), "baseline_per_day",
                      (mean_during / F.nullif(F.col("baseline_per_day"), F.lit(0.0))).alias("ratio_to_baseline"))


def holiday_window_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finds around each holiday period against ordinary days."""
    return holiday_window_intake_of(daily_intake_calendar(spark, source_dir))


def shelter_overload_days_of(clean: DataFrame, factor: float = 2.0) -> DataFrame:
    """Shelter days whose open notices exceed ``factor`` times the shelter's
    median daily load (nearest-rank median over the days with open notices),
    with that median and the ratio to it."""
    load = shelter_daily_load_of(clean)
    medians = exact_percentiles(load, ["careRegNo"], "n_open", {"median_open": 0.5}, count_name="_days")
    joined = load.join(medians.select("careRegNo", "median_open"), "careRegNo")
    ratio = F.col("n_open") / F.col("median_open")
    return (joined.where(F.col("n_open") > F.lit(factor) * F.col("median_open"))
            .select("careRegNo", "day", "n_open", F.col("median_open").cast("long").alias("median_open"),
                    ratio.alias("ratio_to_median")))


def shelter_overload_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a shelter held more than twice its usual number of open notices."""
    return shelter_overload_days_of(cleaned(spark, source_dir))


def repeat_finder_places_of(clean: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Runs of finds at one place of the same breed and colour, each within
    ``max_gap_days`` of the previous one: a sign of repeated abandonment.
    One row per run of at least two finds, with its first and last day."""
    from pawledger.operators.components import date_islands
    keys = ["happenPlace", "kindNm", "colorNm"]
    rows = clean.select("desertionNo", *keys, compact_date("happenDt").alias("found"))
    linked = date_islands(rows, keys, "found", "desertionNo", max_gap=max_gap_days, min_size=2)
    # One cleaned notice may lack its id; it belongs to its run like any other.
    ids = linked.select(F.col("desertionNo").alias("_id"), "cluster_id")
    runs = rows.join(ids, F.col("desertionNo").eqNullSafe(F.col("_id")))
    return (runs.groupBy(*keys, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_finds"), F.min("found").alias("first_found"), F.max("found").alias("last_found"))
        .select(*keys, "n_finds", "first_found", "last_found"))


def repeat_finder_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places where the same breed and colour are found again within a month."""
    return repeat_finder_places_of(cleaned(spark, source_dir))
