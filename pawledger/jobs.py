"""Registry of the jobs by name, for the command line and schedulers.

Every job is a function ``(spark, source_dir) -> DataFrame`` over the tables
of a landing folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pawledger.plans import analytics, collection, estimates, factors, ingest, marts, models, notices, refresh, updates
from pawledger.streaming import files as stream_files
from pawledger.streaming import notices as stream_notices
from pawledger.streaming import pages as stream_pages
from pawledger.streaming import updates as stream_updates

Job = Callable[[SparkSession, str], DataFrame]


def _named(*modules) -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module, names in modules:
        for name in names:
            jobs[name] = getattr(module, name)
    return jobs


JOBS: dict[str, Job] = _named(
    (notices, ["dedup_first_notices", "clean_notices", "quarantine_invalid_notices", "validate_notice_fields",
               "classify_notices", "reconcile_loads"]),
    (marts, ["region_stats", "top_authorities", "region_heatmap", "kind_stats", "keyword_stats", "timeline_stats",
             "legal_zone_stats", "region_stats_text"]),
    (refresh, ["refresh_marts", "publish_mart_tables", "resume_refresh_after_failure"]),
    (ingest, ["collect_page_records", "ingest_audit", "collection_resume_points", "collect_raw_notices",
              "merge_page_records", "read_landed_csv", "profile_landed_csv", "clean_landed_csv",
              "raw_csv_round_trip", "inferred_csv_types", "reply_field_inventory"]),
    (collection, ["collection_runs_to_marts", "refresh_from_all_sources"]),
    (updates, ["merge_notice_updates", "notice_state_history", "open_notices_as_of", "time_to_outcome",
               "update_delivery_lag", "unknown_notice_updates", "outcome_transitions",
               "care_survival_curve", "refresh_after_updates"]),
    (analytics, ["daily_intake_calendar", "holiday_surge_summary", "holiday_window_intake",
                 "province_incidence_adoption", "incidence_adoption_correlation", "authority_rank_in_province",
                 "authority_name_variants", "breed_outcomes", "weight_band_outcomes", "sex_neuter_outcomes",
                 "age_outcome_curve", "top_happen_places", "shelter_volumes", "shelter_daily_load", "shelter_overload_days", "repeat_finder_places",
                 "monthly_species_trend", "authority_yearly_change", "stay_days_percentiles",
                 "keyword_hit_counts", "conflicting_state_notices"]),
    (estimates, ["audit_sample_per_authority", "approx_distinct_notices_by_authority",
                 "approx_stay_days_quantiles", "approx_frequent_places", "sampled_outcome_rates",
                 "repost_clusters"]),
    (factors, ["note_term_outcomes", "authority_adoption_vs_expected", "outcomes_by_level", "adopted_trait_sets",
               "adoption_and_stay_effects"]),
    (models, ["authority_outcome_clusters", "adoption_factor_model", "stay_duration_model", "daily_finds_forecast"]),
    (stream_notices, ["stream_clean_notices", "stream_dedup_notices", "stream_authority_counts",
                      "stream_hourly_fetch_counts"]),
    (stream_updates, ["stream_apply_updates", "stream_update_windows_watermark", "stream_updates_with_notice"]),
    (stream_pages, ["stream_ingest_pages"]),
    (stream_files, ["stream_landed_files"]),
)
