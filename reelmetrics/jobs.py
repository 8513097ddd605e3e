"""Runnable jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Analyses curate the
raw tables in the same plan (see :class:`reelmetrics.plans.warehouse.Warehouse`),
so a job always reflects the load rules.  For repeated analysis of large
inputs, run :func:`reelmetrics.plans.warehouse.load_warehouse` once and build
``Warehouse.from_curated`` on its output instead.  Jobs that store output write below
the session's output root (:func:`reelmetrics.session.output_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.plans import catalog, conversion, integrity, retention, revenue, subscriptions, viewing
from reelmetrics.plans import deliveries, publish, sketches
from reelmetrics.plans.warehouse import (
    Warehouse, load_members, load_movies, load_plans, load_subscription, load_viewing_history, load_warehouse,
    store_tables,
)
from reelmetrics.session import output_path, written
from reelmetrics.sources.raw import read_raw, read_raw_tables


def _wh(spark: SparkSession, source_dir: str, materialize: bool = False) -> Warehouse:
    """Curated tables of ``source_dir`` as lazy plans, optimized together with the job.

    A job that uses whole tables, or a table several times, stores them once with ``materialize``.
    """
    return Warehouse.from_source(spark, source_dir, materialize)


# Load ---------------------------------------------------------------------


def _stored(spark: SparkSession, result) -> DataFrame:
    """Store one table's load, with its quarantine and counts, and return the stored table."""
    root = output_path(spark, "warehouse")
    store_tables({result.name: result}, root)
    return Warehouse.from_curated(spark, root).table(result.name)


def load_plans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load plans: trimmed, unique non-NULL plan_id."""
    return _stored(spark, load_plans(read_raw_tables(spark, source_dir)["plans"]))


def load_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load movies: trimmed, dates parsed, widths and key checked."""
    return _stored(spark, load_movies(read_raw_tables(spark, source_dir)["movies"]))


def load_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load members: one row per member after the row and key checks."""
    return _stored(spark, load_members(read_raw_tables(spark, source_dir)["members"]))


def load_subscription_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load subscription rows with known members and plans."""
    wh = _wh(spark, source_dir)
    return _stored(spark, load_subscription(read_raw_tables(spark, source_dir)["subscription"], wh.members, wh.plans))


def load_viewing_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load views: re-deliveries dropped, unknown members and orphan titles set aside."""
    wh = _wh(spark, source_dir)
    return _stored(spark, load_viewing_history(read_raw_tables(spark, source_dir)["viewing_history"], wh.members, wh.movies))


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all five tables, store them with the quarantine, and return the load report."""
    return load_warehouse(spark, source_dir, output_path(spark, "warehouse"))


def quarantine_summary_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined input rows per table, reason and offending value."""
    return integrity.quarantine_summary(_wh(spark, source_dir).quarantine())


def primary_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated key values in each raw table."""
    return integrity.primary_key_violations(read_raw_tables(spark, source_dir))


def foreign_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child rows whose reference finds no parent."""
    return integrity.foreign_key_violations(read_raw_tables(spark, source_dir))


def export_curated_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each curated table as a headered CSV folder; rows written per table."""
    return publish.export_curated_csv(_wh(spark, source_dir, materialize=True), output_path(spark, "csv_export"))


def publish_analysis_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seven analyses and store each result as a table; rows stored per analysis."""
    return publish.publish_analysis_results(_wh(spark, source_dir, materialize=True), output_path(spark, "analysis_results"))


# Deliveries ---------------------------------------------------------------


def load_warehouse_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every CSV delivery, keep the newest one's tables, and return the load report."""
    return deliveries.load_warehouse_csv(read_raw(spark, source_dir, "csv_files"), output_path(spark, "delivered_warehouse"))


def csv_column_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type of every delivered CSV column, inferred from its values."""
    return deliveries.csv_column_types(read_raw(spark, source_dir, "csv_files"))


def quarantine_trend_by_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per table and reason over successive deliveries."""
    return deliveries.quarantine_trend_by_load(read_raw(spark, source_dir, "csv_files"))


def member_dimension_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each member's details over the deliveries, stored as a table."""
    path = output_path(spark, "member_history")
    deliveries.member_dimension_history(read_raw(spark, source_dir, "csv_files")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delivery_row_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows that each delivery adds, changes or drops."""
    return deliveries.delivery_row_changes(read_raw(spark, source_dir, "csv_files"))


# Catalog ------------------------------------------------------------------


def curate_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated movie list from saved catalog pages, stored as a table."""
    pages = read_raw(spark, source_dir, "catalog_pages")
    return catalog.curate_catalog_table(pages, output_path(spark, "curated_catalog"))


def catalog_page_errors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved catalog pages that are not JSON or carry no movie list."""
    return catalog.catalog_page_errors(read_raw(spark, source_dir, "catalog_pages"))


def catalog_duplicate_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title and release-date pairs found more than once across catalog pages."""
    return catalog.catalog_duplicate_titles(read_raw(spark, source_dir, "catalog_pages"))


def catalog_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable fixed-size sample of curated movies."""
    return catalog.catalog_sample(_wh(spark, source_dir).movies)


def paid_flag_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose paid-only flag disagrees with their release year."""
    return catalog.paid_flag_mismatch(_wh(spark, source_dir).movies)


def prerelease_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views dated before the title's release."""
    wh = _wh(spark, source_dir)
    return viewing.prerelease_views(wh.viewing_history, wh.movies)


def released_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views on or after the title's release."""
    wh = _wh(spark, source_dir)
    return viewing.released_views(wh.viewing_history, wh.movies)


def refresh_movie_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge saved catalog pages into the curated movies; stores the refreshed table and the pages that can't be used."""
    pages, raw = read_raw(spark, source_dir, "catalog_pages"), read_raw(spark, source_dir, "movies")
    highest = raw.agg(F.max("movie_id")).first()[0] or 0
    catalog.catalog_page_errors(pages).write.mode("overwrite").parquet(output_path(spark, "catalog_refresh", "page_errors"))
    path = output_path(spark, "catalog_refresh", "movies")
    catalog.refresh_catalog(pages, _wh(spark, source_dir).movies, highest).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_duplicate_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge films listed under several ids; stores the kept movies and all views with kept ids."""
    wh = _wh(spark, source_dir, materialize=True)
    ids, kept, moved = catalog.merge_duplicate_titles(wh.movies, wh.viewing_history)
    kept.write.mode("overwrite").parquet(output_path(spark, "merged_titles", "movies"))
    moved.write.mode("overwrite").parquet(output_path(spark, "merged_titles", "viewing_history"))
    return ids


# Conversion ---------------------------------------------------------------


def free_signup_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.free_signup_cohort(wh.members, wh.subscription)


def first_paid_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.first_paid_month(_wh(spark, source_dir).subscription)


def next_month_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.next_month_conversion(wh.members, wh.subscription)


def time_to_upgrade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.time_to_upgrade(wh.members, wh.subscription)


def upgrade_view_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.upgrade_view_counts(wh.members, wh.subscription, wh.viewing_history, wh.movies)


def upgrade_viewing_shift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.upgrade_viewing_shift(wh.members, wh.subscription, wh.viewing_history, wh.movies)


def upgrade_viewing_shift_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.upgrade_viewing_shift(
        wh.members, wh.subscription, wh.viewing_history, wh.movies, corrected=True
    )


def conversion_by_viewing_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return conversion.conversion_by_viewing_volume(wh.members, wh.subscription, wh.viewing_history)


# Retention ----------------------------------------------------------------


def paid_tenure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.paid_tenure(_wh(spark, source_dir).subscription)


def paid_streaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.paid_streaks(_wh(spark, source_dir).subscription)


def streak_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.streak_retention(_wh(spark, source_dir).subscription)


def streak_retention_first_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.streak_retention(_wh(spark, source_dir).subscription, first_run_only=True)


def monthly_view_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.monthly_view_rate(_wh(spark, source_dir).viewing_history)


def engagement_tiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.engagement_tiers(_wh(spark, source_dir).viewing_history).select("member_id", "view_group")


def retention_by_engagement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return retention.retention_by_engagement(wh.subscription, wh.viewing_history)


# Revenue ------------------------------------------------------------------


def value_by_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.value_by_plan(wh.plans, wh.members, wh.subscription, wh.viewing_history)


def value_by_plan_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.value_by_plan(wh.plans, wh.members, wh.subscription, wh.viewing_history, corrected=True)


def value_by_age_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.value_by_age_group(wh.plans, wh.members, wh.subscription, wh.viewing_history)


def value_by_age_group_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.value_by_age_group(wh.plans, wh.members, wh.subscription, wh.viewing_history, corrected=True)


def monthly_recurring_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.monthly_recurring_revenue(wh.subscription, wh.plans)


def member_lifetime_fees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return revenue.member_lifetime_fees(wh.subscription, wh.plans)


# Subscription state -------------------------------------------------------


def member_month_spine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscriptions.member_month_spine(_wh(spark, source_dir).members)


def subscription_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.subscription_gaps(wh.members, wh.subscription)


def monthly_plan_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.monthly_plan_mix(wh.subscription, wh.plans)


def plan_transition_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.plan_transition_matrix(wh.subscription, wh.plans)


def paid_churn_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.paid_churn_by_month(wh.subscription, wh.plans)


def cohort_paid_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.cohort_paid_retention(wh.members, wh.subscription, wh.plans)


def current_plan_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return subscriptions.current_plan_mismatch(wh.members, wh.subscription, wh.plans)


def member_reactivation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members who returned to a paid plan after a free month."""
    wh = _wh(spark, source_dir)
    return subscriptions.member_reactivation(wh.subscription, wh.plans)


def paid_run_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long members keep paying, by the plan they began on."""
    wh = _wh(spark, source_dir)
    return subscriptions.paid_run_survival(wh.subscription, wh.plans)


def revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members and fees per plan expected in the next twelve months."""
    wh = _wh(spark, source_dir)
    return revenue.revenue_forecast(written(wh.subscription), wh.plans)


def revenue_movements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in fee revenue by new, returned, upgraded, downgraded and lapsed members."""
    wh = _wh(spark, source_dir)
    return revenue.revenue_movements(written(wh.subscription), wh.plans)


def monthly_title_fee_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's fees shared among the titles that paying members watched."""
    wh = _wh(spark, source_dir)
    return revenue.monthly_title_fee_shares(wh.subscription, wh.plans, wh.viewing_history)


# Viewing ------------------------------------------------------------------


def title_release_uptake_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views of each title in its first four weeks after release."""
    wh = _wh(spark, source_dir)
    return viewing.title_release_uptake(wh.movies, wh.viewing_history, read_raw(spark, source_dir, "viewing_archive"))


def title_upgrade_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose free viewers start paying more often than others who watch as much."""
    wh = _wh(spark, source_dir)
    return viewing.title_upgrade_lift(wh.viewing_history, wh.subscription, wh.plans)


def daily_viewing_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.daily_viewing_activity(_wh(spark, source_dir).viewing_history)


def monthly_active_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.monthly_active_viewers(wh.viewing_history, wh.subscription, wh.plans)


def device_mix_by_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.device_mix_by_plan(wh.viewing_history, wh.subscription, wh.plans)


def free_members_paid_title_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.free_members_paid_title_views(wh.viewing_history, wh.subscription, wh.plans, wh.movies)


def title_popularity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.title_popularity(wh.viewing_history, wh.movies)


def top_titles_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.top_titles_by_month(_wh(spark, source_dir).viewing_history)


def genre_view_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.genre_view_share_by_month(wh.viewing_history, wh.movies)


def completion_rate_by_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.completion_rate_by_genre(wh.viewing_history, wh.movies)


def age_group_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.age_group_viewing(wh.members, wh.viewing_history)


def member_activity_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.member_activity_profile(wh.members, wh.subscription, wh.plans, wh.viewing_history)


def inactive_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.inactive_members(wh.members, wh.subscription, wh.viewing_history)


def days_to_first_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.days_to_first_view(wh.members, wh.viewing_history)


def repeat_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.repeat_viewing(_wh(spark, source_dir).viewing_history)


def views_before_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.views_before_join(wh.members, wh.viewing_history)


def late_arriving_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.late_arriving_views(_wh(spark, source_dir).viewing_history)


def member_view_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return viewing.member_view_conflicts(wh.viewing_history, wh.subscription)


def shared_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing.shared_emails(_wh(spark, source_dir).members)


# Estimates ----------------------------------------------------------------


def approx_distinct_viewers_by_title_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_viewers_by_title(_wh(spark, source_dir).viewing_history)


def approx_daily_distinct_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_viewers(_wh(spark, source_dir).viewing_history)


def views_per_member_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.views_per_member_quantiles(_wh(spark, source_dir).viewing_history)


def heavy_hitter_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitter_titles(_wh(spark, source_dir).viewing_history)


# Graph --------------------------------------------------------------------


def title_co_viewing_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of titles in the co-viewing graph (weights: members who watched both)."""
    from reelmetrics.operators.graph import co_viewing_pagerank

    return co_viewing_pagerank(_wh(spark, source_dir).viewing_history.select("member_id", "movie_id"))


# Models -------------------------------------------------------------------


def upgrade_propensity_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each free sign-up pays in the month after joining."""
    from reelmetrics.plans import models

    wh = _wh(spark, source_dir, materialize=True)
    return models.upgrade_propensity(wh.members, wh.subscription, wh.viewing_history, wh.movies)


def paid_churn_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a paying member returns to the free plan next month."""
    from reelmetrics.plans import models

    wh = _wh(spark, source_dir)
    return models.paid_churn(wh.members, wh.subscription, wh.plans, wh.viewing_history)


def member_engagement_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour segments of members (k-means on viewing and tenure features)."""
    from reelmetrics.plans import models

    wh = _wh(spark, source_dir)
    return models.engagement_clusters(wh.members, wh.subscription, wh.plans, wh.viewing_history)


def title_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top unseen titles per member from implicit-feedback ALS."""
    from reelmetrics.plans import models

    wh = _wh(spark, source_dir)
    return models.title_recommendations(wh.viewing_history, wh.movies)
