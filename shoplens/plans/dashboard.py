"""Dashboard report jobs over the ``shop_events`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import audience, cohorts, forecasts, funnels, insights, journeys, metrics, recommend
from shoplens.plans.settings import EVENT_COUNT_SINCE, FORECAST_DAYS, FORECAST_SPLIT_TIME, MOMENTUM_AS_OF, REPORT_AS_OF
from shoplens.session import apply_defaults, materialize, new_work_dir
from shoplens.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, "shop_events")


def kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis(events(spark, data_dir), REPORT_AS_OF)


def overview_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overview_stats(events(spark, data_dir), REPORT_AS_OF)


def overview_stats_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overview_stats(events(spark, data_dir), REPORT_AS_OF, approx=True)


def time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.time_series(events(spark, data_dir), REPORT_AS_OF)


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_products(events(spark, data_dir), REPORT_AS_OF)


def product_momentum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.product_momentum(events(spark, data_dir), MOMENTUM_AS_OF)


def event_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_count(events(spark, data_dir), "purchase", EVENT_COUNT_SINCE)


def recent_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_events(events(spark, data_dir))


def session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.session_funnel(events(spark, data_dir), REPORT_AS_OF)


# Funnels and journeys -----------------------------------------------------------------

def window_funnel_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.window_funnel_levels(events(spark, data_dir), REPORT_AS_OF)


def window_funnel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.window_funnel_report(funnels.window_funnel_levels(events(spark, data_dir), REPORT_AS_OF))


def _journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_journeys(events(spark, data_dir), REPORT_AS_OF)


def session_journeys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _journeys(spark, data_dir)


def top_journeys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.top_journeys(_journeys(spark, data_dir))


def top_journey_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.top_journey_shapes(_journeys(spark, data_dir))


def common_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.common_paths(journeys.top_journeys(_journeys(spark, data_dir)))


def journey_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_summary(journeys.top_journeys(_journeys(spark, data_dir)))


# Insights -----------------------------------------------------------------------------

def period_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.period_comparison(events(spark, data_dir), REPORT_AS_OF)


def insight_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_alerts(events(spark, data_dir), REPORT_AS_OF)


def adjacent_view_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.adjacent_view_pairs(events(spark, data_dir), REPORT_AS_OF)


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.daily_sales(events(spark, data_dir), REPORT_AS_OF)


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_forecast(insights.daily_sales(events(spark, data_dir), REPORT_AS_OF))


# Personalization ----------------------------------------------------------------------

def user_category_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_category_profile(events(spark, data_dir))


def popular_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.popular_products(events(spark, data_dir), REPORT_AS_OF)


def personalized_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.personalized_recommendations(
        events(spark, data_dir), read_table(spark, data_dir, "users"), REPORT_AS_OF
    )


def product_affinities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_affinities(events(spark, data_dir), REPORT_AS_OF)


# The six dashboard reports together -----------------------------------------------------

def dashboard_snapshot(ev: DataFrame, as_of, days: float = 7) -> DataFrame:
    """The part of the log that the six reports read: the lookback, and two days at least, which the alerts compare."""
    from shoplens.functions.common import in_window

    return ev.where(in_window("event_time", as_of, days=max(days, 2)))


def dashboard_reports(snapshot: DataFrame, as_of, momentum_as_of=None, days: float = 7) -> dict[str, DataFrame]:
    """The dashboard's six reports over one :func:`dashboard_snapshot`, which the caller may cache."""
    return {
        "overview": metrics.overview_stats(snapshot, as_of, days),
        "time_series": metrics.time_series(snapshot, as_of, days),
        "top_products": metrics.top_products(snapshot, as_of, days=days),
        "funnel": metrics.session_funnel(snapshot, as_of, days),
        "insights": insights.insight_alerts(snapshot, as_of, days),
        "momentum": metrics.product_momentum(snapshot, momentum_as_of or as_of),
    }


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six reports as one table: ``report``, ``position`` within it and the row as JSON."""
    from functools import reduce

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    snapshot = dashboard_snapshot(events(spark, data_dir), REPORT_AS_OF).cache()
    parts = []
    for name, df in dashboard_reports(snapshot, REPORT_AS_OF, MOMENTUM_AS_OF).items():
        # Reports come in their own order, which this id follows.
        rows = df.select(F.monotonically_increasing_id().alias("at"), F.to_json(F.struct(*df.columns)).alias("row"))
        position = F.row_number().over(Window.orderBy("at")).cast("int")
        parts.append(rows.select(F.lit(name).alias("report"), position.alias("position"), "row"))
    result = materialize(reduce(DataFrame.unionByName, parts))
    snapshot.unpersist()
    return result


# Variants of the reports -----------------------------------------------------------------

def time_series_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-day series per UTC calendar day."""
    return metrics.time_series(events(spark, data_dir), REPORT_AS_OF, interval="day")


def top_added_to_cart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most added to carts in the last seven days."""
    return metrics.top_products(events(spark, data_dir), REPORT_AS_OF, event_type="add_to_cart")


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most purchase revenue in the last seven days."""
    return metrics.top_products_by_revenue(events(spark, data_dir), REPORT_AS_OF)


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day of the log."""
    return audience.active_users(events(spark, data_dir))


def landing_page_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visits go on, by the page they begin on."""
    return audience.landing_page_visits(events(spark, data_dir))


def forecast_category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what past sales say, forecast two weeks from the stored table, and set the real sales beside them."""
    ev, path = events(spark, data_dir), f"{new_work_dir(spark, 'forecast')}/learned"
    forecasts.learn_category_sales(ev, FORECAST_SPLIT_TIME).write.parquet(path)
    return forecasts.with_actual_sales(forecasts.forecast_category_sales(spark.read.parquet(path), *FORECAST_DAYS), ev)


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of users and how many of them return in each later week."""
    return cohorts.cohort_retention(events(spark, data_dir))


def window_funnel_stage_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered funnel report counting sessions at exactly each level."""
    levels = funnels.window_funnel_levels(events(spark, data_dir), REPORT_AS_OF)
    return funnels.window_funnel_report(levels, cumulative=False)
