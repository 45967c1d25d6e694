"""Sales log reports: daily metrics, trends and conversion analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.functions.calls import reported_rate
from dialwright.functions.date_formats import DECLARED_FORMATS
from dialwright.jobs import reports as jobs
from dialwright.jobs.log_layout import partition_log_by_day
from dialwright.periods import period_days
from dialwright.plans import effectiveness, estimates, trends
from dialwright.plans.daily_report import compute_daily_metrics
from dialwright.plans.logs import filter_valid_calls
from dialwright.queries.parameters import FIRST_LOG_DAY, PAY_PERIOD, TODAY
from dialwright.sources.exports import CsvOptions, read_table, read_tables, table_path
from dialwright.sources.schemas import ACCOUNTS, ACTIVITIES, SALES_LOG
from dialwright.sources.workspace import create_temp_folder

_CALL_COLUMNS = (
    "src_order",
    "call_time",
    "rep_name",
    "territory",
    "outcome",
    "revenue",
)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's call and revenue metrics, with breakdowns by rep and by campaign."""
    return jobs.build_daily_report(spark, table_path(data_dir, SALES_LOG), TODAY)


def report_from_stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the log by day, then build today's report from today's partition only.

    Includes calls whose dates use either of the two declared formats.
    """
    path = f"{create_temp_folder(spark, 'log')}/by_day"
    csv_options = CsvOptions(date_formats=DECLARED_FORMATS)
    partition_log_by_day(spark, table_path(data_dir, SALES_LOG), path, csv_options)
    return jobs.build_daily_report(spark, path, TODAY)


def daily_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a plain-text report for each day in the log, stored by date."""
    log_path = table_path(data_dir, SALES_LOG)
    return jobs.write_text_reports(spark, log_path, create_temp_folder(spark, "texts"))


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily metrics from the start of the log, including days with no calls."""
    log_path = table_path(data_dir, SALES_LOG)
    output_dir = create_temp_folder(spark, "days")
    return jobs.backfill_daily_reports(
        spark, log_path, output_dir, FIRST_LOG_DAY, TODAY
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, conversions and conversion rate for each of the last seven days."""
    return trends.compute_weekly_trend(_load_sales_log(spark, data_dir), TODAY)


def calls_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls included in today's report."""
    return filter_valid_calls(_load_sales_log(spark, data_dir), TODAY, TODAY).select(
        *_CALL_COLUMNS
    )


def calls_this_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls included in the weekly trend."""
    return trends.filter_trailing_week_calls(
        _load_sales_log(spark, data_dir), TODAY
    ).select(*_CALL_COLUMNS)


def calls_in_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls made during the pay period."""
    return filter_valid_calls(
        _load_sales_log(spark, data_dir), *period_days(PAY_PERIOD)
    ).select(*_CALL_COLUMNS)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and rates for each day with calls."""
    return compute_daily_metrics(filter_valid_calls(_load_sales_log(spark, data_dir)))


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion and connect rates."""
    return daily_kpis(spark, data_dir).select(
        "report_date", "conversion_rate", "connect_rate"
    )


def rep_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily calls, conversions and revenue per rep."""
    return trends.aggregate_daily_metrics(
        filter_valid_calls(_load_sales_log(spark, data_dir)), "rep_name"
    )


def campaign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily calls, conversions and conversion rate per campaign."""
    metrics = trends.aggregate_daily_metrics(
        filter_valid_calls(_load_sales_log(spark, data_dir)), "campaign_type"
    )
    rate = reported_rate(col("conversions"), col("calls"))
    return metrics.drop("revenue").withColumn("conversion_rate", rate)


def territory_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare territories on daily calls, conversion rate and revenue share."""
    return trends.compare_territories(_load_sales_log(spark, data_dir))


def top_and_struggling_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three reps and the three with the most calls but no conversions."""
    return trends.find_top_and_struggling_reps(_load_sales_log(spark, data_dir))


def weekly_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly campaign metrics with period-over-period changes."""
    return trends.compute_campaign_trends(_load_sales_log(spark, data_dir))


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI cube by month, territory and campaign, with all subtotals."""
    return jobs.write_dashboard(
        spark, table_path(data_dir, SALES_LOG), create_temp_folder(spark, "cube")
    )


def rep_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day metrics per rep for each day the rep worked."""
    return trends.compute_rep_trailing_week(_load_sales_log(spark, data_dir))


def call_script_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B test each call script's conversion rate against the control, per campaign."""
    return effectiveness.compute_script_ab_test(_load_sales_log(spark, data_dir))


def rep_coaching_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reps who convert significantly below their territory and campaign baselines."""
    return effectiveness.coaching_flags(_load_sales_log(spark, data_dir))


def industry_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed conversion rates by industry and company size."""
    return effectiveness.industry_fit(
        *read_tables(spark, data_dir, ACCOUNTS, SALES_LOG)
    )


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the last call, email or meeting in the preceding 30 days."""
    tables = read_tables(spark, data_dir, SALES_LOG, ACTIVITIES)
    return effectiveness.conversion_attribution(*tables)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention revenue by monthly cohort and months since acquisition."""
    return effectiveness.retention_cohorts(_load_sales_log(spark, data_dir), TODAY)


def approx_accounts_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts reached per territory from stored daily sketches."""
    log_path = table_path(data_dir, SALES_LOG)
    output_dir = create_temp_folder(spark, "reach")
    return estimates.accounts_reached(
        jobs.write_daily_reach(spark, log_path, output_dir)
    )


def approx_deal_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale size percentiles per territory and revenue type."""
    return estimates.compute_sale_size_percentiles(_load_sales_log(spark, data_dir))


def approx_most_contacted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a disproportionate share of all activities (heavy hitters)."""
    return estimates.find_most_contacted_accounts(
        read_table(spark, data_dir, ACTIVITIES)
    )


def _load_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_LOG)
