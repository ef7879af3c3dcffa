"""Jobs that build exploratory reports and dashboard metrics from the labeled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features.orders import with_calendar, with_place
from returnrisk.operators.sketches import estimate_distinct
from returnrisk.plans.inputs import JobInputs
from returnrisk.reports import dashboard, profile, rates
from returnrisk.reports.dashboard import STATE
from returnrisk.schemas import LABEL, LABELED_ORDERS, NUMERIC_INPUTS, ORDER_KEY
from returnrisk.sources.tables import describe_tables

__all__ = [
    "explore_labeled_orders",
    "state_rates",
    "product_rates",
    "top_products",
    "top_supported_products",
    "weekday_rates",
    "price_by_outcome",
    "price_spread",
    "missing_profile",
    "duplicate_keys",
    "approx_distinct_counts",
    "approx_feature_quartiles",
    "refresh_dashboard",
    "dashboard_summary_table",
    "dashboard_from_summary",
    "state_options",
    "state_scorecard",
    "top_states",
    "sample_orders",
]

SUMMARY_TABLE = "dashboard_summary"


def explore_labeled_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write exploratory reports for the saved labeled orders, and return the overview report."""
    inputs = JobInputs(spark, data_dir, settings)
    orders = inputs.saved_labeled_orders()
    consignments = inputs.table("consignments")
    consignment_count = (
        consignments.agg(F.count("*")).scalar().alias("consignment_rows")
    )
    reports = inputs.workspace.report_all(
        {
            "overview": lambda: profile.build_overview(orders).select(
                "*", consignment_count
            ),
            "columns": lambda: describe_tables(
                {"labeled_orders": orders, "consignments": consignments}
            ),
            "missing_profile": lambda: profile.gaps(orders),
            "weekday_rates": lambda: rates.compute_rates_by_weekday(orders),
            "state_rates": lambda: rates.rank_states(orders),
            "price_by_outcome": lambda: profile.compute_means_by_outcome(orders),
            "top_supported_products": lambda: rates.get_riskiest_products(
                orders, 5, min_orders=2
            ),
        }
    )
    return reports["overview"]


def state_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank delivery states by return rate, without normalizing state names."""
    inputs = JobInputs(spark, data_dir, settings)
    return rates.rank_states(inputs.counted_orders(STATE))


def product_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report order volume and return rate for every product."""
    inputs = JobInputs(spark, data_dir, settings)
    return rates.compute_rates_by(inputs.counted_orders("product_name"), "product_name")


def top_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the ten products with the highest return rate, regardless of order volume."""
    inputs = JobInputs(spark, data_dir, settings)
    return rates.get_riskiest_products(inputs.counted_orders("product_name"), 10)


def top_supported_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the five products with the highest return rate among those ordered at least twice."""
    inputs = JobInputs(spark, data_dir, settings)
    return rates.get_riskiest_products(
        inputs.counted_orders("product_name"), 5, min_orders=2
    )


def weekday_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report order volume and return rate for each day of the week."""
    inputs = JobInputs(spark, data_dir, settings)
    return rates.compute_rates_by_weekday(inputs.counted_orders("order_date"))


def price_by_outcome(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean prices and shipping charges of delivered and returned orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return profile.compute_means_by_outcome(
        inputs.counted_orders(*profile.PRICE_COLUMNS)
    )


def price_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact box plot statistics for final price and shipping charge by outcome."""
    inputs = JobInputs(spark, data_dir, settings)
    return profile.compute_boxplot_stats(
        inputs.counted_orders(*profile.BOXPLOT_COLUMNS)
    )


def missing_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the labeled order columns that contain nulls by descending null percentage."""
    inputs = JobInputs(spark, data_dir, settings)
    return profile.gaps(inputs.counted_orders(*LABELED_ORDERS.names))


def duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sub-orders with multiple labeled rows, flagging those with conflicting labels."""
    inputs = JobInputs(spark, data_dir, settings)
    return profile.find_duplicate_orders(inputs.counted_orders())


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of states, pins, products and sub-orders."""
    inputs = JobInputs(spark, data_dir, settings)
    columns = ("delivery_state", "pin", "product_name", ORDER_KEY)
    return estimate_distinct(inputs.counted_orders(*columns), columns)


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each numeric feature's quartiles by outcome, with a relative rank error of 0.001."""
    inputs = JobInputs(spark, data_dir, settings)
    features = inputs.feature_columns([*NUMERIC_INPUTS, LABEL])
    return profile.estimate_quartiles(features, NUMERIC_INPUTS)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the dashboard tables for the selected states, and return the panels."""
    inputs = JobInputs(spark, data_dir, settings)
    filtered_df = dashboard.filter_by_states(inputs.saved_features(), settings.states)
    reports = inputs.workspace.report_all(
        {
            "dashboard/panels": lambda: dashboard.build_panels(
                dashboard.summarize(filtered_df)
            ),
            "dashboard/scorecard": lambda: dashboard.build_scorecard(filtered_df),
            "dashboard/top_states": lambda: dashboard.get_riskiest_states(filtered_df),
            "dashboard/price_spread": lambda: profile.compute_boxplot_stats(
                filtered_df
            ),
            "dashboard/sample": lambda: dashboard.draw_sample(
                filtered_df, settings.sample_size, settings.seed
            ),
        }
    )
    return reports["dashboard/panels"]


def dashboard_summary_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the pre-aggregated summary used to compute the panels for any state filter."""
    inputs = JobInputs(spark, data_dir, settings)
    orders = inputs.counted_orders(STATE, "order_date", "pin", "final_price")
    summary = dashboard.summarize(with_place(with_calendar(orders)))
    return inputs.save(SUMMARY_TABLE, summary)


def dashboard_from_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the panels from the saved summary for the selected states (all by default)."""
    inputs = JobInputs(spark, data_dir, settings)
    if inputs.is_saved(SUMMARY_TABLE):
        summary = inputs.workspace.load(SUMMARY_TABLE, dashboard.SUMMARY)
    else:
        summary = dashboard_summary_table(spark, data_dir, settings)
    return dashboard.build_panels(
        dashboard.filter_by_states(summary, settings.states or ())
    )


def state_options(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the options and default selection for the dashboard's state filter."""
    inputs = JobInputs(spark, data_dir, settings)
    return dashboard.get_filter_options(inputs.counted_orders(STATE))


def state_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report order volume and return rate for the selected states."""
    inputs = JobInputs(spark, data_dir, settings)
    filtered_df = dashboard.filter_by_states(
        inputs.counted_orders(STATE), settings.states
    )
    return dashboard.build_scorecard(filtered_df)


def top_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the fifteen riskiest states overall, with the top three as a comma-separated string."""
    inputs = JobInputs(spark, data_dir, settings)
    return dashboard.get_riskiest_states(inputs.counted_orders(STATE))


def sample_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly sample orders for display, with location return rates from the full table."""
    inputs = JobInputs(spark, data_dir, settings)
    features = inputs.feature_columns(dashboard.SAMPLE_COLUMNS)
    return dashboard.draw_sample(features, settings.sample_size, settings.seed)
