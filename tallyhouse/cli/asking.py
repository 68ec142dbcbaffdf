"""Commands that do not modify the warehouse: SQL, reports, checks and extracts."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    EXIT_BAD_DATA,
    Commands,
    UsageError,
    add_command,
    add_data_arg,
    add_output_args,
    day,
    write_or_show,
    moment,
)
from tallyhouse.jobs.sampling import order_sample_extract
from tallyhouse.plans import queries
from tallyhouse.quality import (
    anomalies,
    check_reports,
    drift,
    lineage,
    profile,
    reconciliation,
)
from tallyhouse.quality.freshness import dq_source_freshness
from tallyhouse.quality.quarantine import cast_quarantine
from tallyhouse.reports import (
    bundles,
    complaints,
    customers,
    delivery,
    estimates,
    products,
    revenue,
    sellers,
)
from tallyhouse.reports.adhoc import adhoc_sql

_REPORTS = (
    revenue.daily_gmv,
    revenue.gmv_cube,
    revenue.payment_mix_monthly,
    customers.customer_gmv_segments,
    customers.customer_order_sequence,
    customers.customer_address_changes,
    customers.cohort_retention,
    customers.customer_rfm,
    queries.customer_representative,
    queries.orders_address_as_of,
    products.category_monthly_sales,
    products.top_products_by_category,
    products.product_price_history,
    products.products_bought_together,
    products.product_affinity_rank,
    sellers.late_rate_by_seller_state,
    sellers.seller_pareto,
    sellers.seller_sales_ledger,
    sellers.seller_scorecard,
    delivery.delivery_time_percentiles,
    delivery.open_order_backlog,
    delivery.shipping_lanes,
    delivery.freight_by_distance,
    delivery.review_score_by_delay,
    queries.dim_geolocation,
    bundles.linked_order_groups,
    complaints.review_complaint_terms,
    estimates.approx_active_customers,
    estimates.approx_price_quantiles,
    estimates.approx_heavy_hitters,
    check_reports.dq_staging_report,
    check_reports.dq_marts_report,
    check_reports.dq_not_null,
    check_reports.dq_unique,
    check_reports.dq_unique_combination,
    check_reports.dq_accepted_values,
    check_reports.dq_accepted_range,
    check_reports.dq_relationships,
    profile.source_profile,
    reconciliation.landing_reconciliation,
    reconciliation.gmv_reconciliation,
    reconciliation.payment_reconciliation,
    anomalies.order_timeline_faults,
    anomalies.price_outliers,
    queries.lookback_missed_orders,
    drift.lookback_coverage,
    drift.order_fact_drift,
    lineage.order_lineage,
)
REPORTS = {report.__name__: report for report in _REPORTS}


def register(subparsers: Commands) -> None:
    parser = add_command(subparsers, "sql", _sql)
    parser.add_argument("text", help="the query")
    add_data_arg(parser)
    add_output_args(parser)

    parser = add_command(subparsers, "report", _report)
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports listed below"
    )
    parser.add_argument(
        "--today",
        type=day,
        metavar="DATE",
        help="for customer_rfm: the day that recency counts to",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {report.__doc__.splitlines()[0]}" for name, report in REPORTS.items()
    )
    add_data_arg(parser)
    add_output_args(parser)

    add_data_arg(add_command(subparsers, "check", _check))

    parser = add_command(subparsers, "freshness", _freshness)
    parser.add_argument(
        "--as-of",
        type=moment,
        required=True,
        metavar="TIME",
        help="the time to judge at",
    )
    add_data_arg(parser)

    parser = add_command(subparsers, "quarantine", _quarantine)
    parser.add_argument(
        "--table", choices=["order_items", "order_reviews"], default="order_items"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="where to keep accepted and quarantined",
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder that holds csv_records.parquet",
    )

    parser = add_command(subparsers, "sample", _sample)
    parser.add_argument(
        "--fraction",
        type=float,
        default=0.1,
        help="the share of orders to take (default 0.1)",
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="the new folder of exports"
    )
    add_data_arg(parser)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against raw tables and models, such as raw_orders or fct_orders."""
    write_or_show(adhoc_sql(spark, args.data, args.text), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the dashboard or data-quality reports."""
    report = REPORTS[args.name]
    requires_today = "today" in inspect.signature(report).parameters
    if requires_today != bool(args.today):
        raise UsageError(
            f"{args.name} {'needs' if requires_today else 'takes no'} --today"
        )
    write_or_show(
        (
            report(spark, args.data, today=args.today)
            if requires_today
            else report(spark, args.data)
        ),
        args,
    )


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run all declared checks without building anything."""
    report_df = check_reports.dq_staging_report(spark, args.data).union(
        check_reports.dq_marts_report(spark, args.data)
    )
    results = report_df.collect()
    for model, column, check, failures, passed in results:
        print(
            f"{'passed' if passed else 'failed'} {check} on {model}.{column}: {failures} failures"
        )
    return 0 if all(result.passed for result in results) else EXIT_BAD_DATA


def _freshness(spark: SparkSession, args: Namespace) -> int:
    """Check the freshness of the order source: warn after 36 hours, error after 72."""
    result = dq_source_freshness(spark, args.data, [args.as_of]).first()
    print(
        f"{result.status}: newest purchase {result.max_loaded_at}, age in seconds {result.age_seconds}"
    )
    return EXIT_BAD_DATA if result.status == "error" else 0


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Cast manually submitted CSV records, quarantine malformed ones, and count errors per column."""
    cast_quarantine(spark, args.data, args.output, args.table).groupBy(
        "column_name"
    ).count().show(truncate=False)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a deterministic sample of orders with all their related rows."""
    print(
        f"{order_sample_extract(spark, args.data, args.output, args.fraction).count()} orders extracted"
    )
