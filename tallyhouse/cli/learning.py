"""Commands for model training, scoring and forecasting."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    Commands,
    add_command,
    add_data_arg,
    add_output_args,
    day,
    write_or_show,
    moment,
)
from tallyhouse.learning import clusters, delivery, recommendations, reviews
from tallyhouse.learning.demand import category_demand_forecast
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize

_CUTOFF_ARG = {
    "type": moment,
    "required": True,
    "help": "learn from before this time and score the orders since",
}
_SINCE_ARG = {
    "type": moment,
    "required": True,
    "help": "score the orders placed at or after this time",
}
_TODAY_ARG = {"type": day, "required": True, "help": "the day that recency counts to"}
_TOP_ARG = {"type": int, "default": 10, "help": "suggestions per buyer (default 10)"}

# Model name -> (function, name of its model-specific option, argparse settings for that option).
_TRAINERS = {
    "late_delivery": (delivery.late_delivery_model, "cutoff", _CUTOFF_ARG),
    "delivery_days": (delivery.delivery_days_model, "cutoff", _CUTOFF_ARG),
    "low_review": (reviews.low_review_model, "cutoff", _CUTOFF_ARG),
    "clusters": (clusters.customer_clusters, "today", _TODAY_ARG),
    "recommendations": (recommendations.product_recommendations, "top", _TOP_ARG),
}
_SCORERS = {
    "late_delivery": (delivery.score_deliveries, "since", _SINCE_ARG),
    "delivery_days": (delivery.score_deliveries, "since", _SINCE_ARG),
    "low_review": (reviews.score_reviews, "since", _SINCE_ARG),
    "clusters": (clusters.assign_clusters, "today", _TODAY_ARG),
    "recommendations": (recommendations.recommend_again, "top", _TOP_ARG),
}


def register(subparsers: Commands) -> None:
    for command, handler, model_specs in (
        ("train", _train, _TRAINERS),
        ("score", _score, _SCORERS),
    ):
        model_parsers = add_command(subparsers, command, handler).add_subparsers(
            title="models", required=True, metavar="MODEL"
        )
        for name, (function, option, option_kwargs) in model_specs.items():
            parser = model_parsers.add_parser(
                name, help=function.__doc__.splitlines()[0].replace("``", "")
            )
            parser.set_defaults(function=function, option=option)
            parser.add_argument(f"--{option}", **option_kwargs)
            parser.add_argument(
                "--model", required=True, metavar="DIR", help="the model's folder"
            )
            add_data_arg(parser)
            add_output_args(parser)

    parser = add_command(subparsers, "hit-rates", _evaluate_hit_rates)
    parser.add_argument("--cutoff", **_CUTOFF_ARG)
    parser.add_argument("--top", **_TOP_ARG)
    add_data_arg(parser)

    parser = add_command(subparsers, "forecast", _forecast)
    parser.add_argument(
        "--start",
        type=day,
        required=True,
        metavar="DATE",
        help="the first day to forecast",
    )
    parser.add_argument(
        "--days", type=int, default=28, metavar="N", help="how many days (default 28)"
    )
    add_data_arg(parser)
    add_output_args(parser)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, save it to a new directory and output its predictions."""
    _run_model_function(spark, args)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score current data with a saved model, without retraining."""
    _run_model_function(spark, args)


def _run_model_function(spark: SparkSession, args: Namespace) -> None:
    write_or_show(
        args.function(
            spark, args.data, args.model, **{args.option: getattr(args, args.option)}
        ),
        args,
    )


def _evaluate_hit_rates(spark: SparkSession, args: Namespace) -> None:
    """Evaluate recommendations on later, held-out purchases against a bestseller baseline."""
    purchases_df = materialize(
        recommendations.get_purchased_products(open_star(spark, args.data))
    )
    for name, rate in recommendations.hit_rates(
        purchases_df, args.cutoff, args.top
    ).items():
        print(f"{name}: {rate}")


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast daily units per category, alongside actual sales where available."""
    write_or_show(
        category_demand_forecast(spark, args.data, args.start, args.days), args
    )
