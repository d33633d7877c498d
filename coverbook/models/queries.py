"""Model entry points. Each reads an input directory, trains on history and scores later data.

Trained models are saved to the warehouse at ``location``, or a temporary one by default, and
reloaded for scoring. Set ``retrain=False`` to score with the latest saved model.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverbook.models import (
    anomalies,
    fitting,
    forecast,
    lapses,
    late_payments,
    next_purchase,
    premiums,
    segments,
)
from coverbook.sources.feeds import Feeds
from coverbook.sources.warehouse import Warehouse

# By default, models are trained on data from before this date.
CUTOFF = date(2014, 1, 1)


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    location: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train the late payment model and score the payments due on or after ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, location)
    payments = late_payments.examples(feeds.transactions, feeds.customers, cutoff)
    train_fn = partial(late_payments.train, payments)
    model = fitting.load_or_train_model(
        warehouse, "late_payments", train_fn, retrain=retrain
    )
    return late_payments.score(model, payments)


def policy_lapse_model(
    spark: SparkSession,
    data_dir: str,
    year: int = CUTOFF.year - 1,
    location: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train the first-year lapse model and score the policies that started in ``year``."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, location)
    policies = lapses.build_examples(feeds.policies, feeds.customers)
    train_fn = partial(lapses.train, policies, year)
    model = fitting.load_or_train_model(warehouse, "lapses", train_fn, retrain=retrain)
    return lapses.score(model, policies, year)


def premium_estimate_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    location: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train the premium model and score the policies that start on or after ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, location)
    policies = premiums.build_training_examples(
        feeds.policies, feeds.customers, feeds.transactions
    )
    train_fn = partial(premiums.train, policies, cutoff)
    model = fitting.load_or_train_model(
        warehouse, "premiums", train_fn, retrain=retrain
    )
    return premiums.score(model, policies, cutoff)


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the paying customers into ``k`` segments by payment behaviour."""
    return segments.assign_clusters(
        segments.build_payment_features(Feeds(spark, data_dir).transactions), k, seed
    )


def next_policy_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend a new policy type to each customer, based on policies started before ``cutoff``."""
    paths = next_purchase.build_purchase_paths(Feeds(spark, data_dir).policies, cutoff)
    return next_purchase.recommend(paths)


def collections_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each region's premium collections for the twelve months starting at ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    return forecast.forecast_collections(feeds.transactions, feeds.regions, cutoff)


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction for anomalies in amount, timing, reversals and parties."""
    feeds = Feeds(spark, data_dir)
    return anomalies.score_transactions(
        feeds.transactions, feeds.policies, feeds.customers
    )
