"""Visitor retention and return purchase reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from visitcast.operators.features import PROGRESS, RETURN_LABEL, labelled_first_visits
from visitcast.operators.visitors import (
    attribute_return_purchases,
    profile_visitors,
    retention_by_cohort,
    time_to_return_purchase,
)
from visitcast.sources.tables import read_table


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session history into one row per visitor."""
    return profile_visitors(read_table(spark, data_dir, "web_sessions"))


def days_to_return_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days and visits from a first visit to the first return purchase."""
    return time_to_return_purchase(read_table(spark, data_dir, "web_sessions"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and return buyers over time for each monthly cohort of new visitors."""
    return retention_by_cohort(read_table(spark, data_dir, "web_sessions"))


def purchases_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return purchases by first-touch channel and purchase channel."""
    return attribute_return_purchases(read_table(spark, data_dir, "web_sessions"))


def return_rate_by_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of first visits whose visitor becomes a return buyer, by channel and funnel progress."""
    return (
        labelled_first_visits(read_table(spark, data_dir, "web_sessions"))
        .filter("has_hits")
        .groupBy("channel_grouping", PROGRESS)
        .agg(
            count("*").alias("first_visits"), F.sum(RETURN_LABEL).alias("return_buyers")
        )
        .withColumn("return_rate", try_divide("return_buyers", "first_visits"))
    )
