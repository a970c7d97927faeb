"""Label visits delivered as CSV files, with the domain list serialized as a string such as ``[a, b]``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from domainsieve.functions.names import first_domain_from_string
from domainsieve.sources.csv_files import read_csv
from domainsieve.sources.schemas import TEXT, schema

LABEL_FEED_SCHEMA = schema(id=TEXT, domainname=TEXT, label=TEXT, month=TEXT)


def read_label_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed, keeping only the first (visited) domain in ``domainname``."""
    return read_csv(spark, [folder], LABEL_FEED_SCHEMA).withColumn(
        "domainname", first_domain_from_string("domainname")
    )


def as_label_visits(feed: DataFrame) -> DataFrame:
    """Convert the feed to the format that discovery expects, for use with ``Inputs.replacing(label_visits=...)``."""
    return feed.withColumn("domainname", array("domainname"))


def label_totals(feed: DataFrame) -> DataFrame:
    """Count records and distinct subscribers per month, label and domain."""
    return feed.groupBy("month", "label", "domainname").agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT id) AS subscribers")
    )
