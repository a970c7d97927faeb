"""Predict a domain's topic from its name, for domains that the traffic classifier has not labelled.

The model is a table rather than an in-memory object: each character n-gram in the training names votes for its most
frequent topic, weighted by confidence. Fitting is an aggregation and prediction is a join, so there is no limit on
the vocabulary size or the number of topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr

from domainsieve.jobs.context import QuerySource
from domainsieve.models.common import label_topic
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot

NGRAM_LENGTHS = (4, 5)
# Hold out one in N labelled domains for testing.
TEST_SPLIT_MODULUS = 5
# Pseudo-count added to the denominator of an n-gram's confidence (the share of its domains in its top topic).
_VOTE_SMOOTHING = 2
# Confidence is raised to this power so that one highly predictive n-gram outweighs many noisy ones.
_VOTE_EXPONENT = 6


def _best_topic(
    scored_df: DataFrame, key: str, score_column: str, *extra_aggs: str
) -> DataFrame:
    """Return the topic with the highest ``score_column`` per ``key``, breaking ties by ascending topic name."""
    return scored_df.groupBy(key).agg(
        expr(f"min(struct(-{score_column}, topic)).topic AS topic"),
        *map(expr, extra_aggs),
    )


def known_topics(label_visits_df: DataFrame) -> DataFrame:
    """Return the most frequent ``topic`` for each labelled domain."""
    counts_df = (
        label_visits_df.groupBy(expr("get(domainname, 0) AS domainname"), "label")
        .agg(expr("count(*) AS visits"))
        .withColumn("topic", label_topic())
        .groupBy("domainname", "topic")
        .agg(expr("sum(if(topic != '', visits, 0)) AS visits"))
        .filter("domainname != '' AND visits > 0")
    )
    return _best_topic(counts_df, "domainname", "visits")


def _explode_ngrams(domains_df: DataFrame) -> DataFrame:
    """Explode each domain name into its distinct n-grams, treating digits and punctuation as word boundaries."""
    ngrams_sql = ", ".join(
        f"transform(sequence(1, greatest(1, length(letters) - {n - 1})), i -> substr(letters, i, {n}))"
        for n in NGRAM_LENGTHS
    )
    normalized_df = domains_df.selectExpr(
        "*",
        r"regexp_replace(lower(' ' || domainname || ' '), r'\P{L}+', ' ') AS letters",
    )
    return normalized_df.selectExpr(
        "* EXCEPT (letters)", f"explode(array_distinct(concat({ngrams_sql}))) AS gram"
    )


def fit_ngram_votes(train_df: DataFrame) -> DataFrame:
    """Fit the model on ``(domainname, topic)`` rows, returning each n-gram's ``topic`` and vote ``weight``."""
    counts_df = (
        _explode_ngrams(train_df)
        .groupBy("gram", "topic")
        .agg(expr("count(*) AS domains"))
    )
    confidence_sql = f"max(domains) / (sum(domains) + {_VOTE_SMOOTHING})"
    return _best_topic(
        counts_df,
        "gram",
        "domains",
        f"pow({confidence_sql}, {_VOTE_EXPONENT}) AS weight",
    )


def predict_topics(domains_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict a ``topic`` by weighted vote for each domain whose name contains a known n-gram."""
    votes_df = lookup_join(
        _explode_ngrams(domains_df.select("domainname")), snapshot(model_df), ["gram"]
    )
    return _best_topic(
        votes_df.groupBy("domainname", "topic").agg(expr("sum(weight) AS weight")),
        "domainname",
        "weight",
    )


def classify_domains(label_visits_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the known topic, train/test split and predicted topic for every labelled or catalogued domain."""
    split_sql = f"""CASE WHEN topic IS NULL THEN 'unlabelled'
                     WHEN crc32(binary(domainname)) % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split"""
    catalogued_df = (
        catalog_df.filter("domainname != ''").select("domainname").distinct()
    )
    domains_df = materialize(
        known_topics(label_visits_df)
        .join(catalogued_df, "domainname", "full")
        .selectExpr("*", split_sql)
    )
    train_df = domains_df.filter("split = 'train'")
    majority_topic = (
        train_df.groupBy("topic")
        .count()
        .orderBy(desc("count"), "topic")
        .select("topic")
        .limit(1)
        .scalar()
    )
    predictions_df = predict_topics(
        domains_df, fit_ngram_votes(train_df)
    ).withColumnRenamed("topic", "voted")
    return domains_df.join(predictions_df, "domainname", "left").select(
        "domainname",
        expr("topic AS known_topic"),
        "split",
        coalesce("voted", majority_topic).alias("predicted_topic"),
    )


def domain_label_classifier(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Classify catalogued domains by name, holding out some labelled domains to measure accuracy."""
    source = QuerySource.of(spark, data_dir)
    return classify_domains(
        source.inputs["label_visits"], source.inputs["domain_catalog"]
    )
