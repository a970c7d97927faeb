"""Explicit schemas for the raw tables and the output tables of the monthly jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _funnel_fields(scope: str) -> dict[str, DataType]:
    metric_types = {
        "sent": BIGINT,
        "clicked": BIGINT,
        "filledform": BIGINT,
        "ctr": DOUBLE,
        "cvr": DOUBLE,
        "lead10k": DOUBLE,
    }
    return {
        f"{name}_{scope}_prod": data_type for name, data_type in metric_types.items()
    }


RAW_SCHEMAS = {
    "domain_visits": schema(
        id=TEXT, domainname=TEXT, month=TEXT, visit_ts=TIMESTAMP, loaded_at=TIMESTAMP
    ),
    "host_visits": schema(
        id=TEXT, server_hostname=TEXT, month=TEXT, loaded_at=TIMESTAMP
    ),
    "label_visits": schema(
        id=TEXT, domainname=ArrayType(TEXT), label=TEXT, month=TEXT, loaded_at=TIMESTAMP
    ),
    "domain_catalog": schema(domainname=TEXT, month=TEXT, loaded_at=TIMESTAMP),
    "domain_hits": schema(
        domainname=TEXT, session_hit_cnt=BIGINT, month=TEXT, loaded_at=TIMESTAMP
    ),
    "campaign_facts": schema(
        id=TEXT,
        product=TEXT,
        campaign_type=TEXT,
        sent=BIGINT,
        clicked=BIGINT,
        filledform=BIGINT,
        month=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "scored_universe": schema(id=TEXT, score=DOUBLE),
    "segment_rules": schema(text=TEXT, segment=TEXT, month=TEXT, method=TEXT),
}

METHOD_MATCHES_SCHEMA = schema(
    text=TEXT, id=TEXT, segment=TEXT, domainname=TEXT, method=TEXT, month=TEXT
)
SEGMENT_VISITS_SCHEMA = schema(id=TEXT, segment=TEXT, domainname=TEXT, month=TEXT)
BACKTEST_SCHEMA = schema(
    domainname=TEXT,
    segment=TEXT,
    **_funnel_fields("all"),
    **_funnel_fields("paid"),
    **_funnel_fields("free"),
    month=TEXT,
)
SIZED_SCHEMA = schema(
    domainname=TEXT,
    segment=TEXT,
    **_funnel_fields("all"),
    session_hit_cnt=BIGINT,
    tps=DOUBLE,
    lead10k_paid_prod=DOUBLE,
    month=TEXT,
)
GRADED_EXPORT_SCHEMA = schema(
    risk_group=TEXT,
    domainname=TEXT,
    segment=TEXT,
    **_funnel_fields("all"),
    tps=DOUBLE,
    filledform_all_prod_ntile=INT,
    ctr_all_prod_ntile=INT,
    cvr_all_prod_ntile=INT,
    lead10k_all_prod_ntile=INT,
    tps_ntile=INT,
    month=TEXT,
)
GRADED_SCHEMA = StructType([*GRADED_EXPORT_SCHEMA, *schema(session_hit_cnt=BIGINT)])
REPORT_SCHEMA = schema(
    month=TEXT, section=TEXT, bucket=TEXT, metric=TEXT, statistic=TEXT, value=DOUBLE
)
BOX_STATS_SCHEMA = schema(
    month=TEXT,
    risk_group=TEXT,
    metric=TEXT,
    n=BIGINT,
    min=DOUBLE,
    q1=DOUBLE,
    median=DOUBLE,
    q3=DOUBLE,
    max=DOUBLE,
)
SWARM_POINTS_SCHEMA = schema(
    month=TEXT,
    domainname=TEXT,
    session_hit_cnt=BIGINT,
    segment=TEXT,
    risk_group=TEXT,
    metric=TEXT,
    value=DOUBLE,
)
LEVEL_COUNTS_SCHEMA = schema(month=TEXT, dimension=TEXT, level=TEXT, row_count=BIGINT)
