"""Output tables of the monthly jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from domainsieve.sources import schemas
from domainsieve.sources.csv_files import MonthlyCsv
from domainsieve.sources.tables import MonthTable


class Outputs:
    """Output tables and the CSV export under one directory. ``tables`` maps each subdirectory name to its table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        single_file: bool = True,
    ):
        self.folder = folder
        self.tables: dict[str, MonthTable] = {}

        def register_table(
            name: str, schema: StructType, *outer_partition_cols: str
        ) -> MonthTable:
            self.tables[name] = MonthTable(
                spark,
                f"{folder}/{name}",
                schema,
                file_format,
                (*outer_partition_cols, "month"),
            )
            return self.tables[name]

        self.method_matches = register_table(
            "method_matches", schemas.METHOD_MATCHES_SCHEMA, "method"
        )
        self.visits = register_table("segment_visits", schemas.SEGMENT_VISITS_SCHEMA)
        self.backtest = register_table("domain_backtest", schemas.BACKTEST_SCHEMA)
        self.sized = register_table("sized_domains", schemas.SIZED_SCHEMA)
        self.graded = register_table("graded_domains", schemas.GRADED_SCHEMA)
        self.report = register_table(
            "validation_report", schemas.REPORT_SCHEMA, "section"
        )
        self.box_stats = register_table("box_stats", schemas.BOX_STATS_SCHEMA)
        self.swarm_points = register_table("swarm_points", schemas.SWARM_POINTS_SCHEMA)
        self.level_counts = register_table("level_counts", schemas.LEVEL_COUNTS_SCHEMA)
        self.export = MonthlyCsv(
            spark,
            f"{folder}/graded_domains_csv",
            schemas.GRADED_EXPORT_SCHEMA,
            single_file,
        )
