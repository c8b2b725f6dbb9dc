"""Where results go: catalog tables, views and partitioned history tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


@dataclass(frozen=True)
class Targets:
    """Names of a run's outputs inside one namespace of the session catalog."""

    namespace: str = "ai_monitoring"
    metrics_table: str = "model_monitoring_metrics"
    detail_table: str = "model_monitoring_feature_detail"
    summary_view: str = "vw_model_monitoring_summary"
    feature_drift_view: str = "vw_model_monitoring_feature_drift"
    latest_view: str = "vw_model_monitoring_latest"
    fmt: str = DEFAULT_FORMAT

    def _q(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    @property
    def metrics(self) -> str:
        return self._q(self.metrics_table)

    @property
    def detail(self) -> str:
        return self._q(self.detail_table)

    def view(self, name: str) -> str:
        return self._q(name)


def ensure_schema(spark: SparkSession, namespace: str) -> None:
    """Create the output namespace if it is missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage folder of an existing catalog table, or None when there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def fresh_location(spark: SparkSession, table: str) -> str:
    """A new folder for ``table`` under the warehouse, never one that already holds data."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    namespace, _, name = table.rpartition(".")
    return f"{warehouse}/{namespace or 'default'}.db/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Replace ``table`` with the rows of ``df``.

    A table this catalog already knows keeps its folder; a new table gets a fresh
    folder, so files left by another session are never overwritten.
    """
    spark = df.sparkSession
    location = table_location(spark, table) or fresh_location(spark, table)
    writer = df.write.format(fmt).mode("overwrite").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def create_views(spark: SparkSession, targets: Targets) -> None:
    """The three stored views over the two output tables.

    * summary: every metrics row, newest period first;
    * feature drift: every detail row, newest period first, then highest PSI;
    * latest: each model's row for its newest period.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {targets.view(targets.summary_view)} AS "
              f"SELECT * FROM {targets.metrics} ORDER BY metric_time DESC")
    spark.sql(f"CREATE OR REPLACE VIEW {targets.view(targets.feature_drift_view)} AS "
              f"SELECT * FROM {targets.detail} ORDER BY metric_time DESC, psi DESC")
    spark.sql(
        f"CREATE OR REPLACE VIEW {targets.view(targets.latest_view)} AS "
        f"SELECT * EXCEPT (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY model_name ORDER BY metric_time DESC) AS _rn FROM {targets.metrics}) WHERE _rn = 1")


def write_alerts(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the alert table a notifier reads, and return the stored rows."""
    write_table(df, table, fmt)
    return df.sparkSession.table(table)
