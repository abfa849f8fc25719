"""Jobs that ingest raw CSV files into the Parquet tables of a data directory. Existing tables are never overwritten.

Files missing a required column are listed in that directory's ``set_aside_deliveries`` and ``set_aside_logs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from zonemeter.jobs.notices import report_skipped_files
from zonemeter.sources.deliveries import read_delivery
from zonemeter.sources.log_folder import LogFolder
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import SCHEMAS, read_table, table_path


def import_table(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Conform a DataFrame to the schema of a known table, write it, and return the written table."""
    df.to(StructType.fromDDL(SCHEMAS[table])).write.parquet(table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def import_buildings(
    spark: SparkSession, delivery_path: str, data_dir: str
) -> DataFrame:
    """Write ``buildings`` from delivered files, with a surrogate key and the source file name as ``tile``."""
    delivery = read_delivery(spark, delivery_path)
    report_skipped_files(delivery, TableFolder(spark, data_dir), "set_aside_deliveries")
    buildings = delivery.rows.withColumns(
        {"building_id": monotonically_increasing_id(), "tile": col("file_name")}
    )
    return import_table(buildings, data_dir, "buildings")


def import_logs(logs: LogFolder, data_dir: str) -> DataFrame:
    """Write ``event_log`` from a log folder, adding a ``line_id`` that order-dependent analyses use as a tiebreaker."""
    parsed_logs = logs.scan_logs()
    report_skipped_files(
        parsed_logs, TableFolder(logs.spark, data_dir), "set_aside_logs"
    )
    return import_table(
        parsed_logs.rows.withColumn("line_id", monotonically_increasing_id()),
        data_dir,
        "event_log",
    )
