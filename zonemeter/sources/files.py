"""Hadoop FileSystem helpers for operations that Spark's readers do not expose."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Matches the folder entries that Spark does not treat as hidden.
VISIBLE_FILES_GLOB = "[^._]*"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters for readers that treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_partition_value(value: str) -> str:
    """Escape a value the way Spark does in partition folder names."""
    return re.sub(
        r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value,
    )


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch the listing as a single string to avoid a Py4J call per entry.
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return len(file_system.globStatus(hadoop_path) or ())


def input_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file in a scan, including zero-byte files."""
    spark = scan.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toVector()
    )
    paths_rdd = spark._jsc.sc().parallelize(
        paths, spark.sparkContext.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    ).toDF("path")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at two tasks per core instead of one per path, unless already configured."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file. Fail without overwriting if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_at_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file atomically by renaming a temporary file. Return False if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    create(spark, temp_path, text)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return not file_system.exists(hadoop_path) and file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    )
