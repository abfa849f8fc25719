"""Job that computes the built-up area of each zone from a delivery and reports unusable records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from zonemeter import defaults
from zonemeter.functions.footprints import meets_confidence_threshold
from zonemeter.jobs.notices import SKIPPED_FILES_TABLE, warn_about_skipped_files
from zonemeter.operators.built_cover import built_cover
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.delimited import ParsedFiles
from zonemeter.sources.table_folder import TableFolder

BUILT_COVER_TABLE = "built_cover"
OUTLINE_QUALITY_TABLE = "outline_quality"


def measure_built_cover(
    delivery: ParsedFiles,
    zones: DataFrame,
    output: TableFolder,
    confidence_min: float = defaults.CONFIDENCE_MIN,
) -> DataFrame:
    """Write and return ``built_cover`` for the delivered outlines that meet the confidence threshold.

    Also write ``set_aside``, which lists the files missing a required column, and ``outline_quality``, which counts
    the records (``n_lines``) and those without a parseable outline (``n_unreadable``) in every other non-empty file.
    """
    outlines = materialize(delivery.rows)
    is_readable = col("is_readable")
    tables = {
        BUILT_COVER_TABLE: built_cover(
            outlines.filter(is_readable & meets_confidence_threshold(confidence_min)),
            zones,
        ),
        OUTLINE_QUALITY_TABLE: outlines.groupBy("file_name").agg(
            count("*").alias("n_lines"), count_if(~is_readable).alias("n_unreadable")
        ),
        SKIPPED_FILES_TABLE: delivery.set_aside,
    }
    with output.commit() as commit:
        run_concurrently(
            output.spark,
            (partial(commit.replace, name, df) for name, df in tables.items()),
        )
    warn_about_skipped_files(delivery)
    return output.read(BUILT_COVER_TABLE)
