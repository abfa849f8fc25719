"""Build and parse experiment log names: ``{distribution}_{policy}_{memory}[_{rerun}].csv``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    position,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    upper,
    when,
)

# The log that the collector is currently writing, and the file extension of all logs.
LIVE_LOG_STEM = "registro_metricas"
LOG_SUFFIX = ".csv"
LIVE_LOG = LIVE_LOG_STEM + LOG_SUFFIX

# File name of the experiment summary, which is published alongside the logs.
SUMMARY_FILE = "resumen_experimentos.csv"

# Eviction policy prefix that is omitted from experiment names.
POLICY_PREFIX = "allkeys-"

FACTORS = ("distribution", "policy", "memory")


def build_experiment_name(
    distribution: Column, eviction_policy: Column, memory: Column
) -> Column:
    """Build the experiment name for a combination of factors, such as ``zipf_lru_50mb``."""
    return concat_ws(
        "_",
        distribution,
        regexp_replace(eviction_policy, f"^{POLICY_PREFIX}", ""),
        memory,
    )


def build_experiment_file_name(
    distribution: str, eviction_policy: str, memory: str
) -> str:
    """Build the file name for a combination of factors, such as ``zipf_lru_50mb.csv``."""
    return f"{distribution}_{eviction_policy.removeprefix(POLICY_PREFIX)}_{memory}{LOG_SUFFIX}"


def name_problem(file_name: Column) -> Column:
    """Return why a file is not an experiment log (``not_csv``, ``live_log`` or ``bad_name``), or null if it is one."""
    return (
        when(~file_name.endswith(LOG_SUFFIX), "not_csv")
        .when(file_name.contains(LIVE_LOG_STEM), "live_log")
        .when(
            substring_index(file_name, "_", len(FACTORS) - 1) == file_name, "bad_name"
        )
    )


def is_experiment(file_name: Column) -> Column:
    return name_problem(file_name).isNull()


def experiment_name(file_name: Column) -> Column:
    """Strip the extension from an experiment's file name. Slicing bytes avoids counting characters on every row."""
    stem_bytes = octet_length(file_name) - len(LOG_SUFFIX)
    return substr(file_name.cast("binary"), lit(1), stem_bytes).cast("string")


def to_log_file_name(experiment: Column) -> Column:
    """Return an experiment's file name. Reports use it as a tiebreaker, and it can sort differently from the stem."""
    return concat(experiment, lit(LOG_SUFFIX))


def parse_factors(experiment: Column) -> dict[str, Column]:
    """Parse the three ``FACTORS`` from an experiment name. Extra segments identify reruns and are ignored."""
    segments = split(experiment, "_")
    return {factor: get(segments, index) for index, factor in enumerate(FACTORS)}


def parse_distribution(name: Column) -> Column:
    """Extract the first factor from an experiment or file name. Cheaper than ``parse_factors``."""
    return substring_index(name, "_", 1)


def level_rank(level: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a factor level in ``levels``, or null if it is not listed."""
    return nullif(array_position(lit(list(levels)), level), lit(0)).cast("int")


def memory_label(memory: Column) -> Column:
    """Format a memory size for display, such as ``25mb`` as ``25 MB``."""
    return upper(regexp_replace(memory, r"^(\d+)", "$1 "))


def parse_memory_bytes(memory: Column) -> Column:
    """Parse a size such as ``25mb`` or ``1GB`` into bytes using 1024-based units, or null if it is malformed."""
    number, unit = (
        regexp_extract(lower(memory), r"\A(\d{1,9})([kmg])b\z", group)
        for group in (1, 2)
    )
    return number.try_cast("long") * F.pow(lit(1024), position(unit, lit("kmg"))).cast(
        "long"
    )
