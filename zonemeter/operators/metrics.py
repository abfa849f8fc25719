"""Parse and aggregate the messages cache proxies post to the collector. All but the last two operators support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring_index,
    unix_micros,
    when,
    window,
)

from zonemeter.functions.json_values import (
    as_string,
    extract_json_object,
    parse_json_document,
)
from zonemeter.functions.numeric import floor_to_multiple
from zonemeter.functions.outcomes import (
    ERROR,
    collector_counters,
    has_outcome,
    hit_and_miss_counts,
    hit_rate,
    mean_latencies,
    outcome,
)
from zonemeter.functions.text import finite_number
from zonemeter.functions.times import MINUTE, iso_text, period_start
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import with_columns_evaluated_once

STATUS_ACCEPTED = "ok"

_MESSAGE_FIELDS = {"evento": "variant", "datos": "struct<key:variant,t_res:variant>"}

# Fast path for the exact format proxies emit. Splitting the body on quotes is several times faster than JSON parsing.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_NUMBER_PATTERN = r"(?:0|[1-9]\d{0,9})(?:\.\d{1,20})?(?:e-\d\d)?"
_FAST_PATH_BODY_PATTERN = rf'\A\{{"evento": {_SIMPLE_STRING_PATTERN}, "datos": \{{"key": {_SIMPLE_STRING_PATTERN}, "t_res": {_SIMPLE_NUMBER_PATTERN}\}}\}}\z'


def _extract_quoted_string(body: Column, position: int) -> Column:
    return substring_index(substring_index(body, '"', 2 * position), '"', -1)


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` and, for accepted messages, extract ``evento``, ``cache_key`` and ``t_res`` from ``body``.

    A message must be a single JSON object (else ``bad_json``) with a string ``evento`` (else ``bad_evento``) and an
    object ``datos`` (else ``bad_datos``). In ``datos``, a missing key becomes an empty string and an invalid latency
    becomes null. ``t_res_text`` holds the raw latency, valid or not.
    """
    body = col("body")
    is_fast_path = col("is_usual")
    message = col("message")
    status = (
        when(is_fast_path, STATUS_ACCEPTED)
        .when(message.isNull(), "bad_json")
        .when(as_string(message["evento"]).isNull(), "bad_evento")
        .when(message["datos"].isNull(), "bad_datos")
        .otherwise(STATUS_ACCEPTED)
    )
    field_exprs = {
        "evento": (_extract_quoted_string(body, 2), as_string(message["evento"])),
        "cache_key": (
            _extract_quoted_string(body, 5),
            coalesce(as_string(col("message.datos.key")), lit("")),
        ),
        "t_res_text": (
            substring_index(substring_index(body, " ", -1), "}", 1),
            col("message.datos.t_res").try_cast("string"),
        ),
    }
    is_accepted = col("status") == STATUS_ACCEPTED
    fields = {
        name: when(is_fast_path, fast_expr).when(is_accepted, json_expr)
        for name, (fast_expr, json_expr) in field_exprs.items()
    }
    parsed = (
        messages.withColumn("is_usual", body.rlike(_FAST_PATH_BODY_PATTERN))
        .withColumn(
            "message",
            when(~is_fast_path, parse_json_document(messages.sparkSession, body)),
        )
        .withColumn("message", extract_json_object(message, body, _MESSAGE_FIELDS))
    )
    raw_latency = col("t_res_text")
    latency = when(is_fast_path, raw_latency.try_cast("double")).otherwise(
        finite_number(raw_latency)
    )
    flattened = (
        with_columns_evaluated_once(parsed, status=status)
        .withColumns(fields)
        .withColumn("t_res", latency)
    )
    return flattened.drop("is_usual", "message")


def accepted(flattened: DataFrame) -> DataFrame:
    return flattened.filter(col("status") == STATUS_ACCEPTED)


def get_rejected_messages(flattened: DataFrame) -> DataFrame:
    """Return the messages excluded from the log, with their raw body and rejection reason."""
    return flattened.filter(col("status") != STATUS_ACCEPTED).select(
        "message_id", "received_at", "status", "body"
    )


def log_lines(flattened: DataFrame) -> DataFrame:
    """Convert each accepted message to a log line, using ``received_at`` as its timestamp."""
    return accepted(flattened).select(
        iso_text(col("received_at")).alias("ts_text"),
        "evento",
        "cache_key",
        col("t_res_text").alias("t_res"),
    )


def _parse_events(messages: DataFrame) -> DataFrame:
    flattened = accepted(flatten_messages(messages))
    return flattened.withColumns(
        {"outcome": outcome(col("evento")), "latency": col("t_res")}
    )


def compute_message_counters(messages: DataFrame) -> DataFrame:
    """Aggregate all accepted messages into a single row of collector counters."""
    return _parse_events(messages).agg(*collector_counters())


def compute_minute_metrics(messages: DataFrame) -> DataFrame:
    """Compute message counts, hit rate and mean latencies for each clock minute with an accepted message."""
    return (
        _parse_events(messages)
        .groupBy(period_start(col("received_at"), MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n_messages"),
            *hit_and_miss_counts(),
            count_if(has_outcome(ERROR)).alias("errors"),
            *mean_latencies(),
        )
        .withColumn("hit_rate", hit_rate())
        .select(
            "minute_start",
            "n_messages",
            "hits",
            "misses",
            "errors",
            "hit_rate",
            "avg_hit_time",
            "avg_miss_time",
        )
    )


def compute_error_windows(
    messages: DataFrame, length_seconds: int = 60, slide_seconds: int = 20
) -> DataFrame:
    """Compute the message count, error count and ``error_share`` for each sliding window."""
    n_messages = count("*")
    n_errors = count_if(has_outcome(ERROR))
    return (
        _parse_events(messages)
        .groupBy(
            window(
                "received_at", f"{length_seconds} seconds", f"{slide_seconds} seconds"
            )
        )
        .agg(
            n_messages.alias("n_messages"),
            n_errors.alias("n_errors"),
            (n_errors / n_messages).alias("error_share"),
        )
        .select(
            col("window.start").alias("window_start"),
            "n_messages",
            "n_errors",
            "error_share",
        )
    )


def aggregate_key_reports(messages: DataFrame, wait_micros: int) -> DataFrame:
    """Return the ``first`` and ``last`` report time per cache key and ``slot``, a time bucket of ``wait_micros``."""
    by_slot = messages.groupBy(
        "cache_key", floor_to_multiple(col("at"), wait_micros).alias("slot")
    )
    return by_slot.agg(F.min("at").alias("first"), F.max("at").alias("last"))


def with_reported_flag(
    requests: DataFrame, key_reports: DataFrame, wait_micros: int
) -> DataFrame:
    """Add ``reported``: whether the request's key was reported between ``arrived_at`` and ``wait_micros`` later.

    That interval covers the rest of one slot and the start of the next, so only two timestamps need checking,
    regardless of how many messages a hot key has.
    """
    slot = col("slot")
    null_long = lit(None).cast("long")
    for_current_slot = struct(slot, col("last"), null_long.alias("next"))
    for_previous_slot = struct(
        (slot - wait_micros).alias("slot"),
        null_long.alias("last"),
        col("first").alias("next"),
    )
    report_times = (
        key_reports.select(
            "cache_key", inline(array(for_current_slot, for_previous_slot))
        )
        .groupBy("cache_key", "slot")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
    arrival_micros = unix_micros("arrived_at")
    is_reported = (col("last") >= arrival_micros) | (
        col("next") <= arrival_micros + wait_micros
    )
    return lookup(
        requests.withColumn("slot", floor_to_multiple(arrival_micros, wait_micros)),
        report_times,
        ["cache_key", "slot"],
        "left",
    ).select(*requests.columns, coalesce(is_reported, lit(False)).alias("reported"))
