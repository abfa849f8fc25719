"""Tests for column expressions against Python and NumPy results. The invalid inputs are synthetic test data."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import NAN, table
from tests.comparison import assert_rows
from zonemeter.functions import (
    experiments,
    histogram,
    keys,
    numeric,
    outcomes,
    text,
    times,
)
from zonemeter.plans.search import with_bucket_index


def check(spark, data_type, expression, expected: dict):
    df = table(
        spark, f"value {data_type}", [(value,) for value in expected]
    ).repartition(2)
    assert_rows(
        df.select("value", expression(col("value")).alias("result")), expected.items()
    )


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "0.5": 0.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "5.1e-05": 5.1e-05,
        "\t 2E3\xa0": 2000.0,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0,75",
        "0x1p3",
        "1e999",
        ".",
        "1 2",
        "١",
        None,
    ]
    check(spark, "string", text.finite_number, valid | dict.fromkeys(invalid))


def test_outcome_trims_unicode_whitespace_and_uppercases(spark):
    expected = {
        "hit": "HIT",
        "\tMiss ": "MISS",
        "error\xa0": "ERROR",
        " caché": "CACHÉ",
        " ": "",
        None: None,
    }
    check(spark, "string", outcomes.outcome, expected)


def test_parses_only_strict_iso_timestamps(spark):
    valid = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "1969-12-31T23:59:59.000001": datetime(1969, 12, 31, 23, 59, 59, 1),
    }
    out_of_range = [
        "2025-02-29T00:00:00",
        "2025-03-03T24:00:00",
        "2025-03-03T00:00:60",
        "2025-13-01T00:00:00",
    ]
    malformed = [
        "2025-03-03 00:00:00",
        "2025-03-03T1:00:00",
        "2025-03-03T00:00:00Z",
        "2025-03-03T00:00:00\n",
        None,
    ]
    invalid_fractions = ["2025-03-03T00:00:00.1234567", "2025-03-03T00:00:00."]
    check(
        spark,
        "string",
        times.parse_time,
        valid | dict.fromkeys(out_of_range + malformed + invalid_fractions),
    )


def test_timestamp_formatting_matches_python_isoformat(spark):
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-11-02T01:30:00.25",
        "1969-12-31T23:59:59.000001",
    ]
    expected = {
        value: datetime.fromisoformat(value).isoformat() for value in timestamps
    }
    check(
        spark, "string", lambda value: times.iso_text(times.parse_time(value)), expected
    )


def test_formats_thresholds_as_shortest_decimal(spark):
    values = [percent / 100 for percent in range(101)] + [
        70.0,
        -0.1,
        0.0005,
        0.6543,
        12345678.0,
    ]
    check(
        spark, "double", text.shortest_decimal, {value: repr(value) for value in values}
    )


def test_rounds_half_to_even(spark):
    check(
        spark,
        "double",
        numeric.rounded,
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, 3.14159: 3.14},
    )
    check(
        spark,
        "long",
        lambda hits: numeric.rounded_ratio(hits, lit(20000), 4),
        {1: 0.0, 3: 0.0002, 5: 0.0002},
    )


def test_fixed_point_formatting_rounds_near_ties_as_ties(spark):
    expected = {
        1.2: "1.20 ms",
        0.125 + 1e-12: "0.12 ms",
        0.135 - 1e-12: "0.14 ms",
        5000.1: "5000.10 ms",
    }
    check(
        spark,
        "double",
        lambda value: text.format_fixed_point(value, 2, " ms"),
        expected,
    )


def test_only_well_formed_keys_have_a_query_type(spark):
    well_formed = {
        "count:Z1:conf=0.0": "q1",
        "area: Ñu, sur :conf=-1.50": "q2",
        "density:Z1:conf=70.0": "q3",
        "compare:density:Z1:Z2:conf=0.5": "q4",
        "confidence_dist:Z1:bins=-3": "q5",
    }
    malformed = [
        "Count:Z1:conf=0.0",
        "count::conf=0.0",
        "count:Z1:conf=1",
        "count:Z1:conf=0.0\n",
        "q4:Z1:conf=0.0",
        None,
    ]
    expected = well_formed | dict.fromkeys(malformed)
    df = table(spark, "cache_key string", [(key,) for key in expected])
    assert_rows(df.withColumn("query_type", keys.key_query_type()), expected.items())


def test_validates_and_parses_experiment_file_names(spark):
    expected = {
        "zipf_lru_50mb_r1.csv": None,
        "__.csv": None,
        "zipf_lru_50mb.CSV": "not_csv",
        "old_registro_metricas_1.csv": "live_log",
        "trial_1.csv": "bad_name",
    }
    check(spark, "string", experiments.name_problem, expected)
    check(
        spark,
        "string",
        experiments.experiment_name,
        {"año_lru_1.csv.csv": "año_lru_1.csv"},
    )


@pytest.mark.parametrize("bins", [1, 3, 5, 7, 10, 30])
def test_buckets_match_numpy_histogram_at_bin_edges(spark, bins):
    scores = [step / 1000 for step in range(-2, 1003)] + [math.nextafter(0.6, 1)]
    df = table(spark, "score double", [(score,) for score in [*scores, NAN, None]])
    bucketed_df = with_bucket_index(
        df, "passed", col("score"), histogram.bucket_edges(bins)
    )
    expected_counts = np.histogram(scores, bins, (0, 1))[0].tolist()
    assert_rows(
        bucketed_df.filter(col("passed").between(1, bins)).groupBy("passed").count(),
        enumerate(expected_counts, 1),
    )
