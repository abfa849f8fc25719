import math
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import get_physical_plan, table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents
from zonemeter.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
)


def collect_samples(spark, num_samples, *distribution_params):
    sample_col = hypergeometric(
        *(lit(param).cast("long") for param in distribution_params), col("id")
    )
    return np.array(
        collect_sorted_rows(spark.range(num_samples).select(sample_col.alias("drawn")))
    )[:, 0]


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = (
        np.bincount(collect_samples(spark, 8000, 6, 10, 7), minlength=7) / 8000
    )
    expected_pmf = [
        math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7) for k in range(7)
    ]
    assert frequencies == pytest.approx(expected_pmf, abs=0.02)
    assert not frequencies[:3].any()


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = collect_samples(spark, 300, 10**11, 10**12, 10_000)
    assert (samples.mean(), samples.std()) == pytest.approx((1000, 30), abs=6)


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    sizes = {source * 3: 1 + source % 11 for source in range(300)}
    matrix = dict(
        collect_sorted_rows(
            communication_matrix(
                table(spark, "source long, rows long", sizes.items()), 4, seed=1
            )
        )
    )
    assert {source: sum(quotas) for source, quotas in matrix.items()} == sizes
    assert np.sum(list(matrix.values()), axis=0).tolist() == [
        len(range(k, sum(sizes.values()), 4)) for k in range(4)
    ]
    assert np.min(list(matrix.values())) == 0


def test_shuffle_is_uniform_balanced_and_deterministic(spark):
    df = spark.range(6002, numPartitions=3)
    shuffled_df = shuffle_into_shards(df, 4)
    assert "Python" not in get_physical_plan(
        shuffled_df
    ) and "Arrow" not in get_physical_plan(shuffled_df)
    actual = collect_sorted_rows(shuffled_df)
    ids, shards, slots = np.array(actual).T
    assert ids.tolist() == list(range(6002))
    for shard, size in enumerate([1501, 1501, 1500, 1500]):
        assert sorted(slots[shards == shard]) == list(range(size))
    assert np.abs(np.corrcoef([ids, ids % 2000, shards, slots])[:2, 2:]).max() < 0.05
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(0.25, abs=0.03)
    assert (
        collect_sorted_rows(shuffle_into_shards(df, 4))
        == actual
        != collect_sorted_rows(shuffle_into_shards(df, 4, seed=1))
    )


def test_row_triple_arrangements_are_distributed_like_reference_shuffle(spark):
    def chi_squared(shards, slots):
        # Each triple is two adjacent rows from the first partition and one row from the second.
        triples = np.column_stack(
            [
                np.arange(0, 24_000, 2),
                np.arange(1, 24_000, 2),
                np.arange(24_000, 36_000),
            ]
        )
        observed = Counter(
            zip(
                map(tuple, shards[triples]),
                map(tuple, np.argsort(slots[triples])),
                strict=True,
            )
        )
        arrangements = list(
            product(product(range(2), repeat=3), permutations(range(3)))
        )
        return sum(
            (observed[arrangement] - 250) ** 2 / 250 for arrangement in arrangements
        )

    _, shards, slots = np.array(
        collect_sorted_rows(
            shuffle_into_shards(spark.range(48_000, numPartitions=2), 2)
        )
    ).T
    reference = np.divmod(np.random.default_rng(0).permutation(48_000), 24_000)
    # 82.7 is the chi-squared critical value for 47 degrees of freedom at p = 0.001.
    assert max(chi_squared(shards, slots), chi_squared(*reference)) < 82.7


def test_edge_case_and_duplicate_rows_get_unique_positions(spark):
    docs_df = documents(
        spark,
        make_edge_case_documents(0) + [(7, "copy")] * 5,
        "row",
        "source",
        "rank",
        "shard",
        "lot",
    )
    shuffled_df = shuffle_into_shards(docs_df, 20)
    assert_rows(
        shuffled_df.drop("shard", "slot"), collect_sorted_rows(docs_df.drop("shard"))
    )
    assert Counter(collect_sorted_rows(shuffled_df.select("shard", "slot"))) == {
        (shard, 0): 1 for shard in range(16)
    }


def test_empty_input_returns_no_rows(spark):
    assert_rows(shuffle_into_shards(documents(spark, []), 8), [])
