from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.builders import table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA
from zonemeter.llm.floods import collapse_hot_keys


def test_hot_key_duplicates_are_collapsed_then_expanded_with_index_across_partitions(
    spark,
):
    duplicate_counts = {(1, "a"): 2500, (None, None): 11, (1, "b"): 2}
    other_rows = [(1, "c"), (None, "d"), (2, "a"), (2, "a")]
    collapsed = collapse_hot_keys(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*Counter(duplicate_counts).elements(), *other_rows],
        ),
        "doc_id",
        most_rows=10,
    )
    assert_rows(
        collapsed.rows,
        [(*row, count) for row, count in duplicate_counts.items()]
        + [(*row, 1) for row in other_rows],
    )
    expanded_df = collapsed.unfold(collapsed.rows)
    indexed_rows = [
        (*row, index)
        for row, count in duplicate_counts.items()
        for index in range(count)
    ]
    assert_rows(expanded_df, indexed_rows + [(*row, None) for row in other_rows])
    assert (
        max(
            Counter(
                collect_sorted_rows(expanded_df.select(spark_partition_id()))
            ).values()
        )
        < 1250
    )


def test_input_without_hot_keys_is_not_shuffled(spark):
    collapsed = collapse_hot_keys(spark.range(50), "id", most_rows=1)
    expanded_df = collapsed.unfold(collapsed.rows)
    assert "Exchange" not in expanded_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(expanded_df, [(row_id, None) for row_id in range(50)])
