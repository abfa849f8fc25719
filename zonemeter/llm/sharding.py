"""Uniform random shuffle of a table into shards of exact sizes, using only DataFrame functions.

Under a uniform permutation, the row counts sent from each partition to each shard follow the multivariate
hypergeometric distribution, so this communication matrix is sampled first. Each partition then permutes its
rows locally and splits them according to its row of the matrix. After a single exchange, each shard
permutes the rows it received (Gustedt, "Efficient sampling of random permutations", 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from zonemeter.llm.storage import stored
from zonemeter.llm.tasks import count_parts, get_shuffle_partitions
from zonemeter.plans.joins import broadcast_if_small
from zonemeter.plans.lineage import with_columns_evaluated_once, materialize
from zonemeter.plans.search import with_upper_bound_index

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33

_SPLITS_PER_STAGE = 8
_CELLS_PER_TASK = 8


def _hash_to_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12).cast("double") + 0.5) / float(
        1 << 52
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` appear in ``draws`` draws from ``population`` without replacement.

    Uses the Gumbel-max trick, which needs only the ratios of consecutive probabilities. Outcomes so far from
    the mean that their probability is negligible in double precision are skipped.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    max_deviation = 10 * sqrt(mean) + 40
    lower = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper = least(draws, successes, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best_score: Column, outcome: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            outcome.alias("outcome"),
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        score = acc["log_weight"] - log(-log(_hash_to_uniform(key, outcome)))
        log_numerator = log((successes - outcome).cast("double") * (draws - outcome))
        log_denominator = log(
            (outcome + 1).cast("double")
            * (population - successes - draws + outcome + 1)
        )
        argmax = when(score > acc["best"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + log_numerator - log_denominator,
            greatest(score, acc["best"]),
            argmax,
        )

    return aggregate(
        sequence(lower, upper),
        make_state(lit(0.0), lit(float("-inf")), lower),
        update_state,
    )["outcome"]


def _multivariate_hypergeometric(quotas: Column, draws: Column, key: Column) -> Column:
    """Sample ``draws`` items without replacement from the pooled ``quotas`` and return the count drawn from each."""

    def sample_quota(acc: Column, quota: Column) -> Column:
        remaining = _array_sum(F.slice(quotas, size(acc) + 1, size(quotas)))
        params = struct(
            remaining.alias("population"), (draws - _array_sum(acc)).alias("draws")
        )
        sample_key = xxhash64(key, size(acc))
        sample = transform(
            array(params),
            lambda p: hypergeometric(quota, p["population"], p["draws"], sample_key),
        )
        return concat(acc, sample)

    return aggregate(quotas, array().cast("array<long>"), sample_quota)


def _bisect_nodes(nodes: DataFrame, key: Column) -> DataFrame:
    """Split each node's ``sources`` in half and randomly divide its ``quotas`` between the two children."""
    midpoint = ceil(size("sources") / 2).cast("int")
    left = F.slice("sources", 1, midpoint)
    right = F.slice("sources", midpoint + 1, midpoint)
    node_key = xxhash64(key, col("sources")[0]["source"])
    sampled = with_columns_evaluated_once(
        nodes,
        taken=_multivariate_hypergeometric(
            col("quotas"), _array_sum(left["rows"]), node_key
        ),
    )
    children = array(
        struct(left.alias("sources"), col("taken").alias("quotas")),
        struct(
            right.alias("sources"),
            zip_with("quotas", "taken", lambda quota, taken: quota - taken).alias(
                "quotas"
            ),
        ),
    )
    return sampled.select(inline(children)).filter(size("sources") > 0)


def communication_matrix(
    partition_counts: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Sample the per-shard row counts (``quotas``) for each ``source`` partition, given its number of ``rows``.

    Sources are bisected until each node holds one, so the matrix is sampled in parallel and stays distributed.
    Only the list of sources, which has one entry per task, is collected into a single row.
    """
    shard_ids = sequence(lit(0), lit(num_shards - 1))
    total = col("total")
    shard_sizes = transform(
        shard_ids,
        lambda shard: expr(f"total div {num_shards}")
        + (shard < total % num_shards).cast("long"),
    )
    sorted_sources = array_sort(collect_list(struct("source", "rows")))
    root = partition_counts.agg(
        sorted_sources.alias("sources"), F.sum("rows").alias("total")
    )
    nodes = root.filter(total > 0).select("sources", shard_sizes.alias("quotas"))
    for depth in range(max(partition_counts.count() - 1, 0).bit_length()):
        if depth and depth % _SPLITS_PER_STAGE == 0:
            nodes = materialize(nodes).repartition(
                get_shuffle_partitions(nodes), col("sources")[0]["source"]
            )
        nodes = _bisect_nodes(nodes, xxhash64(lit(seed), lit("matrix"), lit(depth)))
    return nodes.select(col("sources")[0]["source"].alias("source"), "quotas")


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``source`` partition and a random ``rank`` in it, persisted to keep both stable."""
    sort_key = xxhash64(lit(seed), lit("source"), monotonically_increasing_id())
    shuffled = df.select(
        struct("*").alias("row"), sort_key.alias("lot")
    ).sortWithinPartitions("lot")
    numbered = stored(
        shuffled.select("row", monotonically_increasing_id().alias("number"))
    )
    return numbered.select(
        "row",
        shiftright("number", _ROW_BITS).alias("source"),
        (col("number") % (1 << _ROW_BITS)).alias("rank"),
    )


def _with_slots(sharded: DataFrame, num_cells: int, seed: int) -> DataFrame:
    """Number each shard's rows in random order, sorting each range bucket (``cell``) of the sort key separately."""
    sort_key = _hash_to_uniform(lit(seed), lit("shard"), col("source"), col("rank"))
    bucketed = sharded.withColumn("lot", sort_key).withColumn(
        "cell", floor(col("lot") * num_cells)
    )
    cell_start = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - col(
        "count"
    )
    offsets = materialize(
        bucketed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", cell_start.alias("start"))
    )
    local_index = (
        row_number().over(
            Window.partitionBy("shard", "cell").orderBy("lot", "source", "rank")
        )
        - 1
    )
    return bucketed.join(broadcast_if_small(offsets), ["shard", "cell"]).withColumn(
        "slot", col("start") + local_index
    )


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one, with larger shards first, and all such assignments are equally likely.
    Assignment ignores row contents, so nulls, long texts and duplicate rows need no special handling and
    cause no skew. Existing ``shard`` or ``slot`` columns are replaced, and empty input gives empty output.
    The result is deterministic for the same seed, input partitioning and row order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted = _permute_within_partitions(df.drop("shard", "slot"), seed)
    partition_counts = materialize(
        permuted.groupBy("source").agg(F.count("*").alias("rows"))
    )
    end_offsets = transform(
        "quotas", lambda _, shard: _array_sum(F.slice("quotas", 1, shard + 1))
    )
    matrix = materialize(
        communication_matrix(partition_counts, num_shards, seed).select(
            "source", end_offsets.alias("ends")
        )
    )
    sharded = with_upper_bound_index(
        permuted.join(broadcast_if_small(matrix), "source"),
        "shard",
        col("rank"),
        col("ends"),
        num_shards,
    )
    num_cells = count_parts(
        _CELLS_PER_TASK * max(partition_counts.count(), get_shuffle_partitions(df)),
        num_shards,
    )
    return _with_slots(sharded, num_cells, seed).select(
        "row.*", col("shard").cast("int"), "slot"
    )
