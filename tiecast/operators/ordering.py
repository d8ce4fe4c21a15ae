"""Skew-resistant ranking, running totals and ordered lists.

A plain window function sends all rows of a key to one task. These operators range-partition the
rows by sort order, scan each partition independently, and combine the results using one summary
row per key and partition. Key columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tiecast.functions.numeric import alias_columns, integer_divide
from tiecast.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum array length per key; longer lists are split into parts.
PART_SIZE = 65_536


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first `k` rows per key, numbered by `rank`.

    Spark also applies the limit before the shuffle, so a hot key sends only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, **value_cols: Column
) -> DataFrame:
    """Add each value's inclusive running sum, and its per-key total as `<name>_total`."""
    return _prefix_scan(
        df,
        keys,
        order,
        value_cols,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def add_running_maxima(
    df: DataFrame, keys: Sequence[str], order: Order, **value_cols: Column
) -> DataFrame:
    """Add each value's inclusive running maximum, ignoring nulls."""
    scanned = _prefix_scan(df, keys, order, value_cols, F.max, greatest)
    return scanned.drop(*(f"{name}_total" for name in value_cols))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per key, and the key's row count as `<name>_total`."""
    return add_running_totals(df, keys, order, **{name: lit(1)})


def add_global_row_numbers(df: DataFrame, order: Order) -> DataFrame:
    """Add global row numbers, like `add_row_numbers` without keys, using a single shuffle.

    Rows are numbered within the range partition that sorts them. The input partition ID breaks
    ties, so even identical rows can be spread across several partitions.
    """
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    # One row per range partition.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.min("_id").alias("first"), count("*").alias("n"))
        .selectExpr(
            "_range",
            "sum(n) OVER (ORDER BY _range) - n - first + 1 AS _offset",
            "sum(n) OVER () AS rank_total",
        )
    )
    with_offsets = partitioned.join(broadcast(materialize(offsets)), "_range")
    return with_offsets.selectExpr(*df.columns, "_id + _offset AS rank", "rank_total")


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_cols: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if not keys:
        with_key = df.withColumn("_all", lit(0))
        return _prefix_scan(
            with_key, ["_all"], order, value_cols, aggregate, combine
        ).drop("_all")
    # Range bounds are sampled, so materialize to ensure both reads see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).select(
            "*", *alias_columns(value_cols), spark_partition_id().alias("_range")
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_summaries = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(aggregate(name).alias(name) for name in value_cols))
        .select(
            *keys,
            "_range",
            count("*").over(Window.partitionBy(*keys)).alias("_n_ranges"),
            *(
                aggregate(name).over(preceding_window).alias(f"_{name}_before")
                for name in value_cols
            ),
            *(
                aggregate(name).over(Window.partitionBy(*keys)).alias(f"_{name}_total")
                for name in value_cols
            ),
        )
        .filter("_n_ranges > 1")
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {}
    for name in value_cols:
        output_cols[name] = combine(
            aggregate(name).over(running_window), col(f"_{name}_before")
        )
        output_cols[f"{name}_total"] = coalesce(
            f"_{name}_total", aggregate(name).over(total_window)
        )
    # Only a partition's first and last keys can span partitions, so the broadcast holds at most
    # two rows per partition.
    joined = partitioned.join(broadcast(partition_summaries), [*keys, "_range"], "left")
    return joined.select(*df.columns, *alias_columns(output_cols))


def explode_range(
    df: DataFrame, limit: Column, name: str, step: int = PART_SIZE
) -> DataFrame:
    """Repeat each row with column `name` from 1 to `limit`, spreading long ranges across tasks."""
    first, last = col("_first"), col("_last")
    chunks = (
        df.withColumn("_last", limit.cast("long"))
        .filter(last >= 1)
        .withColumn("_first", explode(sequence(lit(1), last, lit(step))))
    )
    indices = sequence(first, least(first + (step - 1), last))
    return chunks.repartition(*chunks.columns).select(
        *df.columns, explode(indices).alias(name)
    )


def split_into_parts(
    df: DataFrame, key: str, order: Order, part_size: int = PART_SIZE
) -> DataFrame:
    """Add `part` and `n_parts` to split each key's ordered rows into chunks of `part_size`.

    Only keys with more than `part_size` rows are sorted. `df` is read more than once.
    """
    hot_keys = df.groupBy(key).count().filter(col("count") > part_size).select(key)
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if hot_keys.isEmpty():
        return df.withColumns(single_part_cols)
    hot_keys = materialize(hot_keys)
    multipart_rows = add_row_numbers(
        df.join(hot_keys, key, "left_semi"), [key], order, "_place"
    ).select(
        *df.columns,
        integer_divide(col("_place") - 1, part_size).alias("part"),
        integer_divide(col("_place_total") + (part_size - 1), part_size).alias(
            "n_parts"
        ),
    )
    return (
        df.join(hot_keys, key, "left_anti")
        .withColumns(single_part_cols)
        .unionByName(multipart_rows)
    )


def concat_parts(parts: DataFrame, key: str, array_col: str) -> DataFrame:
    """Concatenate each key's parts into one array, for output formats that need one row per key."""
    sorted_parts = array_sort(collect_list(struct("part", array_col)))
    concatenated = (
        parts.filter("n_parts > 1")
        .groupBy(key)
        .agg(flatten(sorted_parts[array_col]).alias(array_col))
    )
    return parts.filter("n_parts = 1").select(key, array_col).unionByName(concatenated)
