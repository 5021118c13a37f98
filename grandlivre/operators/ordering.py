"""Skew-resistant sorting, ranking and running aggregates.

A window partitioned by account processes the largest account in a single task. Instead, rows are
range-partitioned into slices of similar size, regardless of group boundaries. Windows run within
each slice, and one summary row per slice carries the result over to the next.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from grandlivre.operators.joins import keyed_join
from grandlivre.session import shuffle_partitions
from grandlivre.workspace import materialize

_SLICE = "_slice"
_START = Window.unboundedPreceding
_FEW_PER_CORE = 4
_MIN_ROWS_PER_RANGE = 30_000
_MAX_ROWS_PER_RANGE = 500_000
_SAMPLED_PER_RANGE = 200


def partition_in_order(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows evenly, even with skewed values or exact duplicate rows.

    Ties are broken by row position. The local sort keeps positions deterministic on task retries.
    """
    locally_sorted = rows.sortWithinPartitions(*order, *rows.columns)
    indexed = locally_sorted.withColumn("_position", monotonically_increasing_id())

    # AQE coalesces partitions by compressed size, which would regroup duplicates. An explicit count
    # prevents that but can leave small partitions, so set it only when there are few per core.
    spark = rows.sparkSession
    count = shuffle_partitions(spark)
    count_args = (
        [count]
        if count <= _FEW_PER_CORE * spark.sparkContext.defaultParallelism
        else []
    )
    return indexed.repartitionByRange(*count_args, *order, "_position").drop(
        "_position"
    )


def document_order() -> Column:
    """Return the audit file's sort order: document number ascending, nulls last."""
    return asc_nulls_last("doc_number")


def partition_by_document(lines: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Range-partition lines by document number without sorting them first.

    Bounds are sampled from ``doc_number`` only; pass ``like`` to sample a cheaper DataFrame.
    A document is split, by deterministic row position, only if it fills several sampled ranges.
    """
    bounds = _sample_document_bounds(lines if like is None else like)
    doc_number = col("doc_number")
    sliced = _assign_slice_by_bounds(
        lines, doc_number, [bound for bound in bounds if bound is not None]
    )
    # The last range has no upper bound; it ends with the null document numbers.
    if skewed_keys := {
        bound: span for bound, span in Counter([*bounds, None]).items() if span > 1
    }:
        span = coalesce(
            *[when(doc_number.eqNullSafe(key), n) for key, n in skewed_keys.items()]
        )
        skewed = sliced.filter(span.isNotNull()).sortWithinPartitions(*lines.columns)
        salted = skewed.withColumn(
            _SLICE, col(_SLICE) + monotonically_increasing_id() % span
        )
        sliced = sliced.filter(span.isNull()).union(salted)
    return sliced.repartitionById(len(bounds) + 1, col(_SLICE).cast("int")).drop(_SLICE)


def sort_entries(lines: DataFrame) -> DataFrame:
    """Sort lines globally by ``document_order``."""
    return partition_by_document(lines).sortWithinPartitions(document_order())


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running sum of each value per group of ``keys``, including the current row."""

    def null_safe_add(carry_over: Column, local_sum: Column) -> Column:
        return coalesce(carry_over + local_sum, carry_over, local_sum)

    return _running_aggregate(
        rows, keys, order, values, F.sum, null_safe_add, last_row=Window.currentRow
    )


def running_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running maximum of each value per group of ``keys``, including the current row."""
    return _running_aggregate(
        rows, keys, order, values, F.max, greatest, last_row=Window.currentRow
    )


def preceding_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running maximum of each value per group of ``keys``, excluding the current row.

    For a value that increases with the sort order, this is the previous non-null value.
    """
    return _running_aggregate(rows, keys, order, values, F.max, greatest, last_row=-1)


def global_ranks(rows: DataFrame, key: str) -> DataFrame:
    """Sort all rows by ``key``, nulls last, adding ``dense_rank``, ``rank`` and ``row_number``.

    The result is ordered by ``row_number`` within and across partitions.
    """
    sliced = _assign_slices(rows, [asc_nulls_last(key)])
    local_window = Window.partitionBy(_SLICE).orderBy(asc_nulls_last(key))
    local_rank = rank().over(local_window)
    continued_rank = when(local_rank == 1, col("_continued_rank"))
    return (
        _one_task_per_slice(sliced)
        .join(broadcast(_rank_offsets(sliced, key)), _SLICE, "left")
        .select(
            *rows.columns,
            (col("_keys_before") + dense_rank().over(local_window)).alias("dense_rank"),
            coalesce(continued_rank, col("_rows_before") + local_rank).alias("rank"),
            (col("_rows_before") + row_number().over(local_window)).alias("row_number"),
        )
        .sortWithinPartitions("row_number")
    )


def _sample_document_bounds(lines: DataFrame) -> list[int | None]:
    """Estimate the upper bound of every range but the last, using a bounded sample per range."""
    spark = lines.sparkSession
    doc_numbers = lines.select("doc_number")
    num_ranges, num_rows = shuffle_partitions(spark), doc_numbers.count()
    if num_ranges > _FEW_PER_CORE * spark.sparkContext.defaultParallelism:
        num_ranges = min(num_ranges, 1 + num_rows // _MIN_ROWS_PER_RANGE)
    # A range must be small enough to sort in memory, and to read back as a single text file.
    num_ranges = max(num_ranges, 1 + num_rows // _MAX_ROWS_PER_RANGE)
    sample = doc_numbers.sample(
        min(1.0, _SAMPLED_PER_RANGE * num_ranges / max(num_rows, 1)), seed=0
    ).toArrow()
    keys = sample.sort_by("doc_number")["doc_number"]
    return [
        keys[len(keys) * i // num_ranges].as_py()
        for i in range(1, num_ranges)
        if len(keys)
    ]


def _assign_slice_by_bounds(
    rows: DataFrame, value: Column, bounds: Sequence[int]
) -> DataFrame:
    """Assign slice IDs by binary search over ``bounds``. Null values go to the last slice."""
    bounds_array = from_json(lit(str(list(bounds))), "array<long>")
    slice_id = col(_SLICE)
    rows = rows.withColumn(_SLICE, when(value.isNull(), len(bounds)).otherwise(0))
    for step in reversed([1 << bit for bit in range(len(bounds).bit_length())]):
        exceeds_bound = get(bounds_array, slice_id + (step - 1)) < value
        rows = rows.withColumn(
            _SLICE, slice_id + when(exceeds_bound, step).otherwise(0)
        )
    return rows


def _assign_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Assign slice IDs, materialized so that all consumers see the same sampled bounds."""
    return materialize(
        partition_in_order(rows, order).withColumn(_SLICE, spark_partition_id())
    )


def _one_task_per_slice(sliced: DataFrame) -> DataFrame:
    """Partition by slice ID, since a window's hash shuffle could put several slices in one task."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), _SLICE)


def _slice_window(slice_column: str, *keys: str) -> WindowSpec:
    """Build a window over one row per slice. A constant partition key avoids a Spark warning."""
    return Window.partitionBy(col(slice_column) >= 0, *keys).orderBy(slice_column)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    last_row: int,
) -> DataFrame:
    sliced = _assign_slices(rows, [*keys, *order])
    group_keys = [_SLICE, *keys]

    # Only a slice's last group can continue into the next slice, so broadcast one row per slice.
    last_groups = (
        sliced.groupBy(_SLICE)
        .agg(F.max(struct(*group_keys)).alias("last"))
        .select("last.*")
    )
    last_group_aggregates = (
        keyed_join(sliced, broadcast(last_groups), group_keys, "semi")
        .groupBy(col(_SLICE).alias("_ended"), *keys)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
    )
    running_window = _slice_window("_ended", *keys)
    carry_over = last_group_aggregates.select(
        lead("_ended").over(_slice_window("_ended")).alias(_SLICE),
        *keys,
        *[
            aggregate(col(name)).over(running_window).alias(f"_carried_{name}")
            for name in values
        ],
    )

    local_window = (
        Window.partitionBy(*group_keys).orderBy(*order).rowsBetween(_START, last_row)
    )
    result_columns = [
        merge(col(f"_carried_{name}"), aggregate(value).over(local_window)).alias(name)
        for name, value in values.items()
    ]
    joined = keyed_join(_one_task_per_slice(sliced), broadcast(carry_over), group_keys)
    return joined.select(*rows.columns, *result_columns)


def _rank_offsets(sliced: DataFrame, key: str) -> DataFrame:
    """Compute each slice's row and key offsets, and the rank of any key continuing into it."""
    sort_key = struct(col(key).isNull(), col(key))
    summary = (
        sliced.groupBy(_SLICE, key)
        .count()
        .groupBy(_SLICE)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("keys"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            max_by("count", sort_key).alias("last_rows"),
        )
    )
    window = _slice_window(_SLICE)
    is_continuation = col("continues")
    num_keys = col("keys")
    cumulative_rows = col("rows_so_far")
    num_new_keys = num_keys - is_continuation.cast("int")
    last_key_rank = when(num_new_keys > 0, cumulative_rows - col("last_rows") + 1)
    previous_rank = F.max(last_key_rank).over(window.rowsBetween(_START, -1))
    return summary.withColumns(
        {
            "continues": col("first").eqNullSafe(lag("last").over(window)),
            "rows_so_far": F.sum("rows").over(window),
        }
    ).select(
        _SLICE,
        (cumulative_rows - col("rows")).alias("_rows_before"),
        (F.sum(num_new_keys).over(window) - num_keys).alias("_keys_before"),
        when(is_continuation, previous_rank).alias("_continued_rank"),
    )
