"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from grandlivre.session import shuffle_partitions
from grandlivre.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
TILE_ROWS = 1000
_SAMPLED_PER_TILE = 30
_SALTS = 64
_BITMAP_WORDS = 1 << 20


def keyed_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on identically named keys, using null-safe equality.

    Spark broadcasts the table if its measured size allows and shuffles otherwise. The null-safe
    comparison also matters for the shuffle: it gives an aggregated table its own exchange,
    without which adaptive query execution would not split the partition of a hot key.
    """
    aliases = {
        key: f"_table_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def compute_salt(*columns: Column | str) -> Column:
    """Hash columns to a ``salt`` from 0 to 63, which splits each join key up to 64 ways."""
    return pmod(F.hash(*columns), lit(_SALTS)).alias("salt")


def collect_salt_mask() -> Column:
    """Aggregate a group's salt values into a ``salts`` bitmask."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Emit one row per salt set in ``salts``, so small groups are replicated only as needed."""
    all_salts = sequence(lit(0), lit(_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("salts", salt) == 1)
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def replicate_for_salts(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replicate each row of ``table`` once per ``salt`` that its ``key`` has in ``rows``."""
    return explode_salts(table.join(rows.groupBy(key).agg(collect_salt_mask()), key))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    salt_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping groups with non-null keys that satisfy ``having``.

    Unlike a window, this aggregates before the shuffle and spreads a large group across tasks.
    """
    salted = rows.select("*", compute_salt(salt_by))
    groups = salted.groupBy(*keys).agg(*agg_exprs, collect_salt_mask()).filter(having)
    return (
        salted.hint("merge").join(explode_salts(groups), [*keys, "salt"]).drop("salt")
    )


def left_join_salting_nulls(
    rows: DataFrame, table: DataFrame, key: str, scatter_by: Sequence[str]
) -> DataFrame:
    """Left join on an integer key, salting null keys to avoid partition skew.

    Rows with a null key are partitioned by a hash of the ``scatter_by`` columns and never match.
    """
    salted_key = coalesce(key, xxhash64(lit(key), *scatter_by))
    condition = salted_key.eqNullSafe(col("_table_key")) & col(key).isNotNull()
    joined = rows.join(table.withColumnRenamed(key, "_table_key"), condition, "left")
    return joined.drop("_table_key")


def split_by_match(
    rows: DataFrame, table: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches (null-safe).

    The table's keys are broadcast as a bounded single-hash Bloom filter, so ``rows`` is never
    shuffled, however large the table. The false positive rate is about 1.5% per million keys, so
    an exact comparison must follow. The keys must have the same types on both sides.
    """
    hashed = xxhash64(*keys)
    word = pmod(shiftright(hashed, 6), lit(_BITMAP_WORDS))
    offset = pmod(hashed, lit(64))
    bit = call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
    bitmap = table.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    joined = rows.join(broadcast(bitmap), word == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit) != 0
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join that spreads each hot key across many tasks.

    A hot key's cross product is split into tiles of about ``tile_rows`` by ``tile_rows`` pairs.
    Every pair falls in exactly one tile; sampling both sides only determines the number of tiles.
    """
    fraction = min(1.0, _SAMPLED_PER_TILE / tile_rows)
    sides = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )

    def num_tiles(is_side: Column) -> Column:
        return greatest(ceil(count_if(is_side) / fraction / tile_rows), lit(1))

    tile_counts = materialize(
        sides.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            num_tiles(col("_left")).alias("_down"),
            num_tiles(~col("_left")).alias("_across"),
        )
        .filter(col("_down") * col("_across") > 1)
    )
    # Spark underestimates exploded inputs, so hint a sort-merge join to prevent a broadcast.
    if tile_counts.isEmpty():
        return left.hint("merge").join(right, list(keys))
    tile_counts = broadcast_if_small(tile_counts)

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            keyed_join(rows, tile_counts, keys)
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            # Tiles are small until joined; an explicit partition count prevents AQE coalescing.
            .repartition(
                shuffle_partitions(rows.sparkSession), *keys, "_down", "_across"
            )
        )

    lhs = assign_tiles(left, "_down", "_across")
    rhs = assign_tiles(right, "_across", "_down")
    return (
        lhs.hint("merge")
        .join(rhs, [*keys, "_down", "_across"])
        .drop("_down", "_across")
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size fits. It should be cheap to compute.

    Relying on estimates, Spark would shuffle the other side before finding that this one is small.
    """
    return broadcast(table) if fit_in_broadcast(table) else table


def fit_in_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' combined measured size is within the broadcast limit."""
    row_sizes = [table.select(octet_length(to_json(struct("*")))) for table in tables]
    total_bytes = reduce(DataFrame.union, row_sizes).groupBy().sum().first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES
