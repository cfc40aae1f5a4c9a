"""Join strategies chosen from measured sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbside.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.kerbside.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's size limit in bytes for broadcasting a measured table."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join side and add a broadcast hint if its estimated size is within the limit.

    Adaptive query execution detects that a derived side is small only after it starts shuffling the
    large one. Measuring first avoids that shuffle. Falls back to a sort-merge join above the limit or
    if broadcasts are disabled.
    """
    checkpointed_df, size_bytes = checkpoint_with_size(df)
    return (
        broadcast(checkpointed_df)
        if may_broadcast(df.sparkSession, size_bytes)
        else checkpointed_df.hint("merge")
    )


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for a lookup table with few rows per key joined to a much larger table.

    Above the limit, a shuffle hash join avoids sorting the large side. A sort-merge join is used only
    if the average partition would also exceed the limit, since a hash table cannot spill.
    """
    spark = df.sparkSession
    checkpointed_df, size_bytes = checkpoint_with_size(df)
    if may_broadcast(spark, size_bytes):
        return broadcast(checkpointed_df)
    partition_bytes = size_bytes / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed_df.hint(
        "shuffle_hash" if partition_bytes <= broadcast_limit(spark) else "merge"
    )


def may_broadcast(spark: SparkSession, size_bytes: int = 0) -> bool:
    """Return whether the session allows broadcasting a table of ``size_bytes``."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not is_disabled and size_bytes <= broadcast_limit(spark)


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its estimated in-memory size in bytes."""
    row_size_sql = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    checkpointed_df, metrics = checkpoint_with_metrics(df, bytes=f"sum({row_size_sql})")
    return checkpointed_df, metrics["bytes"] or 0


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join side that is known to be small, unless broadcasts are disabled."""
    return broadcast(df) if may_broadcast(df.sparkSession) else df.hint("merge")


def _bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_bytes_sql('item', dtype.elementType)}), 8)"
    return "8L"


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Inner equi-join on many-to-many keys, salting skewed keys to spread them across tasks.

    Spark's skew handling is based on input bytes, so it misses a small input with a huge output.
    Each key's left rows are hashed into salt buckets of about ``rows_per_salt`` rows, and its right rows
    are replicated to every bucket. Non-skewed keys have one bucket and are not replicated.
    """
    skewed_keys = _find_skewed_keys(left, keys, rows_per_salt)
    num_salts = F.expr("coalesce(_salts, 1)")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(skewed_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return salted_df.repartition(num_partitions, *keys, "_salt")

    salted_left = salt_and_repartition(left, pmod(F.hash(*left.columns), num_salts))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"]).drop("_salt")


def salted_self_join(
    df: DataFrame, keys: Sequence[str], is_left: Column, rows_per_salt: int = 256
) -> DataFrame:
    """Join the rows matching ``is_left`` to all of ``df`` like ``salted_join``, as structs ``a`` and ``b``.

    The left rows are selected from the replicated right rows, so both sides reuse the same shuffle.
    """
    join_keys = [*keys, "_salts", "_salt"]
    value_cols = [name for name in df.columns if name not in keys]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicas = (
        df.join(
            _find_skewed_keys(df.filter(is_left), keys, rows_per_salt),
            list(keys),
            "left",
        )
        .fillna(1, ["_salts"])
        .selectExpr("*", "explode(sequence(0, _salts - 1)) AS _salt")
        .repartition(num_partitions, *join_keys)
    )
    # Generators stop either side's filters from being pushed below the shuffle, which would prevent its reuse.
    row = array(struct(*value_cols))
    is_left_replica = is_left & (pmod(F.hash(*df.columns), "_salts") == col("_salt"))
    left = replicas.select(*join_keys, explode(when(is_left_replica, row)).alias("a"))
    return left.join(
        replicas.select(*join_keys, explode(row).alias("b")).hint("merge"), join_keys
    ).select(*keys, "a", "b")


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the keys that need multiple ``_salts``. There are usually few enough to broadcast."""
    num_salts = F.expr(f"int(ceil(count(*) / {rows_per_salt})) AS _salts")
    return broadcast_if_small(df.groupBy(*keys).agg(num_salts).filter("_salts > 1"))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so downstream filters and join keys do not re-evaluate costly expressions.

    Catalyst pushes a predicate below a projection by inlining the projected expression at every
    reference. A one-row generator prevents that without changing the rows or leaving whole-stage codegen.
    Plan branches that filter these rows differently can then also reuse the upstream shuffles.
    It blocks column pruning too, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")
