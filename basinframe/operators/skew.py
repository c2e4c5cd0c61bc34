"""Skew-aware joins and group statistics, for data where one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from basinframe import functions as fn
from basinframe.runtime import (
    materialize,
    materialize_by,
    materialize_with_metrics,
    get_parallelism,
    partition_by,
)

# Session settings: the broadcast size threshold, and the row count above which a key is heavy.
BROADCAST_BYTES = "spark.basinframe.broadcastBytes"
HEAVY_KEY_ROWS = "spark.basinframe.heavyKeyRows"
_DEFAULTS = {BROADCAST_BYTES: 32 * 1024 * 1024, HEAVY_KEY_ROWS: 100_000}

JoinType = Literal["left", "inner"]

_WORD_BYTES = 8
_SALT_BUCKETS = 32


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys with too many rows for a single task.

    ``hashes`` identifies keys of any type. For integer and string key columns, ``values`` also
    holds the literals by column position, since that filter can be pushed down to a Parquet scan.
    """

    hashes: tuple[int, ...] = ()
    values: tuple[tuple[int, tuple[int | str | None, ...]], ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self, keys: Sequence[str]) -> Column:
        """Return a predicate for heavy keys. A hash collision only treats a light key as heavy."""
        predicates = [
            _null_safe_isin(fn.column(keys[index]), values)
            for index, values in self.values
        ]
        if len(keys) != 1 or not predicates:
            predicates.append(_key_hash(keys).isin(list(self.hashes)))
        return reduce(and_, predicates)


def _null_safe_isin(key: Column, values: Sequence[int | str | None]) -> Column:
    in_values = key.isin(sorted(set(values) - {None}))
    return key.isNull() | in_values if None in values else key.isNotNull() & in_values


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *fn.columns(keys))


def heavy_keys(
    df: DataFrame, keys: Sequence[str], *, by_share: bool = False
) -> HeavyKeys:
    """Detect skewed keys by row count, reading only the key columns.

    At most twice as many keys as there are tasks are returned, so any key cut off by this limit
    has less than half the average rows per task. With ``by_share``, a key that exceeds the
    average rows per task is heavy regardless of its absolute row count.
    """
    spark = df.sparkSession
    literal_types = (IntegralType, StringType)
    pushdown_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, literal_types)
    ]
    groups = df.groupBy(_key_hash(keys).alias("_hash"), *fn.columns(pushdown_keys))
    counts = groups.agg(F.count("*").alias("_rows"))
    threshold = F.lit(_get_int_setting(spark, HEAVY_KEY_ROWS))
    if by_share:
        threshold = F.least(
            threshold, counts.agg(F.sum("_rows")).scalar() / get_parallelism(spark)
        )
    top_keys = (
        counts.filter(F.col("_rows") > threshold)
        .orderBy(F.desc("_rows"), "_hash")
        .take(2 * get_parallelism(spark))
    )
    values = tuple(
        (keys.index(key), tuple(row[key] for row in top_keys)) for key in pushdown_keys
    )
    return HeavyKeys(tuple(row["_hash"] for row in top_keys), values)


def reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    heavy: HeavyKeys,
) -> DataFrame:
    """Apply a ``reducer`` that processes each key independently, with one shuffle for all its steps.

    ``heavy`` keys have too many rows for one task, so they are shuffled as each step requires and
    repartitioned by key only after reduction. The result is materialized, partitioned by ``keys``.
    """
    if not heavy:
        return materialize_by(reducer(partition_by(df, keys)), keys)
    is_heavy = heavy.match(keys)
    light_result = reducer(partition_by(df.filter(~is_heavy), keys))
    heavy_result = materialize(reducer(df.filter(is_heavy)))
    return materialize_by(
        light_result.unionByName(partition_by(heavy_result, keys)), keys
    )


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(_WORD_BYTES))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_in_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _size_in_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES


class Lookup:
    """A materialized lookup table with few rows per key that picks its join strategy by size.

    A small table is broadcast. Otherwise light keys use a shuffle join, and the entries for heavy
    keys are sized separately, then broadcast or salted. Non-broadcast streaming joins are always
    salted. ``measured`` holds the estimated size in ``bytes`` and any additional ``metrics``.
    """

    def __init__(
        self, table: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> None:
        size = F.sum(_size_in_bytes(F.struct(*fn.columns(table.columns)), table.schema))
        self.table, self.measured = materialize_with_metrics(
            table, {"bytes": size, **(metrics or {})}
        )

    @property
    def is_small(self) -> bool:
        return (self.measured["bytes"] or 0) <= _get_int_setting(
            self.table.sparkSession, BROADCAST_BYTES
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: JoinType = "left",
        *,
        bounded: bool = False,
    ) -> DataFrame:
        """Join the table's non-key columns to ``df``. Null keys match, as they do when grouping.

        Handling heavy keys scans ``df`` three times. Pass ``bounded`` if there are none to skip it.
        """
        aliases = [f"_key{index}" for index in range(len(keys))]
        table = self.table.select(
            *[
                fn.column(k).cast(df.schema[k].dataType).alias(alias)
                for k, alias in zip(keys, aliases)
            ],
            *fn.columns(name for name in self.table.columns if name not in keys),
        )
        conditions = [
            (
                left_key.eqNullSafe(right_key)
                if df.schema[key].nullable
                else left_key == right_key
            )
            for key, left_key, right_key in zip(
                keys, fn.columns(keys), fn.columns(aliases)
            )
        ]
        if self.is_small:
            joined = df.join(F.broadcast(table), conditions, how)
        elif df.isStreaming:
            joined = _salted_join(df, table, conditions, how)
        elif not bounded and (heavy := heavy_keys(df, keys)):
            light_rows = df.filter(~heavy.match(keys)).join(table, conditions, how)
            heavy_rows = df.filter(heavy.match(keys))
            entries = table.filter(heavy.match(aliases))
            joined = light_rows.unionByName(
                Lookup(entries)._spread_join(heavy_rows, conditions, how)
            )
        else:
            joined = df.join(table, conditions, how)
        return joined.drop(*aliases)

    def _spread_join(
        self, df: DataFrame, conditions: list[Column], how: JoinType
    ) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self.table), conditions, how)
        return _salted_join(df, self.table, conditions, how)


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Join through a ``Lookup``. Without keys, the table's single row is attached to every row."""
    if keys:
        return Lookup(table).join(df, keys, how)
    scalar_row = table.select(F.struct("*")).scalar()
    return df.withColumns({name: scalar_row[name] for name in table.columns})


def _salted_join(
    df: DataFrame, table: DataFrame, conditions: list[Column], how: str
) -> DataFrame:
    """Spread each key across tasks, salting by input partition id so retries get the same salt."""
    salted = df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    replicas = table.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    same_salt = F.col("_salt") == F.col("_copy")
    return salted.join(replicas, [*conditions, same_salt], how).drop("_salt", "_copy")


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add group-level aggregates to every row. Each entry in ``stats`` is one aggregate function.

    Pass ``bounded`` when the calendar limits group size, e.g. one row per month, to use a window
    instead of a join. Otherwise groups of any size are aggregated and joined back.
    """
    if bounded:
        window = Window.partitionBy(*fn.columns(keys))
        return df.withColumns({name: stat.over(window) for name, stat in stats.items()})
    return lookup(df, df.groupBy(*fn.columns(keys)).agg(*fn.named(stats)), keys)
