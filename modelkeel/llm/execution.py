"""Materialization of intermediate results, and salted joins for skewed data (one key may hold a third of the rows)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.session import materialize, new_intermediate_path, temporary_steps

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROWS_PER_SALT = 256
# Only the most frequent keys are salted. Any key past this limit has too small a share of the rows to cause skew.
MAX_SALTED_KEYS = 20_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_group_count(
    spark: SparkSession, total_size: int, target_group_size: int
) -> int:
    """Return enough groups to limit each to about ``target_group_size`` units and use every core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-total_size // target_group_size)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, path)


def stores_only_its_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate outputs."""

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_intermediate_path(spark)
        with temporary_steps(spark), freeing_shuffles(spark):
            return materialize(build(df, *args, **kwargs), path)

    return wrapper


def choose_salt_count(spark: SparkSession, count_col: str) -> Column:
    """Return the number of salt buckets for a key, given its row count in ``count_col``."""
    return F.least(
        F.ceil(F.col(count_col) / ROWS_PER_SALT), F.lit(get_shuffle_partitions(spark))
    ).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    uses: str,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``, salting hot keys to mitigate skew.

    ``lookup`` must be materialized, with one row per key and that key's row count in the column named by ``uses``.
    Rows with a hot key are salted by hashing the column named by ``by``, and the lookup row is replicated per salt.
    """
    n_salts = _salt_counts(lookup, key, uses)
    df, lookup = (
        side.withColumn("_hash", F.xxhash64(key)).withColumn("_salts", n_salts)
        for side in (df, lookup)
    )
    # Make the salt non-nullable so Spark doesn't recompute it in a null filter before the join.
    df = df.withColumn(
        "_salt", F.coalesce(F.pmod(F.hash(by), "_salts"), F.lit(0))
    ).drop("_hash", "_salts")
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_hash", "_salts")
    return df.join(lookup, [key, "_salt"], how).drop("_salt")


def _salt_counts(lookup: DataFrame, key: str, uses: str) -> Column:
    """Build an expression mapping a key's ``_hash`` to its salt count, collecting at most ``MAX_SALTED_KEYS`` hashes.

    Counts are rounded up to powers of two, so each row needs only a few ``IN`` checks instead of a join.
    """
    spark = lookup.sparkSession
    hashes_by_count = defaultdict(list)
    n_partitions = get_shuffle_partitions(spark)
    hot_keys = (
        lookup.filter(F.col(uses) > ROWS_PER_SALT)
        .select(F.xxhash64(key).alias("_hash"), F.col(uses).alias("_uses"))
        .orderBy(F.desc("_uses"), "_hash")
        .limit(MAX_SALTED_KEYS)
    )
    for key_hash, n_salts in hot_keys.select(
        "_hash", choose_salt_count(spark, "_uses")
    ).collect():
        hashes_by_count[min(1 << (n_salts - 1).bit_length(), n_partitions)].append(
            f"{key_hash}L"
        )
    cases = (
        F.when(F.expr(f"_hash IN ({', '.join(hashes)})"), count)
        for count, hashes in hashes_by_count.items()
    )
    return F.coalesce(*cases, F.lit(1))
