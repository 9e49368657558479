"""Parquet tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Each incremental write is identified by a *load ID*, such as a schedule slot or a micro-batch ID, and
writing the same load twice is a no-op. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import SettingsError
from modelkeel.functions.clock import utc_date, utc_hour
from modelkeel.session import create_local_df
from modelkeel.sources.folders import Location


def validate_load_name(load_id: object) -> str:
    """Validate that the load ID is safe to use in a directory name and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(load_id)):
        raise SettingsError(
            f"A run key may hold only letters, digits, '_', '.' and '-': {load_id!r}."
        )
    return str(load_id)


def hash_partition_spec(key: str, n_buckets: int) -> tuple[str, Column]:
    """Return a partition spec that hashes ``key`` into buckets, so small updates affect few partitions."""
    return f"bucket_of_{n_buckets}", F.pmod(
        F.xxhash64(F.col(key).cast("string")), F.lit(n_buckets)
    )


class _ParquetTable:
    """Base class for Parquet tables. ``partition`` is an optional (column name, expression) partition spec."""

    _WHOLE_TABLE = ""

    def __init__(
        self,
        location: Location,
        schema: str,
        partition: tuple[str, Column] | None = None,
    ) -> None:
        self.location = location
        self.schema = schema
        self.partition = partition

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _write(
        self,
        rows: DataFrame,
        output_dir: Location,
        *partition_specs: tuple[str, Column] | None,
    ) -> None:
        """Write the rows, rebalancing first so that tasks do not each write a small file to every partition."""
        rows = self._conformed(rows)
        partition_cols = dict(filter(None, partition_specs))
        if partition_cols:
            rows = rows.withColumns(partition_cols).hint("rebalance", *partition_cols)
        rows.write.partitionBy(*partition_cols).parquet(output_dir.path)

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self.partition is None:
            return {self._WHOLE_TABLE}
        return {
            value
            for (value,) in rows.select(self.partition[1].cast("string"))
            .distinct()
            .collect()
        }

    def _read_folders(self, subdirs: Iterable[str]) -> DataFrame:
        spark = self.location.spark
        paths = [(self.location / subdir).path for subdir in subdirs]
        if not paths:
            return create_local_df(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class AppendLog(_ParquetTable):
    """An append-only table with one directory per load."""

    def loads(self, prefix: str = "") -> list[str]:
        """Return the committed load IDs, optionally filtered by ``prefix``."""
        return [
            name.removeprefix("load=")
            for name in self.location.names()
            if name.startswith(f"load={prefix}")
        ]

    def has(self, load_id: object) -> bool:
        """Return whether the load has been committed."""
        return self._folder(load_id).exists()

    def append(self, rows: DataFrame, load_id: object) -> None:
        """Append the rows atomically, unless the load has already been committed."""
        self._folder(load_id).publish_once(
            lambda staging_dir: self._write(rows, staging_dir, self.partition)
        )

    def once(self, load_id: object, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the load's rows, computing and writing them only if the load does not exist yet."""
        if not self.has(load_id):
            self.append(compute_fn(), load_id)
        return self.read(load_id)

    def read(self, load_id: object | None = None, prefix: str = "") -> DataFrame:
        """Read a single load, the loads whose IDs start with ``prefix``, or the whole table."""
        return self._read_folders(
            self._folder(x).name
            for x in (self.loads(prefix) if load_id is None else [load_id])
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to. Requires a partitioned log."""
        col = self.partition[0]
        reader = self.location.spark.read.schema(
            f"{self.schema}, load string, {col} string"
        )
        return (
            reader.parquet(self.location.path)
            .filter(F.col(col).isin(self._partitions_of(rows)))
            .drop("load", col)
        )

    def _folder(self, load_id: object) -> Location:
        return self.location / f"load={validate_load_name(load_id)}"


class HourlyLog(_ParquetTable):
    """A streaming sink partitioned by the UTC date and hour of ``ts``, then by micro-batch ID.

    Related rows share an hour, so a micro-batch reads only the hourly partitions it affects,
    regardless of the log's size. A replayed micro-batch writes only its missing partitions.
    """

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return the stored rows. On replay, previously committed rows take precedence."""
        with self.location.drafting() as staging_dir:
            self._write(
                rows, staging_dir, ("date", utc_date("ts")), ("hour", utc_hour("ts"))
            )
            hour_dirs = [
                f"{date}/{hour}"
                for date in staging_dir.names()
                for hour in (staging_dir / date).names()
            ]
            for hour_dir in hour_dirs:
                target = self.location / hour_dir / f"load={batch_id}"
                if not target.exists():
                    (staging_dir / hour_dir).move_to(target)
        return self._read_folders(
            f"{hour_dir}/load={batch_id}" for hour_dir in hour_dirs
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read_folders(self.location.names())

    def is_empty(self) -> bool:
        """Return whether the log has no rows yet."""
        return not self.location.exists()

    def earlier_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Read the data written before ``batch_id`` from the hourly partitions that ``rows`` map to."""
        if self.is_empty():
            return self._read_folders([])
        affected_partitions = (
            rows.select(utc_date("ts"), utc_hour("ts")).distinct().collect()
        )
        hour_dirs = [f"date={date}/hour={hour}" for date, hour in affected_partitions]
        return self._read_folders(
            f"{hour_dir}/{load_dir}"
            for hour_dir in hour_dirs
            for load_dir in (self.location / hour_dir).names()
            if int(load_dir.removeprefix("load=")) < batch_id
        )


class VersionedTable(_ParquetTable):
    """A copy-on-write table of current state that supports merges and overwrites.

    Each write commits a new version, so readers are unaffected, and reads and rewrites only the
    affected partitions. A version's manifest maps each partition to its current path, and a pointer
    file records the latest version, so writes need not list the table's history. Integer load IDs,
    such as micro-batch IDs, must increase; string load IDs are each tracked by an empty marker file.
    """

    _INDEX, _POINTER, _NAMED_LOADS = "_index.json", "_latest", "_loads"

    def is_empty(self) -> bool:
        """Return whether the table has no committed version yet."""
        return not self._head()["version"]

    def has(self, load_id: object) -> bool:
        """Return whether the load has been merged."""
        return self._has(load_id, self._head())

    def loads(self) -> list[str]:
        """Return the merged string load IDs in sorted order."""
        return sorted(
            {*(self.location / self._NAMED_LOADS).names(), self._head()["load"]}
            - {None}
        )

    def superseded(self) -> list[Location]:
        """Return the old versions that are no longer referenced, which a retention policy may delete."""
        referenced_versions = {
            path.partition("/")[0] for path in self._head()["places"].values()
        }
        return [
            version
            for version in self.location.versions()[:-1]
            if version.name not in referenced_versions
        ]

    def read(
        self, partition_filter: Callable[[str], bool] = lambda value: True
    ) -> DataFrame:
        """Read the current rows from the partitions whose value satisfies ``partition_filter``."""
        return self._read_folders(
            path
            for value, path in self._head()["places"].items()
            if partition_filter(value)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows from only the partitions that ``rows`` map to."""
        return (
            self._read_folders([])
            if self.is_empty()
            else self.read(self._partitions_of(rows).__contains__)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the affected partitions, or the whole table if unpartitioned, and return the updated table."""
        self._publish(rows, self._head())
        return self.read()

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: object,
    ) -> None:
        """Commit ``merge_fn(existing, updates)``, unless the load has already been merged."""
        manifest = self._head()
        if self._has(load_id, manifest):
            return
        partition_paths = manifest["places"]
        affected_partitions = self._partitions_of(updates) if partition_paths else set()
        existing = self._read_folders(
            path
            for value, path in partition_paths.items()
            if value in affected_partitions
        )
        unchanged_paths = {
            value: path
            for value, path in partition_paths.items()
            if value not in affected_partitions
        }
        self._publish(
            merge_fn(existing, updates), manifest | {"places": unchanged_paths}, load_id
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], load_id: object) -> None:
        """Insert ``rows``, replacing any existing rows that match on ``keys``."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(
                updates.select(*keys), list(keys), "left_anti"
            ).unionByName(updates)

        self.merge(self._conformed(rows), apply_upsert, load_id)

    def accumulate(
        self, deltas: DataFrame, keys: Sequence[str], load_id: object
    ) -> None:
        """Add ``deltas`` to the existing rows, grouping by ``keys`` and summing all other columns."""
        sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
        self.merge(
            deltas,
            lambda existing, updates: existing.unionByName(updates)
            .groupBy(*keys)
            .agg(*sums),
            load_id,
        )

    def _head(self) -> dict:
        """Return the current manifest. The pointer is only a hint: it may be stale, partially written or missing."""
        pointer = self.location / self._POINTER
        partition_col = self.partition and self.partition[0]
        try:
            version_number = int(pointer.read_text()) if pointer.exists() else 0
        except (Py4JJavaError, ValueError):
            version_number = 0
        if not self.location.version(version_number).exists():
            version_number = self.location.last_version_number()
        while self.location.version(version_number + 1).exists():
            version_number += 1
        if not version_number:
            return {
                "version": 0,
                "layout": partition_col,
                "places": {},
                "load": None,
                "last_number": -1,
            }
        head = (self.location.version(version_number) / self._INDEX).read_json()
        if head["layout"] != partition_col:
            raise SettingsError(
                f"{self.location} is stored by {head['layout']} and cannot be used by {partition_col}."
            )
        return head

    def _has(self, load_id: object, head: dict) -> bool:
        if isinstance(load_id, int):
            return load_id <= head["last_number"]
        return (
            validate_load_name(load_id) == head["load"]
            or (self.location / self._NAMED_LOADS / load_id).exists()
        )

    def _publish(
        self, rows: DataFrame, head: dict, load_id: object | None = None
    ) -> None:
        # The latest load ID is tracked only by the current manifest, so write its marker before the next commit.
        if (
            head["load"]
            and not (
                marker := self.location / self._NAMED_LOADS / head["load"]
            ).exists()
        ):
            marker.write_text("")
        load_metadata = (
            {"load": None, "last_number": load_id}
            if isinstance(load_id, int)
            else {"load": load_id}
        )
        new_manifest = head | load_metadata | {"version": head["version"] + 1}
        version = self.location.version(new_manifest["version"])
        with version.publishing() as staging_dir:
            self._write(rows, staging_dir, self.partition)
            if self.partition is None:
                written_paths = {self._WHOLE_TABLE: version.name}
            else:
                written_paths = {
                    subdir.partition("=")[2]: f"{version.name}/{subdir}"
                    for subdir in staging_dir.names()
                }
            (staging_dir / self._INDEX).write_json(
                new_manifest | {"places": head["places"] | written_paths}
            )
        (self.location / self._POINTER).write_text(
            str(new_manifest["version"]), overwrite=True
        )
