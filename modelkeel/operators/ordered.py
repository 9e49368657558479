"""Running aggregates and lag/lead-style lookups over ordered groups, with skew handling.

A standard window function processes each group in a single task, and one model, entity or feature
can account for a third of a table. ``Ordering`` range-partitions such skewed groups into slices:

1. Sample the input to identify large groups and their cut points. Cut points only affect load
   balancing: all rows are processed, and the results are exact for any choice of cut points.
2. Aggregate each slice and merge the partial aggregates into two boundary rows per slice: one for
   all preceding slices and one for all following slices.
3. Evaluate the window over each slice and its boundary rows, then drop the boundary rows.

Slice assignment is a deterministic function of the row, so task retries produce the same slices.
Small groups are never split. If there are no large groups, the plan is a standard window.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from modelkeel.functions.numeric import as_column
from modelkeel.session import materialize

MIN_SLICE_ROWS_SETTING = "spark.modelkeel.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
# Without partition keys, all rows go to one core, so splitting is worthwhile at a much smaller size.
MIN_UNGROUPED_SLICE_ROWS = 256
TARGET_SLICE_ROWS = 2_000_000
# Cap the slice count to bound the size of the broadcast cut points. Larger inputs get larger slices.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 16
# Approximate maximum rows sorted per task in a bounded ordering. Slices are hash-partitioned, so each
# task needs many small slices for the load to be balanced.
SORTING_TASK_ROWS = 1_000_000
SLICES_PER_TASK = 32

# Codegen field budget reserved for the columns added by the binary search.
_SEARCH_FIELDS = 20


class _WindowFrame(Enum):
    """The window frame to aggregate over, relative to the current row."""

    UP_TO = auto()
    BEFORE = auto()
    AFTER = auto()
    TIED = auto()
    ALL = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. ``AFTER`` sorts descending because only fixed-start frames run in linear time."""
        spec = Window.partitionBy(*keys).orderBy(
            *(map(F.desc, order) if self is _WindowFrame.AFTER else order)
        )
        if self in (_WindowFrame.BEFORE, _WindowFrame.AFTER):
            return spec.rowsBetween(Window.unboundedPreceding, -1)
        if self is _WindowFrame.ALL:
            return spec.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        return spec.rangeBetween(
            0 if self is _WindowFrame.TIED else Window.unboundedPreceding, 0
        )


@dataclass(frozen=True)
class Scan:
    """A window aggregation of ``value`` over the frame given by ``span``.

    ``fold`` must be an aggregate that can merge its own partial results, such as sum or max.
    If omitted, the scan returns the nearest non-null value in the frame.
    """

    value: Column
    span: _WindowFrame
    fold: Callable[[str], Column] | None = None
    subkeys: tuple[str, ...] = ()

    def within(self, *subkeys: str) -> Scan:
        """Return a copy of this scan that is additionally partitioned by ``subkeys``."""
        return replace(self, subkeys=subkeys)

    def gather(self, column: str) -> Column:
        """Return the window function that computes this scan from ``column``."""
        return self.fold(column) if self.fold else F.last(column, ignorenulls=True)

    def summary(self, column: str, order: Sequence[str]) -> Column:
        """Return the per-slice partial aggregate to propagate to other slices."""
        if self.fold:
            return self.fold(column)
        nearest_by = F.min_by if self.span is _WindowFrame.AFTER else F.max_by
        return nearest_by(column, F.when(F.isnotnull(column), F.struct(*order)))


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the cumulative sum through the current row, including ties."""
    return Scan(as_column(value), _WindowFrame.UP_TO, F.sum)


def running_max(value: Column | str) -> Scan:
    """Return a scan for the cumulative maximum through the current row, including ties."""
    return Scan(as_column(value), _WindowFrame.UP_TO, F.max)


def tied_sum(value: Column | str) -> Scan:
    """Return a scan for the sum over the current row and its ties."""
    return Scan(as_column(value), _WindowFrame.TIED, F.sum)


def remaining_sum(value: Column | str) -> Scan:
    """Return a scan for the sum over all rows after the current row."""
    return Scan(as_column(value), _WindowFrame.AFTER, F.sum)


def group_sum(value: Column | str) -> Scan:
    """Return a scan for the sum over the entire group."""
    return Scan(as_column(value), _WindowFrame.ALL, F.sum)


def latest(value: Column | str) -> Scan:
    """Return a scan for the last non-null value up to and including the current row."""
    return Scan(as_column(value), _WindowFrame.UP_TO)


def previous(value: Column | str) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(as_column(value), _WindowFrame.BEFORE)


def following(value: Column | str) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    return Scan(as_column(value), _WindowFrame.AFTER)


@dataclass(frozen=True)
class Ordering:
    """A null-safe grouping by ``keys``, sorted ascending by ``order``, with large groups split into slices."""

    keys: Sequence[str]
    order: Sequence[str]
    cut_points: DataFrame | None = None
    most_cuts: int = 0
    n_tasks: int | None = None

    @classmethod
    def balanced(
        cls,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        n_rows: int | None = None,
        unpivot: Callable[[DataFrame], DataFrame] | None = None,
        copies: int = 1,
        min_slices: int = 1,
        bounded: bool = False,
    ) -> Ordering:
        """Build an ordering by sampling ``like`` to find large groups and their cut points.

        ``like`` is read twice and only needs to approximate the distribution of the data to scan, so
        pass the raw input rather than shuffled output. Passing ``n_rows`` skips the initial count. If
        ``unpivot`` expands each row into ``copies`` rows with different keys, it is applied to the
        sample only. A group of ``n_rows`` rows, if split, gets at least ``min_slices`` slices, which
        benefits callers that prune slices.

        Use ``bounded`` when the data consists of a few large groups. These are split into small slices, and
        the task count scales with the row count rather than the session's partition count, so each sort fits in memory.
        """
        n_rows = like.count() if n_rows is None else n_rows
        rows_per_task = _max_rows_per_task(
            like.sparkSession, n_rows * copies, is_one_group=not keys
        )
        n_tasks = None
        if bounded:
            rows_per_task = min(rows_per_task, SORTING_TASK_ROWS)
            n_tasks = math.ceil(n_rows * copies / rows_per_task)
            min_slices = max(min_slices, SLICES_PER_TASK * n_rows // rows_per_task)
        if n_rows <= rows_per_task:
            return cls(keys, order)
        rows_per_slice = max(
            min(rows_per_task, n_rows // min_slices), n_rows * copies // MAX_SLICES + 1
        )
        # Slices much smaller than a task can tolerate more size variance, so they need fewer samples.
        stride = min(
            rows_per_slice,
            SAMPLES_PER_SLICE // (4 if rows_per_slice < rows_per_task / 4 else 1),
        )
        sample = like.sample(fraction=stride / rows_per_slice, seed=0)
        cut_points = (
            (unpivot(sample) if unpivot else sample)
            .select(*keys, *order)
            .withColumn(
                "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(F.col("_rank") % stride == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set(_sort_key(order))).alias("_cuts"))
        )
        arrow_table = cut_points.toArrow()
        max_cuts = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
        if not max_cuts:
            return cls(keys, order)
        return cls(
            keys,
            order,
            like.sparkSession.createDataFrame(arrow_table, cut_points.schema),
            max_cuts,
            n_tasks,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group is split into multiple slices."""
        return self.cut_points is not None

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan in a single shuffle. ``BEFORE`` and ``AFTER`` require an order without ties."""
        scans_by_subkeys: dict[tuple[str, ...], dict[str, Scan]] = {}
        for name, scan in sorted(scans.items(), key=lambda item: len(item[1].subkeys)):
            scans_by_subkeys.setdefault(scan.subkeys, {})[name] = scan
        df = rows = rows.withColumns({name: scan.value for name, scan in scans.items()})
        keys, order = self.keys, self.order
        if self.is_cut:
            keys, order = [*keys, "_slice"], ["_side", *order]
            df = self.with_slice(rows).withColumn("_side", F.lit(0))
            sliced_rows = self.with_slice(rows, "inner")
            for subkeys, subkey_scans in scans_by_subkeys.items():
                df = df.unionByName(
                    self._stand_ins(sliced_rows, subkeys, subkey_scans),
                    allowMissingColumns=True,
                )
        if self.n_tasks:
            df = df.repartition(self.n_tasks, *keys)
        for subkeys, subkey_scans in scans_by_subkeys.items():
            windows = {
                frame: frame.window([*keys, *subkeys], order)
                for frame in {scan.span for scan in subkey_scans.values()}
            }
            window_exprs = {
                name: scan.gather(name).over(windows[scan.span])
                for name, scan in subkey_scans.items()
            }
            df = df.withColumns(window_exprs)
        return df.filter("_side = 0").drop("_side", "_slice") if self.is_cut else df

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is split, since a scan then reads it twice."""
        return materialize(rows) if self.is_cut else rows

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Return two DataFrames: the rows in unsplit groups and the rows in split groups."""
        if not self.is_cut:
            return [rows, rows.limit(0)]
        skewed_keys = self.cut_points.select(*self.keys)
        return [
            join_per_slice(rows, skewed_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        ]

    def with_slice(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add ``_slice``, the count of the group's cut points before each row. "inner" keeps only split groups."""
        if not uses_whole_stage_codegen(rows):
            advice = "enable spark.sql.codegen.wholeStage or raise spark.sql.codegen.maxFields"
            warnings.warn(
                f"Cutting large groups is slow without generated code: {advice}.",
                stacklevel=2,
            )
        if self.keys:
            rows = join_per_slice(rows, self.cut_points, self.keys, how)
        else:
            rows = rows.withColumn("_cuts", self.cut_points.scalar())
        return search_sorted(
            rows, "_cuts", _sort_key(self.order), self.most_cuts, into="_slice"
        )

    def _stand_ins(
        self, sliced_rows: DataFrame, subkeys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Build two boundary rows per slice, aggregating the preceding (``_side`` -1) and following (1) slices."""
        keys = [*self.keys, *subkeys]
        if not subkeys:
            # Enumerate the slices up front to avoid rereading inputs whose scan values are all null.
            all_slices = self.cut_points.selectExpr(
                *keys, "explode(sequence(0, size(_cuts))) AS _slice"
            )
            non_null_rows = sliced_rows.filter(
                " OR ".join(f"{name} IS NOT NULL" for name in scans)
            )
            sliced_rows = non_null_rows.unionByName(
                all_slices, allowMissingColumns=True
            )
        partial_aggs = sliced_rows.groupBy(*keys, "_slice").agg(
            *[
                scan.summary(name, self.order).alias(name)
                for name, scan in scans.items()
            ]
        )

        def build_boundary_row(side: int, frame: _WindowFrame) -> Column:
            window = frame.window(keys, ["_slice"])
            window_exprs = [
                scan.gather(name).over(window).alias(name)
                for name, scan in scans.items()
            ]
            return F.struct(F.lit(side).alias("_side"), *window_exprs)

        boundary_rows = F.array(
            build_boundary_row(-1, _WindowFrame.BEFORE),
            build_boundary_row(1, _WindowFrame.AFTER),
        )
        return partial_aggs.withColumn("_both", boundary_rows).select(
            *keys, "_slice", F.inline("_both")
        )


def _sort_key(order: Sequence[str]) -> Column:
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def join_per_slice(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join ``lookup`` on null-safe keys. It has at most one row per slice, so it is safe to broadcast."""
    right_keys = {key: f"_their_{key}" for key in keys}
    # Use plain equality for non-nullable keys so Spark can pack integer join keys into a single long.
    conditions = (
        f"{key} {'<=>' if rows.schema[key].nullable else '='} {right_keys[key]}"
        for key in keys
    )
    joined = rows.join(
        F.broadcast(lookup.withColumnsRenamed(right_keys)),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*right_keys.values())


def search_sorted(
    rows: DataFrame,
    array_col: str,
    probe: Column,
    max_length: int,
    into: str,
    inclusive: bool = False,
) -> DataFrame:
    """Replace the sorted ``array_col`` (up to ``max_length`` elements) with the count of elements before ``probe``.

    The binary search is unrolled into one projection per step, so whole-stage codegen can read a
    broadcast array without copying it; see ``uses_whole_stage_codegen``.
    """
    comparison_op = "<=" if inclusive else "<"
    rows = rows.withColumns({"_probe": probe, into: F.lit(0)})
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        candidate = f"get({array_col}, {into} + {step - 1})"
        rows = rows.withColumn(
            into, F.expr(f"{into} + if({candidate} {comparison_op} _probe, {step}, 0)")
        )
    # The explode stops the optimizer from inlining the steps, which would double the expression size per step.
    return rows.withColumn(into, F.explode(F.array(into))).drop(array_col, "_probe")


def uses_whole_stage_codegen(rows: DataFrame) -> bool:
    """Check whether a search on ``rows`` uses whole-stage codegen. Without it, Spark copies the array per row."""
    conf = rows.sparkSession.conf
    available_fields = int(conf.get("spark.sql.codegen.maxFields")) - _n_fields(
        rows.schema
    )
    return (
        conf.get("spark.sql.codegen.wholeStage").lower() == "true"
        and available_fields >= _SEARCH_FIELDS
    )


def _n_fields(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_n_fields(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _n_fields(data_type.keyType) + _n_fields(data_type.valueType)
    return _n_fields(data_type.elementType) if isinstance(data_type, ArrayType) else 1


def _max_rows_per_task(spark: SparkSession, n_rows: int, is_one_group: bool) -> int:
    """Return the per-task row limit for a single group, balancing parallelism against task overhead."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    if is_one_group:
        min_rows = min(min_rows, MIN_UNGROUPED_SLICE_ROWS)
    return max(
        min_rows,
        min(n_rows // (8 * spark.sparkContext.defaultParallelism), TARGET_SLICE_ROWS),
    )
