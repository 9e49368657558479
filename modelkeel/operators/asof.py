"""Point-in-time (as-of) joins. Lookups are never cross-joined with history rows, so cost is linear for any key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from modelkeel.operators.ordered import (
    Ordering,
    Scan,
    latest,
    running_sum,
    uses_whole_stage_codegen,
    search_sorted,
)

MAX_BROADCAST_SETTING = "spark.modelkeel.maxHistoryBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_FIELD_BYTES = 16


@dataclass(frozen=True)
class History:
    """A history table: each row's ``values`` are valid for its ``keys`` from timestamp ``on`` until the next row.

    Rows with the same timestamp are applied in ``tie_breakers`` order. ``pick=running_max`` uses the
    running maximum instead of the latest values. Rows with a null key or timestamp are ignored.
    """

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    tie_breakers: Sequence[str] = ()
    on: str = "ts"
    pick: Callable[[str], Scan] = latest

    def look_up(
        self,
        lookups: DataFrame,
        id_column: str,
        inclusive: bool = True,
        distinct: bool = False,
    ) -> DataFrame:
        """Add the values of the single history row valid for each lookup's keys and timestamp, or nulls if none.

        A row with an equal timestamp matches only if ``inclusive``. ``distinct`` deduplicates the lookups.
        ``id_column`` lets lookups with the same key and timestamp be spread across tasks.

        If its row count is small enough, the history is broadcast and searched, which avoids shuffling
        the lookups. Otherwise it is unioned with the lookups into a single timeline.
        """
        history = self.rows.dropna(subset=[*self.keys, self.on]).select(
            *self.keys,
            self.on,
            *self.tie_breakers,
            F.struct(*self.values).alias("_known"),
        )
        queries = lookups.distinct() if distinct else lookups
        broadcast_row_limit = self._too_many_to_broadcast()
        # Counting stops at the limit, so only the first files of a large history are read.
        n_history_rows = (
            history.select(F.lit(True)).limit(broadcast_row_limit).toArrow().num_rows
        )
        if n_history_rows < broadcast_row_limit and uses_whole_stage_codegen(lookups):
            joined = self._search(queries, history, n_history_rows, inclusive)
        else:
            joined = self._merge(queries, lookups, history, id_column, inclusive)
        return joined.select(*lookups.columns, "_known.*")

    def _too_many_to_broadcast(self) -> int:
        max_bytes = int(
            self.rows.sparkSession.conf.get(
                MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        types = [
            self.rows.schema[name].dataType
            for name in (*self.keys, self.on, *self.values)
        ]
        return (
            max_bytes // (len(types) * _FIELD_BYTES)
            if all(isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in types)
            else 0
        )

    def _search(
        self,
        queries: DataFrame,
        history: DataFrame,
        n_history_rows: int,
        inclusive: bool,
    ) -> DataFrame:
        ordering = Ordering(self.keys, [self.on, *self.tie_breakers])
        states = ordering.scan(
            history, _known=self.pick("_known"), _place=running_sum(F.lit(1))
        )
        timestamps = history.groupBy(*self.keys).agg(
            F.sort_array(F.collect_list(self.on)).alias("_moments")
        )
        with_timestamps = queries.join(F.broadcast(timestamps), list(self.keys), "left")
        with_position = search_sorted(
            with_timestamps,
            "_moments",
            F.col(self.on),
            n_history_rows,
            "_place",
            inclusive,
        )
        join_keys = [*self.keys, "_place"]
        return with_position.join(
            F.broadcast(states.select(*join_keys, "_known").dropDuplicates(join_keys)),
            join_keys,
            "left",
        )

    def _merge(
        self,
        queries: DataFrame,
        raw_lookups: DataFrame,
        history: DataFrame,
        id_column: str,
        inclusive: bool,
    ) -> DataFrame:
        def build_timeline(lookups: DataFrame) -> DataFrame:
            tagged_lookups = lookups.withColumn("_turn", F.lit(1 if inclusive else -1))
            return tagged_lookups.unionByName(
                history.withColumn("_turn", F.lit(0)), allowMissingColumns=True
            )

        ordering = Ordering.balanced(
            build_timeline(raw_lookups),
            self.keys,
            [self.on, "_turn", *self.tie_breakers, id_column],
        )
        return ordering.scan(
            build_timeline(queries), _known=self.pick("_known")
        ).filter(F.col("_turn") != 0)
