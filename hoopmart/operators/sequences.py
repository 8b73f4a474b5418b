"""Window functions over ordered groups that stay parallel under data skew.

A Spark window sorts each group in one task, and the placeholder key for guest teams or players can
hold a third of all rows. Oversized groups are therefore split into chunks of consecutive rows.
Windows run within each chunk, and a second, small window over the chunk boundaries makes the
result exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from hoopmart.functions.measures import Measure, build_measure_exprs, collect_aggregates
from hoopmart.operators.joins import hot_key_threshold, join_null_safe
from hoopmart.operators.keys import aggregate
from hoopmart.session import materialize

SAMPLES_PER_CHUNK = 16


class OrderedGroups:
    """``rows`` grouped by ``key`` and sorted ascending by the SQL expressions in ``order_by``.

    The sort key must be unique within a group. Groups larger than ``chunk_rows`` are split into
    chunks. With the default, the number of chunks, and hence the size of every broadcast here, is
    bounded by the task count rather than the data volume.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        chunk_rows: int | None = None,
    ):
        self._columns = rows.columns
        self._key = list(key)
        self._order = ", ".join(order_by)
        self._rows = materialize(rows)
        counts = aggregate(self._rows, key, _rows="count(1)")
        total, max_group_rows = (
            counts.selectExpr("sum(_rows)", "max(_rows)").na.fill(0).first()
        )
        chunk_rows = chunk_rows or hot_key_threshold(rows, total)
        self.is_cut = max_group_rows > chunk_rows
        self._chunk_key = [*key, "_chunk"] if self.is_cut else self._key
        if self.is_cut:
            hot_keys = counts.filter(f"_rows > {chunk_rows}").select(*key)
            self._rows = self._cut(hot_keys, chunk_rows, max_group_rows)

    def numbered(self, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        row_number_expr = (
            f"bigint(row_number() {self._over(self._chunk_key)}) as {output_col}"
        )
        rows = self._rows.selectExpr("*", row_number_expr)
        if not self.is_cut:
            return rows
        chunks = aggregate(
            self._cut_rows(self._rows), self._chunk_key, _rows="count(1)"
        )
        return self._shifted(
            rows, output_col, chunks, f"sum(_rows) {self._over_chunks()} - _rows"
        )

    def runs(self, column: str, output_col: str) -> DataFrame:
        """Add a 1-based id for each run of consecutive equal ``column`` values within a group."""
        window = self._over(self._chunk_key)
        is_run_start = (
            f"row_number() {window} = 1 or not {column} <=> lag({column}) {window}"
        )
        cumulative_window = self._over(self._chunk_key, "rows unbounded preceding")
        rows = (
            self._rows.selectExpr("*", f"{is_run_start} as _starts")
            .selectExpr("*", f"count_if(_starts) {cumulative_window} as {output_col}")
            .drop("_starts")
        )
        if not self.is_cut:
            return rows
        window = self._over_chunks()
        chunks = aggregate(
            self._cut_rows(rows),
            self._chunk_key,
            _runs=f"max({output_col})",
            _first=f"min_by({column}, {output_col})",
            _last=f"max_by({column}, {output_col})",
        ).selectExpr(
            "*",
            f"row_number() {window} > 1 and _first <=> lag(_last) {window} as _goes_on",
        )
        return self._shifted(
            rows, output_col, chunks, f"sum(_runs - int(_goes_on)) {window} - _runs"
        )

    def trailing(self, window_size: int, measures: Mapping[str, Measure]) -> DataFrame:
        """Add rolling ``measures`` over each row and up to ``window_size - 1`` preceding rows."""
        if window_size < 1:
            raise ValueError("a window needs at least one row")

        def build_rolling_exprs(key: Sequence[str]) -> list[str]:
            window = self._over(key, f"rows {window_size - 1} preceding")
            return [
                f"{expr} {window} as {name}"
                for name, expr in collect_aggregates(measures).items()
            ]

        if not self.is_cut:
            rows = self._rows.selectExpr("*", *build_rolling_exprs(self._key))
            return rows.selectExpr(*self._columns, *build_measure_exprs(measures))
        # The frame of a row near the start of a chunk contains only other such rows and rows near
        # the ends of earlier chunks, so it can be computed from the group's boundary rows alone.
        window = self._over(self._chunk_key)
        flagged = self._rows.selectExpr(
            "*",
            f"_chunk is not null and row_number() {window} < {window_size} as _near_start",
            f"lead(_chunk, {window_size - 1}) {window} is null as _near_end",
        )
        within_chunk = flagged.selectExpr(
            "*", *build_rolling_exprs(self._chunk_key)
        ).filter("not _near_start")
        boundary_rows = self._cut_rows(flagged).filter("_near_start or _near_end")
        cross_chunk = boundary_rows.selectExpr(
            "*", *build_rolling_exprs(self._key)
        ).filter("_near_start")
        return within_chunk.unionByName(cross_chunk).selectExpr(
            *self._columns, *build_measure_exprs(measures)
        )

    def _cut(
        self, hot_keys: DataFrame, chunk_rows: int, max_group_rows: int
    ) -> DataFrame:
        """Add ``_chunk``, an id that follows the sort order for ``hot_keys`` and is otherwise null.

        Chunk boundaries are evenly spaced rows of a hash-based sample. They affect only load
        balancing, never the result, and are deterministic across task retries.
        """
        stride = max(1, chunk_rows // SAMPLES_PER_CHUNK)
        spacing = chunk_rows // stride
        rows = self._rows.selectExpr("*", f"struct({self._order}) as _place")
        sample = rows.filter(f"pmod(xxhash64(_place), {stride}) = 0")
        sample = join_null_safe(sample, broadcast(hot_keys), self._key, "left_semi")
        boundaries_expr = f"filter(sort_array(collect_list(_place)), (cut, i) -> (i + 1) % {spacing} = 0)"
        boundaries = materialize(aggregate(sample, self._key, _cuts=boundaries_expr))
        rows = join_null_safe(rows, broadcast(boundaries), self._key, "left")
        rows = rows.selectExpr("*", "if(_cuts is null, null, 0) as _chunk")
        for bit in reversed(range((2 * max_group_rows // chunk_rows).bit_length())):
            candidate = f"_chunk + {1 << bit}"
            reached_boundary = f"try_element_at(_cuts, {candidate}) <= _place"
            rows = rows.withColumn(
                "_chunk", F.expr(f"if({reached_boundary}, {candidate}, _chunk)")
            )
        # Spark would push a filter on `_chunk` below this binary search, tripling the expression
        # size at every step. The generator blocks that predicate pushdown.
        return rows.selectExpr(*self._columns, "explode(array(_chunk)) as _chunk")

    @staticmethod
    def _cut_rows(rows: DataFrame) -> DataFrame:
        return rows.filter("_chunk is not null")

    def _over(self, key: Sequence[str], frame: str = "") -> str:
        return f"over (partition by {', '.join(key)} order by {self._order} {frame})"

    def _over_chunks(self) -> str:
        return f"over (partition by {', '.join(self._key)} order by _chunk)"

    def _shifted(
        self, rows: DataFrame, column: str, chunks: DataFrame, offset_expr: str
    ) -> DataFrame:
        """Convert a per-chunk counter to a per-group counter by adding each chunk's offset."""
        offsets = chunks.selectExpr(*self._chunk_key, f"{offset_expr} as _offset")
        rows = join_null_safe(rows, broadcast(offsets), self._chunk_key, "left")
        return rows.selectExpr(
            *self._columns, f"{column} + coalesce(_offset, 0) as {column}"
        )
