"""Ordered window functions that stay parallel when the partition key is skewed.

A window sorts each group in a single task, and salting would break the ordering, so the plan depends on `HotGroups`:

* Without hot groups (the common case), rows are shuffled once, and all windows and joins on the key reuse that shuffle.
* Otherwise, hot groups are separated and split into contiguous slices. Their windows run per slice, and the values
  needed from other slices (last value, first value or running aggregate) are joined in from a carry-over table with
  one row per slice. All other rows use the regular plan.

Both plans return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermoline.operators.hot_groups import SLICE, HotGroups, estimate_skew_and_tasks
from thermoline.operators.relational import join_null_safe
from thermoline.sources.scratch import materialize

# SQL templates that merge a slice's running aggregate with that of the preceding slices. Either may be null.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

_Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted ascending by `order`, nulls first. Null keys form their own group.

    Methods return a new instance; `rows` returns the DataFrame. `within` lists additional window partition columns.
    `frame` holds the regular groups, `sliced` holds the `hot` groups, and `slices` lists their (key, slice) pairs.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    hot: HotGroups | None = None
    sliced: DataFrame | None = None
    slices: DataFrame | None = None
    n_tasks: int | None = None
    is_spread: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        sizing_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group `df` by `key` and order each group by `order_by`.

        Skew detection scans the key column once. If `df` is expensive to compute, pass a cheaper `sizing_df` in which
        the same groups are at least as large.
        """
        hot_groups, n_tasks = estimate_skew_and_tasks(
            df if sizing_df is None else sizing_df, key
        )
        if not hot_groups:
            return cls(df, key, tuple(order_by), n_tasks=n_tasks)
        sliced_df = hot_groups.sliced(df, order_by)
        slices = sliced_df.select(key, SLICE).distinct()
        return cls(
            df.filter(~hot_groups.is_hot),
            key,
            tuple(order_by),
            hot_groups,
            sliced_df,
            slices,
            n_tasks,
        )

    def rows(self) -> DataFrame:
        return (
            self.frame.unionByName(self.sliced.drop(SLICE)) if self.hot else self.frame
        )

    def spread(self) -> OrderedGroups:
        """Repartition by key (and by slice for hot groups), unless already done. Windows and joins call this first."""
        if self.is_spread:
            return self
        # Without an explicit partition count, AQE coalesces by compressed size into tasks of millions of rows, which
        # each window then buffers in its own sort. AQE also does not coalesce a cached DataFrame's small partitions.
        count_args = [self.n_tasks] if self.n_tasks else []
        return replace(self, is_spread=True)._map(
            lambda df: df.repartition(*count_args, self.key),
            lambda df: df.repartition(*count_args, self.key, SLICE),
        )

    @contextmanager
    def persisted(self) -> Iterator[OrderedGroups]:
        """Persist the rows for multiple passes and unpersist them on exit. Lost partitions are recomputed."""
        try:
            yield self.transform(lambda df: df.persist())
        finally:
            self.transform(lambda df: df.unpersist())

    def cached(self) -> AbstractContextManager[OrderedGroups]:
        """Repartition and sort the rows for repeated joins, and return a context manager that persists them."""
        sorted_groups = self.spread()._map(
            lambda df: df.sortWithinPartitions(self.key),
            lambda df: df.sortWithinPartitions(self.key, SLICE),
        )
        return sorted_groups.persisted()

    def transform(self, func: Callable[..., DataFrame], *args) -> OrderedGroups:
        """Apply `func`, which may add columns or remove rows but must not modify existing columns."""
        return self._map(lambda df: func(df, *args), lambda df: func(df, *args))

    def filter(self, condition: Column | str) -> OrderedGroups:
        return self.transform(lambda df: df.filter(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> OrderedGroups:
        return self.transform(lambda df: df.drop(*columns))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> OrderedGroups:
        """Inner- or left-join a lookup table with one row per key, without reshuffling the grouped rows."""
        if self.hot:
            # Regular and hot groups both read the lookup table, so iterative joins would double its plan each time.
            lookup_df = materialize(lookup_df)

        def join_slices(df: DataFrame) -> DataFrame:
            slice_lookup_df = lookup_df.filter(self.hot.is_hot).join(
                self.slices, self.key
            )
            return df.join(slice_lookup_df.hint("merge"), [self.key, SLICE], how)

        # The rows are already partitioned and mostly sorted by the key, so a sort-merge join is cheapest at any size.
        return self.spread()._map(
            lambda df: df.join(lookup_df.hint("merge"), self.key, how), join_slices
        )

    def with_previous(
        self,
        column: str,
        output_col: str,
        within: Sequence[str] = (),
        reach: str | None = None,
    ) -> OrderedGroups:
        """Add the previous row's `column` as `output_col`.

        If `column` is the first sort column, `reach` can set a distance at or beyond which the previous value is not
        needed and may be left null. This reduces the number of values carried across slice boundaries.
        """
        last_sql = (
            f"max({column})"
            if column == self.order[0]
            else f"max_by({column}, {self._position})"
        )
        carry_filter = f"_lowest - _carried < {reach}" if reach else "true"
        return self._with_neighbour(
            column, output_col, within, F.lag, last_sql, carry_filter
        )

    def with_next(
        self, column: str, output_col: str, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the next row's `column` as `output_col`."""
        min_sql = f"IF(count({column}) = count(*), min({column}), NULL)"
        first_sql = (
            min_sql
            if column == self.order[0]
            else f"min_by({column}, {self._position})"
        )
        return self._with_neighbour(
            column, output_col, within, F.lead, first_sql, "true"
        )

    def with_running(
        self,
        within: Sequence[str] = (),
        include_current: bool = True,
        **agg_specs: tuple[str, str],
    ) -> OrderedGroups:
        """Add running aggregates, each given as `name=(function, expression)` with 'sum', 'min' or 'max'."""
        aggregates = {
            name: f"{func}({expr})" for name, (func, expr) in agg_specs.items()
        }
        funcs = {name: func for name, (func, _) in agg_specs.items()}

        def accumulate(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = self._window(*extra_keys, *within).rowsBetween(
                Window.unboundedPreceding, 0 if include_current else -1
            )
            return df.withColumns(
                {
                    name: F.expr(aggregate).over(window)
                    for name, aggregate in aggregates.items()
                }
            )

        def accumulate_slices(df: DataFrame) -> DataFrame:
            preceding = self._across_slices(within).rowsBetween(
                Window.unboundedPreceding, -1
            )
            prior_aggs = F.struct(
                *(
                    F.expr(f"{func}({name})").over(preceding).alias(name)
                    for name, func in funcs.items()
                )
            )
            merged_aggs = {
                name: F.expr(_MERGE_EXPRESSIONS[func].format(name, f"_carried.{name}"))
                for name, func in funcs.items()
            }
            carry_df = self._per_slice(within, aggregates).withColumn(
                "_carried", prior_aggs
            )
            return (
                self._join_carried(accumulate(df, SLICE), carry_df, within)
                .withColumns(merged_aggs)
                .drop("_carried")
            )

        return self.spread()._map(accumulate, accumulate_slices)

    def _with_neighbour(
        self,
        column: str,
        output_col: str,
        within: Sequence[str],
        shift: Callable[..., Column],
        boundary_sql: str,
        carry_filter: str,
    ) -> OrderedGroups:
        """Add `output_col` by applying `shift` (lag or lead) to `column`, including across slice boundaries.

        `boundary_sql` aggregates each slice to the value that the adjacent slice needs. That value is carried over
        only where `carry_filter` holds.
        """

        def shift_slices(df: DataFrame) -> DataFrame:
            carry_df = (
                self._per_slice(
                    within, {"_edge": boundary_sql, "_lowest": f"min({column})"}
                )
                .withColumn(
                    "_carried", shift("_edge").over(self._across_slices(within))
                )
                .filter(carry_filter)
            )
            window = self._window(SLICE, *within)
            shifted_df = df.withColumns(
                {
                    "_near": shift(column).over(window),
                    "_has_near": shift(SLICE).over(window),
                }
            )
            return (
                self._join_carried(shifted_df, carry_df, within)
                .withColumn(output_col, F.nvl2("_has_near", "_near", "_carried"))
                .drop("_near", "_has_near", "_carried")
            )

        shifted_col = shift(column).over(self._window(*within))
        return self.spread()._map(
            lambda df: df.withColumn(output_col, shifted_col), shift_slices
        )

    def _map(self, regular_func: _Step, sliced_func: _Step) -> OrderedGroups:
        return replace(
            self,
            frame=regular_func(self.frame),
            sliced=sliced_func(self.sliced) if self.hot else None,
        )

    def _per_slice(
        self, within: Sequence[str], aggregates: Mapping[str, str]
    ) -> DataFrame:
        grouped = self.sliced.groupBy(self.key, SLICE, *within)
        return grouped.agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )

    def _join_carried(
        self, df: DataFrame, carry_df: DataFrame, within: Sequence[str]
    ) -> DataFrame:
        join_keys = [self.key, SLICE, *within]
        return join_null_safe(
            df, materialize(carry_df.select(*join_keys, "_carried")), join_keys, "left"
        )

    @property
    def _position(self) -> str:
        return f"struct({', '.join(self.order)})"

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(self.key, *extra_keys).orderBy(*self.order)

    def _across_slices(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(self.key, *within).orderBy(SLICE)
