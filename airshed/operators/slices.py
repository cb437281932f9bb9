"""Skew-resistant row windows over time series of any length.

A window partitioned by city alone puts a whole series into one task. Here windows are partitioned by city and
*slice*. A non-hot city has a single slice, 0. A hot city is range-partitioned by time into slices 1, 2, ... of
about equal row counts, and each slice overlaps its neighbours by the rows that its windows need. Slice boundaries
come from exact counts, so results are identical to those of an unsplit series, however dense or bursty it is.
The counts and boundaries are themselves DataFrames, so there is no limit on the number of hot cities or slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode_outer, expr, lit, when

from airshed.columns import KEY_COLUMNS
from airshed.functions.numeric import double_sql
from airshed.operators.dedupe import dedupe_by_max
from airshed.operators.hot_cities import HotCities, span_aggregates
from airshed.operators.salting import PIECES
from airshed.session import materialize

SLICE, _OWNED = "_slice", "_owned"
# Slices are built from time spans with known row counts. They overlap by whole spans, so more spans mean less overlap.
SPANS_PER_SLICE = 16

Step = Callable[[DataFrame], DataFrame]


def over_series(
    start: str | None = None, end: str = "CURRENT ROW", order: str = "ts"
) -> str:
    """Build the ``OVER`` clause for sliced rows, optionally with a row frame such as ``("3 PRECEDING")``."""
    frame = f" ROWS BETWEEN {start} AND {end}" if start else ""
    return f"OVER (PARTITION BY city, {SLICE} ORDER BY {order}{frame})"


OVER_WHOLE_SLICE = over_series("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")


def keep_latest_versions(
    sliced_df: DataFrame, version_col: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by timestamp and ``extra_keys``, keeping the highest version. Later windows reuse the sort."""
    key_cols = ["ts", *extra_keys]
    window = over_series(order=", ".join([*key_cols, version_col]))
    is_superseded = " AND ".join(
        f"lead({name}) {window} <=> {name}" for name in key_cols
    )
    return (
        sliced_df.selectExpr("*", f"{is_superseded} AS _superseded")
        .filter("NOT _superseded")
        .drop("_superseded")
    )


class DedupeSpec(NamedTuple):
    """Deduplication rule: of up to ``most`` rows per city and timestamp, keep the one with the highest ``version``.

    Without that bound, row counts say little about the number of distinct timestamps and slices overlap heavily, so
    lookback and lookahead should be short.
    """

    version: str
    most: float = math.inf


class SeriesScan(NamedTuple):
    """A computation that can depend on all of a city's rows, decomposed into per-slice steps.

    ``within`` applies window functions inside each slice, which gives the final result for an unsplit city. For a
    split city, the SQL aggregates ``per_slice`` summarize each slice's result, the SQL windows ``across`` run over
    these summaries (see ``over_slices``), and ``corrections`` maps columns to SQL that applies the cross-slice
    results to each row.
    """

    within: Step
    per_slice: Sequence[str]
    across: Sequence[str]
    corrections: dict[str, str]


@dataclass(frozen=True)
class Slices:
    """A plan for splitting a DataFrame's hot cities into slices.

    ``spans`` holds their time ranges and row counts (``city``, ``first``, ``last``, ``size``), each with its ``SLICE``.
    """

    hot: HotCities
    spans: DataFrame | None = None
    has_crowded_time: bool = False

    @classmethod
    def plan(cls, df: DataFrame, hot: HotCities | None = None) -> "Slices":
        """Plan slice boundaries for ``df``. Pass ``hot`` if it is known from a superset that is cheaper to count."""
        hot = HotCities.find(df) if hot is None else hot
        if not hot:
            return cls(hot)
        spans_df, has_skewed_timestamp = _refine_spans(df, hot)
        row_offset = "sum(size) OVER (PARTITION BY city ORDER BY first) - size"
        sliced_spans_df = spans_df.selectExpr(
            "*", f"int(({row_offset}) div {hot.piece_rows}) + 1 AS {SLICE}"
        )
        return cls(hot, sliced_spans_df, has_skewed_timestamp)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` to the planned DataFrame, or a subset of it, unless the column already exists."""
        return df if SLICE in df.columns else self._spread(df).drop(_OWNED)

    def assign_with_neighbours(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also replicate the nearest preceding and following rows of ``df`` into each slice."""
        if not self.hot:
            return self.assign(df)
        bounds_df = (
            self.assign(self.hot.only(df))
            .groupBy("city", SLICE)
            .agg(*span_aggregates())
        )
        preceding, following = (
            over_slices("UNBOUNDED PRECEDING", "1 PRECEDING", desc)
            for desc in (False, True)
        )
        extended_bounds = {
            "_from": expr(f"coalesce(max(last) {preceding}, _from)"),
            "_to": expr(f"coalesce(min(first) {following}, _to)"),
        }
        base_df = self._reaches()
        ranges_df = (
            base_df.join(bounds_df, ["city", SLICE], "left")
            .withColumns(extended_bounds)
            .select(*base_df.columns)
        )
        return self._deal(df, ranges_df).drop(_OWNED)

    def apply(
        self,
        df: DataFrame,
        window_fn: Step,
        lookback: int = 0,
        lookahead: int = 0,
        dedupe: DedupeSpec | None = None,
    ) -> DataFrame:
        """Run ``window_fn``, whose ``over_series`` windows need ``lookback`` earlier and ``lookahead`` later rows.

        ``df`` must be the planned DataFrame. If ``dedupe`` is given, duplicates are dropped within each slice, which
        needs no extra shuffle. ``window_fn`` may add and replace columns but must pass through unknown ones. The result
        includes ``SLICE``, so subsequent windows reuse the same shuffle and sort.
        """
        if dedupe:
            replicated_df = self._spread(
                self.uncrowded(df, dedupe.version), lookback, lookahead, dedupe.most
            )
            sliced_df = keep_latest_versions(replicated_df, dedupe.version)
        else:
            sliced_df = self._spread(df, lookback, lookahead)
        return window_fn(sliced_df).filter(_OWNED).drop(_OWNED)

    def uncrowded(self, df: DataFrame, version_col: str) -> DataFrame:
        """Deduplicate ``df`` up front if a single timestamp has too many rows, since slicing cannot split them."""
        return (
            dedupe_by_max(df, KEY_COLUMNS, version_col) if self.has_crowded_time else df
        )

    def carry(self, df: DataFrame, *scans: SeriesScan) -> DataFrame:
        """Run ``scans`` over the planned DataFrame or a subset of it. No scan may depend on another's result.

        Window functions are evaluated once per row. Non-hot cities go straight to the result, while hot cities are
        checkpointed, then aggregated per slice and corrected.
        """
        windowed_df = reduce(lambda acc, scan: scan.within(acc), scans, self.assign(df))
        if not self.hot:
            return windowed_df
        hot_df = materialize(
            self.hot.only(windowed_df)
            if self.hot.names
            else windowed_df.filter(f"{SLICE} > 0")
        )
        summaries_df = (
            hot_df.groupBy("city", SLICE)
            .agg(*(expr(sql) for scan in scans for sql in scan.per_slice))
            .selectExpr("city", SLICE, *(sql for scan in scans for sql in scan.across))
        )
        correction_exprs = {
            name: f"{sql} AS {name}"
            for scan in scans
            for name, sql in scan.corrections.items()
        }
        joined_df = self.hot.lookup(summaries_df, ["city", SLICE]).attach(hot_df)
        corrected_df = joined_df.selectExpr(
            *(correction_exprs.get(name, name) for name in windowed_df.columns)
        )
        return windowed_df.filter(f"{SLICE} = 0").union(corrected_df)

    def _spread(
        self,
        df: DataFrame,
        lookback: int = 0,
        lookahead: int = 0,
        max_rows_per_ts: float = 1,
    ) -> DataFrame:
        """Replicate each row into every slice that reads it, adding ``SLICE`` and an ownership flag."""
        if not self.hot:
            return df if _OWNED in df.columns else assign_slices(df, "0", "true")
        return self._deal(df, self._reaches(lookback, lookahead, max_rows_per_ts))

    def _deal(self, df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        owned_expr = f"{SLICE} IS NULL OR unix_micros(ts) BETWEEN _own_from AND _own_to AS {_OWNED}"
        joined_df = _join_time_ranges(df, ranges_df, self.hot)
        return joined_df.selectExpr(
            *df.columns, f"coalesce({SLICE}, 0) AS {SLICE}", owned_expr
        )

    def _reaches(
        self, lookback: int = 0, lookahead: int = 0, max_rows_per_ts: float = 1
    ) -> DataFrame:
        """Compute the time ranges each slice reads (``_from``, ``_to``) and owns (``_own_from``, ``_own_to``)."""
        # Position span endpoints so that the distance between any two never overstates the distinct timestamp count.
        min_steps = f"greatest(ceil(size / {double_sql(max_rows_per_ts)}) - 1, int(first < last))"
        endpoints_df = (
            self.spans.selectExpr("*", f"{min_steps} AS steps")
            .selectExpr(
                "*", "sum(steps + 1) OVER (PARTITION BY city ORDER BY first) AS stop"
            )
            .selectExpr(
                "city",
                SLICE,
                "stack(2, first, stop - steps, last, stop) AS (moment, place)",
            )
        )

        def build_bound_sql(
            nearest_agg: str, fallback_agg: str, direction: str, offset: int
        ) -> str:
            frame = f"ORDER BY place {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING"
            nearest_bound = f"{nearest_agg}(moment) OVER (PARTITION BY city {frame})"
            return f"coalesce({nearest_bound}, {fallback_agg}(moment) OVER (PARTITION BY city))"

        lower = build_bound_sql("max", "min", "ASC", lookback)
        upper = build_bound_sql("min", "max", "DESC", lookahead)
        agg_exprs = (
            "min(earlier) AS _from",
            "max(later) AS _to",
            "min(moment) AS _own_from",
            "max(moment) AS _own_to",
        )
        bounds_df = endpoints_df.selectExpr(
            "*", f"{lower} AS earlier", f"{upper} AS later"
        )
        return bounds_df.groupBy("city", SLICE).agg(*map(expr, agg_exprs))


# For data in which every city is known to have few rows.
UNSPLIT = Slices(HotCities())


def assign_slices(df: DataFrame, slice_expr: str, owned_expr: str) -> DataFrame:
    """Assign slices using SQL expressions. ``UNSPLIT.apply`` treats each slice as a series and keeps its owned rows."""
    return df.withColumns({SLICE: expr(slice_expr), _OWNED: expr(owned_expr)})


def over_slices(start: str, end: str, descending: bool = False) -> str:
    """Build the ``OVER`` clause for a row frame across the slice summaries of one city."""
    direction = "DESC" if descending else "ASC"
    return f"OVER (PARTITION BY city ORDER BY {SLICE} {direction} ROWS BETWEEN {start} AND {end})"


def _refine_spans(df: DataFrame, hot: HotCities) -> tuple[DataFrame, bool]:
    """Count hot cities' rows in equal-width time spans, repeatedly subdividing any oversized span.

    Also returns whether a single timestamp has too many rows. ``df`` is read once; all counting runs on a checkpoint
    of the key columns.
    """
    keys_df = materialize(hot.only(df).select(*KEY_COLUMNS))
    is_oversized = f"size > {hot.piece_rows // 2}"
    can_split = f"{is_oversized} AND first < last"
    bucket_width = f"greatest(bigint((last - first) / size * {hot.piece_rows // SPANS_PER_SLICE}), 1)"

    pending_df = hot.spans.values
    final_spans = []
    has_skewed_timestamp = False
    while True:
        ranges_df = pending_df.selectExpr(
            "city", "first AS _from", "last AS _to", f"{bucket_width} AS _width"
        )
        counts_df = materialize(
            _join_time_ranges(keys_df, ranges_df, hot)
            .groupBy("city", "_from", expr("(unix_micros(ts) - _from) div _width"))
            .agg(*span_aggregates())
            .select("city", "first", "last", "size")
        )
        n_oversized, n_to_split = counts_df.selectExpr(
            f"count_if({is_oversized})", f"count_if({can_split})"
        ).first()
        final_spans.append(counts_df.filter(f"NOT ({can_split})"))
        has_skewed_timestamp |= n_oversized > n_to_split
        if not n_to_split:
            return reduce(DataFrame.union, final_spans), has_skewed_timestamp
        pending_df = counts_df.filter(can_split)


def _join_time_ranges(df: DataFrame, ranges_df: DataFrame, hot: HotCities) -> DataFrame:
    """Range-join hot cities' rows to ``ranges_df`` (``city``, ``_from``, ``_to``, ...). Other cities get nulls.

    Each range is exploded into the time bins it overlaps (at most nine), with the bin width set to the power of eight
    just below the range length. Each row probes its bin at every width in use. This turns the range condition into an
    equi-join with a few candidates per row, even when range lengths vary from microseconds to years.
    """
    gridded_df = ranges_df.selectExpr(
        "*", "3 * int(log2(_to - _from + 1) / 3) AS _grid"
    )
    bins_expr = (
        "explode(sequence(shiftright(_from, _grid), shiftright(_to, _grid))) AS _cell"
    )
    bin_lookup = hot.lookup(
        gridded_df.selectExpr("*", bins_expr), ["city", "_grid", "_cell"]
    )
    grid_levels = lit(bin_lookup.values.select(collect_set("_grid")).first()[0]).cast(
        "array<int>"
    )

    probe_df = (
        hot.marked(df)
        .withColumn("_grid", explode_outer(when(col(PIECES).isNotNull(), grid_levels)))
        .withColumn("_cell", expr("shiftright(unix_micros(ts), _grid)"))
        .drop(PIECES)
    )
    return bin_lookup.attach(probe_df, "left").filter(
        "_grid IS NULL OR unix_micros(ts) BETWEEN _from AND _to"
    )
