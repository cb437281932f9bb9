"""Per-city equal-width binning for histograms, density curves and scatter plots.

Each view scans the data twice, once for min/max and once for bin counts, and returns a fixed number of rows per city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airshed.columns import KEY_COLUMNS, POLLUTANTS, WEATHER
from airshed.operators.lookup import Lookup

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
RESPONSE_BINS = 20


def histogram(store: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each city's AQI values in equal-width bins between its min and max, including empty bins."""
    bin_counts_df = _count_index_bins(store, bins).selectExpr(
        "*", "posexplode(counts) AS (bin, n_values)"
    )
    return bin_counts_df.selectExpr("city", "bin", *_bin_edge_exprs(bins), "n_values")


def density(store: DataFrame, num_points: int = DENSITY_POINTS) -> DataFrame:
    """Estimate each city's AQI density at the centres of ``num_points`` equal-width bins.

    Uses a binned Gaussian kernel density estimate with the bandwidth from Scott's rule: the standard deviation divided
    by the fifth root of the count. Cities with a constant AQI are excluded.
    """
    bandwidth = expr(
        "CASE WHEN min(value) < max(value) THEN stddev(value) * pow(count(*), -0.2D) END AS bandwidth"
    )

    def array_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (total, term) -> total + term)"

    kernel_sql = f"transform(sequence(0, {num_points - 1}), apart -> exp(-pow(apart * step / bandwidth, 2) / 2))"
    smoothed_sql = array_sum_sql(
        "transform(counts, (n, bin) -> n * kernel[abs(bin - point)])"
    )
    return (
        _count_index_bins(store, num_points, bandwidth)
        .filter("bandwidth > 0")
        .selectExpr("*", f"(high - low) / {num_points} AS step")
        .selectExpr("*", f"{kernel_sql} AS kernel")
        .selectExpr(
            "*",
            f"{array_sum_sql('counts')} * (2 * {array_sum_sql('kernel')} - 1) * step AS area",
        )
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr(
            "city",
            "point",
            "low + (point + 0.5D) * step AS real_aqi",
            f"{smoothed_sql} / area AS density",
        )
    )


def index_by_measure_bin(store: DataFrame, bins: int = RESPONSE_BINS) -> DataFrame:
    """Bin each pollutant and weather measure, and compute the mean, min and max AQI per bin."""
    long_df = store.unpivot(
        [*KEY_COLUMNS, "real_aqi"], [*POLLUTANTS, *WEATHER], "measure", "value"
    ).na.drop()
    agg_exprs = (
        "count(*) AS n_rows",
        *(f"{name}(real_aqi) AS {name}_aqi" for name in ("avg", "min", "max")),
    )
    return _aggregate_by_bin(long_df, bins, agg_exprs, by=["measure"]).selectExpr(
        "city",
        "measure",
        "bin",
        *_bin_edge_exprs(bins),
        "n_rows",
        "avg_aqi",
        "min_aqi",
        "max_aqi",
    )


def _count_index_bins(store: DataFrame, bins: int, *also: Column) -> DataFrame:
    """Return one row per city with ``low``, ``high``, the aggregates in ``also`` and an array of bin ``counts``."""
    values_df = store.selectExpr(*KEY_COLUMNS, "real_aqi AS value").na.drop()
    non_empty_bins_df = _aggregate_by_bin(values_df, bins, ["count(*) AS n"], also=also)
    counts_sql = f"transform(sequence(0, {bins - 1}), bin -> coalesce(try_element_at(filled, bin), 0)) AS counts"
    return (
        non_empty_bins_df.groupBy(*non_empty_bins_df.drop("bin", "n").columns)
        .agg(expr("map_from_entries(collect_list(struct(bin, n))) AS filled"))
        .selectExpr("* EXCEPT (filled)", counts_sql)
    )


def _aggregate_by_bin(
    df: DataFrame,
    bins: int,
    agg_exprs: Sequence[str],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the SQL aggregates ``agg_exprs`` for each non-empty ``bin`` of ``value``, per city and ``by`` group.

    Each group's bins span ``low`` to ``high``, and ``also`` holds additional group-level aggregates. The maximum
    value falls in the last bin. A constant group is given a range of 1.
    """
    margin_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bounds = expr(f"min(value) - {margin_sql} AS low"), expr(
        f"max(value) + {margin_sql} AS high"
    )
    bounds_lookup = Lookup.of(
        df.groupBy("city", *by).agg(*bounds, *also), ["city", *by]
    )
    bin_index = expr(
        f"int(least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})) AS bin"
    )
    return (
        bounds_lookup.attach(df)
        .groupBy(*bounds_lookup.values.columns, bin_index)
        .agg(*map(expr, agg_exprs))
    )


def _bin_edge_exprs(bins: int) -> tuple[str, str]:
    return (
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
    )
