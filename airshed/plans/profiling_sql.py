"""DuckDB SQL reference implementations of the ``profiling`` queries, except the two nondeterministic sketch queries."""

from itertools import product

from airshed.columns import FEATURE_ROW_COLUMNS, MEASURES, POLLUTANTS, TARGETS, WEATHER
from airshed.plans.common_sql import (
    DAY,
    FEATURES,
    STORE,
    UTC,
    format_each,
    label,
    rolling_aggregate,
)


def compute_correlations(source_sql: str, column_pairs) -> str:
    """Build SQL for the pairwise-complete row count and Pearson correlation per city and column pair."""
    unpivoted_sql = " UNION ALL ".join(
        f"""SELECT city, '{a}' AS column_a, '{b}' AS column_b,
                if({b} IS NULL, NULL, {a}) AS a, if({a} IS NULL, NULL, {b}) AS b FROM source"""
        for a, b in column_pairs
    )
    return f"""(
        WITH source AS {source_sql}
        SELECT city, column_a, column_b, count(a) AS n_pairs,
            if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
        FROM ({unpivoted_sql}) GROUP BY ALL)"""


_UNPIVOTED_MEASURES = format_each(
    f"SELECT city, '{{0}}' AS column_name, {{0}}::DOUBLE AS value FROM {STORE}",
    MEASURES,
    " UNION ALL ",
)
_INDEX_VALUES = f"(SELECT city, ts, real_aqi FROM {STORE} WHERE real_aqi IS NOT NULL)"
_INDEX_WITH_IQR_FENCES = f"""(
    SELECT *, quantile_cont(real_aqi, 0.25::DOUBLE) OVER box AS q1,
        quantile_cont(real_aqi, 0.5::DOUBLE) OVER box AS median,
        quantile_cont(real_aqi, 0.75::DOUBLE) OVER box AS q3,
        q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high
    FROM (SELECT *, unnest([0, month({UTC})])::INT AS month FROM {_INDEX_VALUES})
    WINDOW box AS (PARTITION BY city, month))"""

DESCRIBE_COLUMNS = f"""
    SELECT city, column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, {format_each("quantile_cont(value, 0.{0}::DOUBLE) AS p{0}", (25, 50, 75))},
        max(value) AS max_value
    FROM ({_UNPIVOTED_MEASURES}) GROUP BY ALL"""

NULL_PROFILE = f"""
    SELECT city, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
        row_number() OVER (PARTITION BY city ORDER BY n_null DESC, column_name)::INT AS rank
    FROM ({_UNPIVOTED_MEASURES}) GROUP BY 1, 2"""


def _build_histogram(num_bins: int) -> str:
    return f"""
        WITH ranges AS (
            SELECT city, if(min(real_aqi) = max(real_aqi), 0.5, 0)::DOUBLE AS pad,
                min(real_aqi) - pad AS lo, max(real_aqi) + pad AS hi
            FROM {_INDEX_VALUES} GROUP BY city),
        binned AS (
            SELECT city, real_aqi, if(real_aqi = hi, {num_bins - 1}, floor({num_bins} * (real_aqi - lo) / (hi - lo)))::INT bin
            FROM {_INDEX_VALUES} JOIN ranges USING (city))
        SELECT city, bin, lo + bin * (hi - lo) / {num_bins} AS bin_low, lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high,
            count(real_aqi) AS n_values
        FROM (SELECT *, unnest(range({num_bins}))::INT AS bin FROM ranges) LEFT JOIN binned USING (city, bin)
        GROUP BY ALL"""


INDEX_HISTOGRAM = _build_histogram(50)

INDEX_DENSITY = f"""
    WITH bins AS ({_build_histogram(200)}),
    widths AS (
        SELECT city, count(*) AS n, stddev_samp(real_aqi) / n ** 0.2 AS h, (max(real_aqi) - min(real_aqi)) / 200 AS step
        FROM {_INDEX_VALUES} GROUP BY city HAVING step > 0),
    kernel AS (
        SELECT city, apart, exp(-((apart * step / h) ** 2) / 2) AS height,
            height / sum(height) OVER (PARTITION BY city) / step / n AS weight
        FROM (SELECT *, unnest(range(-199, 200)) AS apart FROM widths))
    SELECT city, point, (bin_low + bin_high) / 2 AS real_aqi, density
    FROM (SELECT city, (bin + apart)::INT AS point, sum(n_values * weight) AS density
          FROM bins JOIN kernel USING (city) GROUP BY ALL)
    JOIN (SELECT *, bin AS point FROM bins) USING (city, point)"""

_MEASURE_AND_INDEX = format_each(
    f"SELECT city, '{{0}}' AS measure, {{0}} AS x, real_aqi FROM {STORE} WHERE x IS NOT NULL AND real_aqi IS NOT NULL",
    (*POLLUTANTS, *WEATHER),
    " UNION ALL ",
)
INDEX_RESPONSE = f"""
    WITH ranged AS (
        SELECT *, if(min(x) OVER own = max(x) OVER own, 0.5, 0)::DOUBLE AS pad,
            min(x) OVER own - pad AS lo, max(x) OVER own + pad AS hi
        FROM ({_MEASURE_AND_INDEX}) WINDOW own AS (PARTITION BY city, measure))
    SELECT city, measure, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
        count(*) AS n_rows, {format_each("{0}(real_aqi) AS {0}_aqi", ("avg", "min", "max"))}
    FROM (SELECT *, if(x = hi, 19, floor(20 * (x - lo) / (hi - lo)))::INT AS bin FROM ranged) GROUP BY ALL"""

INDEX_BOX_BY_MONTH = f"""
    SELECT city, month, count(*) AS n_values, q1, median, q3,
        min(real_aqi) FILTER (real_aqi >= low) AS whisker_low, max(real_aqi) FILTER (real_aqi <= high) AS whisker_high,
        count(*) FILTER (real_aqi NOT BETWEEN low AND high) AS n_outliers
    FROM {_INDEX_WITH_IQR_FENCES} GROUP BY ALL"""

INDEX_OUTLIERS = f"""
    SELECT city, ts, real_aqi, if(real_aqi > high, 'high', 'low') AS side, if(real_aqi > high, high, low) AS fence
    FROM {_INDEX_WITH_IQR_FENCES} WHERE month = 0 AND real_aqi NOT BETWEEN low AND high"""

MONTHLY_INDEX = f"""
    WITH dated AS (SELECT city, real_aqi, date_trunc('month', {DAY}) AS month FROM {STORE})
    SELECT city, last_day(month) AS month_end, avg(real_aqi) AS avg_aqi, count(real_aqi) AS n_values
    FROM (SELECT city, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM dated GROUP BY city)
    LEFT JOIN dated USING (city, month) GROUP BY ALL"""

HOURLY_GRID = f"""
    WITH hourly AS (SELECT *, floor(epoch(ts) / 3600)::BIGINT AS hour FROM {STORE}),
    grid AS (
        SELECT city, hour, count(ts) AS n_rows, avg(pm2_5) AS pm2_5, avg(real_aqi) AS real_aqi
        FROM (SELECT city, unnest(generate_series(min(hour), max(hour))) AS hour FROM hourly GROUP BY city)
        LEFT JOIN hourly USING (city, hour) GROUP BY ALL)
    SELECT g.city, to_timestamp(g.hour * 3600) AS hour_start, g.n_rows, g.pm2_5, g.real_aqi,
        y.real_aqi AS aqi_24h_before
    FROM grid g LEFT JOIN grid y ON y.city = g.city AND y.hour = g.hour - 24"""

HOURLY_PROFILE = f"""
    SELECT city, hour({UTC})::INT AS hour, count(*) AS n_values, avg(real_aqi) AS avg_aqi,
        avg_aqi - 1.96 * stddev_samp(real_aqi) / sqrt(n_values) AS band_low,
        avg_aqi + 1.96 * stddev_samp(real_aqi) / sqrt(n_values) AS band_high
    FROM {_INDEX_VALUES} GROUP BY 1, 2"""

SMOOTHED_INDEX = f"SELECT city, ts, real_aqi, {rolling_aggregate('avg', 'real_aqi', 23, 0)} AS aqi_24h_avg FROM {STORE}"

INDEX_LEVEL_COUNTS = f"""
    SELECT city, {label("real_aqi", "Unhealthy (Sensitive)")} AS label, count(*) AS n_rows,
        row_number() OVER (PARTITION BY city ORDER BY n_rows DESC, label)::INT AS rank
    FROM {STORE} GROUP BY 1, 2"""

SERIES_PREVIEW = f"""
    SELECT city, side, row_number() OVER (PARTITION BY city, side ORDER BY ts)::INT AS place,
        ts, {format_each("{0}", MEASURES)}
    FROM (SELECT *, 'head' AS side FROM {STORE} QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts) <= 5
          UNION ALL
          SELECT *, 'tail' FROM {STORE} QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC) <= 5)"""

POLLUTANT_CORRELATIONS = f"SELECT * FROM {compute_correlations(STORE, product((*POLLUTANTS, 'real_aqi'), repeat=2))}"

WEATHER_CORRELATIONS = f"""
    SELECT city, column_a AS measure, n_pairs, correlation,
        row_number() OVER (PARTITION BY city ORDER BY round(correlation, 6) DESC NULLS LAST, measure)::INT AS rank
    FROM {compute_correlations(STORE, product(WEATHER, ["real_aqi"]))}"""

INDEX_AUTOCORRELATION = f"""
    SELECT city, if(column_a = 'aqi_lag_1', 1, 24) AS lag_rows, n_pairs, correlation
    FROM {compute_correlations(FEATURES, product(["aqi_lag_1", "aqi_lag_24"], ["real_aqi"]))}"""

LAG_CORRELATIONS = f"SELECT * FROM {compute_correlations(FEATURES, product(['real_aqi', 'aqi_lag_1', 'aqi_lag_24'], repeat=2))}"

_COLUMNS = (*FEATURE_ROW_COLUMNS, *TARGETS)
FEATURE_INVENTORY = f"""
    SELECT column_name,
        CASE kind WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                  ELSE 'timestamp' END AS data_type,
        kind IN ('DOUBLE', 'INTEGER') AS is_numeric, n_values, n_rows - n_values AS n_null
    FROM (SELECT unnest([{format_each("'{0}'", _COLUMNS)}]) AS column_name,
              unnest([{format_each("count({0})", _COLUMNS)}]) AS n_values,
              unnest([{format_each("typeof(first({0}))", _COLUMNS)}]) AS kind, count(*) AS n_rows
          FROM {FEATURES})"""

EXPLORATION_REPORT = f"""
    SELECT city, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
        {format_each("count(*) - count({0})", MEASURES, " + ")} AS null_cells,
        avg(real_aqi) AS aqi_mean, stddev_samp(real_aqi) AS aqi_std, median(real_aqi) AS aqi_median,
        (SELECT count(*) FROM ({INDEX_OUTLIERS}) o WHERE o.city = s.city) AS n_outliers,
        any_value(particles.correlation) AS pm2_5_corr, any_value(daily.correlation) AS lag_24_corr
    FROM {STORE} s
    JOIN {compute_correlations(STORE, [("pm2_5", "real_aqi")])} particles USING (city)
    JOIN {compute_correlations(FEATURES, [("aqi_lag_24", "real_aqi")])} daily USING (city)
    GROUP BY city"""
