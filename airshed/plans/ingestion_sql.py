"""DuckDB SQL reference implementations of the ``ingestion`` queries."""

from airshed.columns import (
    FEATURE_ROW_COLUMNS,
    POLLUTANTS,
    READING_VALUES,
    STORED_COLUMNS,
    TARGETS,
    WEATHER,
)
from airshed.plans.common_sql import (
    CLOCK,
    AQI_SQL,
    NEWEST_READINGS,
    NEWEST_WEATHER,
    SERIES,
    STORE,
    cap_outliers_sql,
    clean_series_sql,
    format_each,
    first_per_key,
    comma_separated,
    nearest_weather_sql,
    with_features,
)

_MEASUREMENT_COLUMNS = comma_separated(("city", "ts", *READING_VALUES, *WEATHER))
_HAS_CORE_VALUES = format_each("{0} IS NOT NULL", (*POLLUTANTS, *WEATHER), " AND ")


def _validate_payloads(source: str, array_paths: list[str]) -> str:
    length = f"json_array_length(doc, '{array_paths[0]}')"
    has_valid_shape = format_each(
        f"json_type(doc, '{{0}}') = 'ARRAY' AND json_array_length(doc, '{{0}}') = {length}",
        array_paths,
        " AND ",
    )
    return f"""(
        SELECT '{source}' AS source, payload_id, city, copies, doc,
            CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                 WHEN ({has_valid_shape}) IS NOT TRUE THEN 'bad_shape'
                 WHEN {length} = 0 THEN 'empty' ELSE 'ok' END AS verdict,
            if(verdict = 'ok', {length}, 0)::INT AS n_entries
        FROM (SELECT payload_id, city, http_status, try_cast(body AS JSON) AS doc, count(*) AS copies
              FROM {source}_payloads GROUP BY ALL))"""


def _cast_json_value(json_expr: str, sql_type: str) -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"if(json_type({json_expr}) IN ({allowed_types}), try_cast({json_expr} AS {sql_type}), NULL)"


_VALIDATED_POLLUTION = _validate_payloads("pollution", ["$.list"])
_VALIDATED_WEATHER = _validate_payloads(
    "weather", [f"$.hourly.{name}" for name in ("time", *WEATHER)]
)

VALIDATE_PAYLOADS = f"SELECT * EXCLUDE (doc) FROM (FROM {_VALIDATED_POLLUTION} UNION ALL FROM {_VALIDATED_WEATHER})"

PARSE_POLLUTION_PAYLOADS = f"""
    SELECT payload_id, position::INT AS position, city, to_timestamp({_cast_json_value("(entry->'dt')", "BIGINT")}) AS ts,
        {format_each(_cast_json_value("(entry->'$.components.{0}')", "DOUBLE") + " AS {0}", POLLUTANTS)},
        {_cast_json_value("(entry->'$.main.aqi')", "INT")} AS us_aqi
    FROM (SELECT payload_id, city, unnest(range(n_entries)) AS position, unnest(doc->'$.list[*]') AS entry
          FROM {_VALIDATED_POLLUTION} WHERE verdict = 'ok')
    WHERE ts IS NOT NULL"""

PARSE_WEATHER_PAYLOADS = f"""
    SELECT payload_id, position::INT AS position, city,
        try_strptime(time, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS ts,
        {format_each(_cast_json_value("{0}", "DOUBLE") + " AS {0}", WEATHER)}
    FROM (SELECT payload_id, city, unnest(range(n_entries)) AS position, unnest(doc->>'$.hourly.time[*]') AS time,
              {format_each("unnest(doc->'$.hourly.{0}[*]') AS {0}", WEATHER)}
          FROM {_VALIDATED_WEATHER} WHERE verdict = 'ok')
    WHERE ts IS NOT NULL AND length(time) = 16"""

_PARSED_POLLUTION = first_per_key(
    f"({PARSE_POLLUTION_PAYLOADS})", "payload_id DESC, position"
)
_PARSED_WEATHER = first_per_key(
    f"({PARSE_WEATHER_PAYLOADS})", "payload_id DESC, position"
)

POLLUTION_HISTORY = f"SELECT city, ts, {comma_separated(READING_VALUES)}, {AQI_SQL} AS real_aqi FROM {_PARSED_POLLUTION}"


def _build_feature_rows(series: str) -> str:
    return with_features(
        cap_outliers_sql(
            f"(SELECT *, {AQI_SQL} AS real_aqi FROM {clean_series_sql(series)})"
        )
    )


BACKFILL_FEATURES = f"""
    WITH series AS (
        SELECT {_MEASUREMENT_COLUMNS} FROM {_PARSED_POLLUTION} JOIN {_PARSED_WEATHER} USING (city, ts)
        WHERE ts BETWEEN {CLOCK} - INTERVAL 2160 HOUR AND {CLOCK})
    SELECT {comma_separated((*FEATURE_ROW_COLUMNS, *TARGETS))} FROM {_build_feature_rows("series")}"""


def _build_hourly_run(store: str, hours_ago: int) -> str:
    clock = f"({CLOCK} - INTERVAL {hours_ago} HOUR)"
    new_rows = f"(SELECT {_MEASUREMENT_COLUMNS} FROM arrivals WHERE ts BETWEEN {clock} - INTERVAL 1 HOUR AND {clock})"
    series = f"""(
        FROM {new_rows} UNION ALL
        SELECT {_MEASUREMENT_COLUMNS} FROM {store} SEMI JOIN {new_rows} USING (city) ANTI JOIN {new_rows} USING (city, ts)
        WHERE ts BETWEEN {clock} - INTERVAL 200 HOUR AND {clock})"""
    return f"""
        SELECT {comma_separated(FEATURE_ROW_COLUMNS)}, {clock} AS written_at FROM {_build_feature_rows(series)}
        WHERE ts >= {clock} - INTERVAL 1 HOUR AND {_HAS_CORE_VALUES}"""


_ARRIVALS_CTE = f"arrivals AS MATERIALIZED {nearest_weather_sql(_PARSED_POLLUTION, _PARSED_WEATHER)}"

HOURLY_INGEST = f"WITH {_ARRIVALS_CTE} SELECT * EXCLUDE (written_at) FROM ({_build_hourly_run(STORE, 0)})"

CONTINUOUS_INGEST = f"""
    WITH {_ARRIVALS_CTE},
    days AS (SELECT DISTINCT city, floor(epoch(ts) / 86400)::BIGINT * 86400 AS midnight FROM arrivals),
    series AS MATERIALIZED (
        SELECT * REPLACE (midnight || ' ' || city AS city), days.city AS own_city
        FROM (SELECT {_MEASUREMENT_COLUMNS}, true AS arrived FROM arrivals UNION ALL
              SELECT {_MEASUREMENT_COLUMNS}, false FROM {STORE} ANTI JOIN arrivals USING (city, ts))
        JOIN days USING (city)
        WHERE epoch(ts) >= midnight - 200 * 3600 AND epoch(ts) < midnight + 86400)
    SELECT own_city AS city, {comma_separated(FEATURE_ROW_COLUMNS[1:])} FROM {_build_feature_rows("series")}
    WHERE arrived AND epoch(ts) >= midnight AND {_HAS_CORE_VALUES}"""

_REPLAYED_RUNS = comma_separated(
    f"""run_{hours_ago} AS MATERIALIZED ({_build_hourly_run(f"store_{hours_ago + 1}", hours_ago)}),
        store_{hours_ago} AS MATERIALIZED (
            FROM store_{hours_ago + 1} ANTI JOIN run_{hours_ago} USING (city, ts)
            UNION ALL SELECT {_MEASUREMENT_COLUMNS} FROM run_{hours_ago})"""
    for hours_ago in reversed(range(6))
)
HOURLY_INGEST_REPLAY = f"""
    WITH {_ARRIVALS_CTE}, store_6 AS (SELECT {_MEASUREMENT_COLUMNS} FROM {STORE}), {_REPLAYED_RUNS}
    FROM {first_per_key(f"({format_each('FROM run_{0}', range(6), ' UNION ALL ')})", "written_at DESC")}"""

INGEST_CATCH_UP = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT {_MEASUREMENT_COLUMNS} FROM {nearest_weather_sql(NEWEST_READINGS, NEWEST_WEATHER)} a
        WHERE NOT coalesce(ts <= (SELECT max(ts) FROM feature_store s WHERE s.city = a.city), false)),
    series AS (
        FROM arrivals UNION ALL
        SELECT {_MEASUREMENT_COLUMNS} FROM {STORE} s
        WHERE ts >= (SELECT min(ts) FROM arrivals a WHERE a.city = s.city) - INTERVAL 200 HOUR)
    SELECT {comma_separated(FEATURE_ROW_COLUMNS)} FROM {_build_feature_rows("series")} SEMI JOIN arrivals USING (city, ts)
    WHERE {_HAS_CORE_VALUES}"""

UPSERT_READINGS = f"""
    SELECT city, ts, {format_each("if(reading_id IS NULL, s.{0}, r.{0}) AS {0}", READING_VALUES)}, real_aqi, {comma_separated(WEATHER)}
    FROM {STORE} s FULL JOIN {NEWEST_READINGS} r USING (city, ts)"""

UPSERT_COUNTS = f"""
    SELECT city,
        count(*) FILTER (doc_id IS NULL) AS inserted,
        count(*) FILTER (in_both AND differs) AS updated,
        count(*) FILTER (in_both AND NOT differs) AS unchanged,
        count(*) FILTER (reading_id IS NULL) AS untouched
    FROM (SELECT city, doc_id, reading_id, doc_id IS NOT NULL AND reading_id IS NOT NULL AS in_both,
              {format_each("s.{0} IS DISTINCT FROM r.{0}", READING_VALUES, " OR ")} AS differs
          FROM {STORE} s FULL JOIN {NEWEST_READINGS} r USING (city, ts))
    GROUP BY city"""

EXPORT_CITY_SERIES = f"SELECT {comma_separated(STORED_COLUMNS)}, row_number() OVER ({SERIES}) - 1 AS row_no FROM {STORE}"
