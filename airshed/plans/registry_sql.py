"""DuckDB SQL reference implementations of the ``registry`` queries."""

from airshed.plans.common_sql import TODAY, comma_separated, round_half_even


def _extract_metric(key: str) -> str:
    return f"if(isnan(metrics['{key}']), NULL, metrics['{key}'])"


_RUNS = f"(SELECT *, {_extract_metric('RMSE_avg')} AS error, epoch_ms(start_ms)::DATE = {TODAY} AS is_today FROM model_runs)"

REGISTER_RUNS = f"""
    SELECT run_id, model_name,
        (SELECT coalesce(max(version), 0) FROM model_versions v WHERE v.model_name = r.model_name)
            + row_number() OVER (PARTITION BY model_name ORDER BY start_ms, run_id) AS version,
        'None' AS stage, error AS rmse_avg
    FROM {_RUNS} r ANTI JOIN model_versions USING (run_id) WHERE error IS NOT NULL"""

PROMOTE_BEST_VERSIONS = f"""
    WITH winners AS (
        SELECT v.model_name, version AS winner FROM model_versions v JOIN {_RUNS} USING (run_id)
        WHERE is_today AND error IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY v.model_name ORDER BY error, version) = 1)
    SELECT model_name, version, stage AS old_stage,
        CASE WHEN winner IS NULL THEN stage WHEN version = winner THEN 'Production'
             WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage
    FROM model_versions LEFT JOIN winners USING (model_name)"""

PRODUCTION_MODELS = """
    WITH serving AS (
        SELECT * FROM model_versions WHERE stage = 'Production'
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1)
    SELECT n.model_name, if(version IS NULL, 'no_production', if(inputs IS NULL, 'no_signature', 'ok')) AS status,
        version, run_id, run_name, inputs
    FROM (SELECT DISTINCT model_name FROM model_versions) n
    LEFT JOIN serving USING (model_name) LEFT JOIN model_runs USING (run_id)"""

RUN_LOG_ENTRIES = """
    SELECT run_id, kind, name, model_name, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS started_at, text_value,
        if(isnan(number_value), NULL, number_value) AS number_value
    FROM (SELECT *, 'param' AS kind, unnest(map_keys(params)) AS name, unnest(map_values(params)) AS text_value
          FROM model_runs
          UNION ALL BY NAME
          SELECT *, 'metric' AS kind, unnest(map_keys(metrics)) AS name, unnest(map_values(metrics)) AS number_value
          FROM model_runs)"""
