"""DuckDB reference SQL for the ``explaining`` queries that read the explanation log."""

from airshed.plans.common_sql import nan_to_null

_ATTRIBUTIONS = nan_to_null("attributions", ["feature_value", "contribution"])

IMPORTANCE_COMPARISON = f"""
    SELECT *, row_number() OVER (ORDER BY average DESC NULLS LAST, feature)::INT AS rank, rank <= 20 AS top_20
    FROM (SELECT feature, avg(abs(contribution)) FILTER (model = 'forest') AS forest,
              avg(abs(contribution)) FILTER (model = 'boosted') AS boosted, list_avg([forest, boosted]) AS average
          FROM {_ATTRIBUTIONS} WHERE model IN ('forest', 'boosted') GROUP BY feature)"""

_RANKED_FEATURES = f"(FROM ({IMPORTANCE_COMPARISON}) WHERE average IS NOT NULL)"

IMPORTANCE_BY_CATEGORY = f"""
    SELECT CASE WHEN regexp_matches(name, 'lag') THEN 'Lag Features'
                WHEN regexp_matches(name, 'roll_mean') THEN 'Rolling Mean'
                WHEN regexp_matches(name, 'roll_std') THEN 'Rolling Std'
                WHEN regexp_matches(name, 'pm|co|no2|so2|o3') THEN 'Pollutants'
                WHEN regexp_matches(name, 'temp|humidity|wind|pressure') THEN 'Weather'
                WHEN regexp_matches(name, 'hour|day|dow|weekend') THEN 'Temporal'
                WHEN regexp_matches(name, '_x_') THEN 'Interactions' ELSE 'Other' END AS category,
        count(*) AS n_features, sum(average) AS total_importance, avg(average) AS mean_importance,
        row_number() OVER (ORDER BY total_importance DESC, category)::INT AS rank
    FROM (SELECT lower(feature) AS name, average FROM {_RANKED_FEATURES}) GROUP BY 1"""

DEPENDENCE_POINTS = f"""
    SELECT attribution_id, feature, rank, city, ts, feature_value, contribution
    FROM {_ATTRIBUTIONS} JOIN {_RANKED_FEATURES} USING (feature) WHERE rank <= 5 AND model = 'boosted' AND contribution IS NOT NULL"""

FEATURE_SELECTION = f"""
    SELECT count(*) AS n_features, any_value(high) AS keep_threshold, any_value(low) AS remove_threshold,
        count(*) FILTER (average >= high) AS n_keep, count(*) FILTER (average <= low) AS n_remove,
        array_to_string((list(feature ORDER BY rank) FILTER (average >= high))[:15], ', ') AS keep_list,
        array_to_string((list(feature ORDER BY rank) FILTER (average <= low))[:10], ', ') AS remove_list,
        100 * n_remove / nullif(n_features, 0) AS reduction_pct
    FROM (SELECT *, quantile_cont(average, 0.7::DOUBLE) OVER () AS high,
              quantile_cont(average, 0.2::DOUBLE) OVER () AS low
          FROM {_RANKED_FEATURES})"""
