"""DuckDB reference queries for :mod:`returnrisk.plans.evaluation`."""

from returnrisk.plans.inputs_sql import number

_EVALUATION_CTES = f"""
scores AS (
    FROM holdout_scores
    WHERE is_rto IN (0, 1) AND probability BETWEEN 0 AND 1 AND {number("probability")} IS NOT NULL
),
decisions AS (
    SELECT run_id,
           count(*) FILTER (is_rto = 0 AND probability <= 0.5) AS tn,
           count(*) FILTER (is_rto = 0 AND probability > 0.5) AS fp,
           count(*) FILTER (is_rto = 1 AND probability <= 0.5) AS fn,
           count(*) FILTER (is_rto = 1 AND probability > 0.5) AS tp,
           (tp + tn) / count(*) AS accuracy,
           if(tp = 0, 0, tp / (tp + fp)) AS "precision",
           if(tp = 0, 0, tp / (tp + fn)) AS recall,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
    FROM scores GROUP BY run_id
),
points AS (
    SELECT run_id, row_number() OVER falling AS point_index, probability AS threshold,
           (sum(count(*)) OVER falling)::BIGINT AS flagged,
           sum(sum(is_rto)) OVER falling / flagged AS "precision",
           sum(sum(is_rto)) OVER falling
               / nullif(sum(sum(is_rto)) OVER (PARTITION BY run_id), 0) AS recall
    FROM scores GROUP BY run_id, probability
    WINDOW falling AS (PARTITION BY run_id ORDER BY probability DESC)
    UNION ALL
    SELECT DISTINCT run_id, 0, NULL, 0, 1, 0 FROM scores
),
trapezoids AS (
    SELECT run_id,
           (recall - lag(recall) OVER path) * ("precision" + lag("precision") OVER path) / 2 AS area
    FROM points WINDOW path AS (PARTITION BY run_id ORDER BY point_index)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY probability)
                  + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank
    FROM scores
),
rank_sums AS (
    SELECT run_id, count(*) FILTER (is_rto = 1) AS returned,
           count(*) FILTER (is_rto = 0) AS delivered,
           (sum(mid_rank * is_rto) - returned * (returned + 1) / 2)
               / nullif(returned * delivered, 0) AS roc_auc
    FROM ranked GROUP BY run_id
),
areas AS (
    SELECT rank_sums.*, if(roc_auc IS NULL, NULL, area) AS pr_auc
    FROM rank_sums
    JOIN (SELECT run_id, sum(area) AS area FROM trapezoids GROUP BY ALL) USING (run_id)
),
judged AS (FROM decisions JOIN areas USING (run_id))"""

_METRICS = ("accuracy", '"precision"', "recall", "f1_score", "roc_auc", "pr_auc")
_ROUNDED_METRICS = ", ".join(
    f"round_even({name} * 10000, 0) / 10000 AS {name}" for name in _METRICS
)

DECISION_METRICS = f"WITH {_EVALUATION_CTES} SELECT * FROM decisions"

PRECISION_RECALL_POINTS = f"WITH {_EVALUATION_CTES} SELECT * FROM points"

CURVE_AREAS = f"WITH {_EVALUATION_CTES} SELECT * FROM areas"

LEADERBOARD = f"""
WITH {_EVALUATION_CTES}
SELECT run_id, session_id, model_name, {_ROUNDED_METRICS},
       row_number() OVER (
           PARTITION BY session_id ORDER BY judged.f1_score DESC, started_at, run_id) = 1 AS is_best
FROM training_runs JOIN judged USING (run_id)
WHERE status = 'FINISHED'"""

BEST_MODEL_CONFUSION_MATRIX = f"""
SELECT run_id, session_id, model_name,
       unnest(['Delivered', 'Delivered', 'RTO', 'RTO']) AS actual,
       unnest(['Delivered', 'RTO', 'Delivered', 'RTO']) AS predicted,
       unnest([tn, fp, fn, tp]) AS orders
FROM ({LEADERBOARD}) JOIN ({DECISION_METRICS}) USING (run_id)
WHERE is_best"""

RUN_LOG = f"""
WITH {_EVALUATION_CTES}
SELECT training_runs.*, {", ".join(_METRICS)},
       '[[' || tn || ',' || fp || '],[' || fn || ',' || tp || ']]' AS confusion_matrix
FROM training_runs LEFT JOIN judged USING (run_id)"""

TOP_FEATURES = """
SELECT (row_number() OVER (ORDER BY coefficient DESC, feature))::INT AS rank, feature,
       coefficient AS importance
FROM deployed_model WHERE feature != 'intercept'
QUALIFY rank <= 15"""
