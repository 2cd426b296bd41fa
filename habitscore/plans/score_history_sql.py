"""DuckDB reference SQL for the ``score_history`` queries."""

from habitscore.plans.common_sql import (
    FINITE,
    VALID_SCORES,
    expand_template,
    labelled_scores_sql,
)

_PROBABILITIES = ("proba_0", "proba_1", "proba_2")
_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")

_LATEST_SCORES = f"""
    SELECT * FROM ({VALID_SCORES})
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY inference_date DESC) = 1"""


def _class_counts_sql(scores_sql: str, group_expr: str) -> str:
    """Build SQL that counts true positives, labels and predictions per observed class in each group of scores."""
    return f"""
        SELECT {group_expr} AS grp, class, count(*) FILTER (label = prediction) AS hits,
            count(*) FILTER (label = class) AS labels, count(*) FILTER (prediction = class) AS predictions
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM ({labelled_scores_sql(scores_sql)}))
        GROUP BY ALL"""


def _group_metrics_sql(scores_sql: str, group_expr: str) -> str:
    return f"""
        SELECT grp, sum(labels)::BIGINT AS clients, sum(hits) / sum(labels) AS accuracy,
            avg(2 * hits / (labels + predictions)) AS macro_f1
        FROM ({_class_counts_sql(scores_sql, group_expr)}) GROUP BY grp"""


CURRENT_SCORES = f"SELECT * EXCLUDE (prediction), prediction AS predicted_class FROM ({_LATEST_SCORES})"

STORED_RUNS = f"""
    SELECT inference_date, count(*) AS stored_rows, count(DISTINCT client_id) AS clients,
        count(*) FILTER (proba_0 + proba_1 + proba_2 IS NULL) AS incomplete_rows,
        {expand_template("avg({0}) AS mean_{0}", _PROBABILITIES)}
    FROM (SELECT * REPLACE ({expand_template(FINITE + " AS {0}", _PROBABILITIES)}) FROM client_scores) GROUP BY inference_date"""

CONFUSION_MATRIX = f"""
    SELECT label, prediction, count(client_id) AS clients
    FROM (SELECT label, unnest([0, 1, 2]) AS prediction FROM (SELECT unnest([0, 1, 2]) AS label)) cells
    LEFT JOIN ({labelled_scores_sql(_LATEST_SCORES)}) USING (label, prediction) GROUP BY label, prediction"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT class, hits, labels AS support, hits / greatest(predictions, 1) AS precision_score,
            hits / greatest(labels, 1) AS recall_score, 2 * hits / (labels + predictions) AS f1_score
        FROM ({_class_counts_sql(_LATEST_SCORES, "'all'")})
    ), totals AS (
        SELECT coalesce(sum(support), 0)::BIGINT AS support, coalesce(sum(hits) / sum(support), 0) AS accuracy,
            {expand_template("coalesce(avg({0}), 0) AS macro_{0}", _METRIC_COLUMNS)},
            {expand_template("coalesce(sum({0} * support) / sum(support), 0) AS weighted_{0}", _METRIC_COLUMNS)}
        FROM classes
    )
    SELECT 'class ' || class AS row_name, {", ".join(_METRIC_COLUMNS)}, support FROM classes
    UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, support FROM totals
    UNION ALL SELECT 'macro avg', {expand_template("macro_{0}", _METRIC_COLUMNS)}, support FROM totals
    UNION ALL SELECT 'weighted avg', {expand_template("weighted_{0}", _METRIC_COLUMNS)}, support FROM totals"""

RANKED_RUNS = f"""
    SELECT grp AS inference_date, clients, accuracy * 100 AS accuracy_percent, macro_f1,
        row_number() OVER (ORDER BY round(macro_f1, 9) DESC, grp)::INTEGER AS run_rank
    FROM ({_group_metrics_sql(VALID_SCORES, "inference_date")})"""

GYM_METRICS = f"""
    SELECT gym_id, gym_label, coalesce(clients, 0) AS clients, accuracy, macro_f1
    FROM gyms LEFT JOIN ({_group_metrics_sql(_LATEST_SCORES, "home_gym_id")}) ON gym_id = grp"""

TOP_CLIENTS = f"""
    SELECT home_gym_id,
        row_number() OVER (PARTITION BY home_gym_id ORDER BY proba_2 DESC, client_id)::INTEGER AS gym_rank,
        client_id, proba_2, inference_date
    FROM ({_LATEST_SCORES}) JOIN members USING (client_id) WHERE home_gym_id IS NOT NULL QUALIFY gym_rank <= 20"""

CLASS_TRANSITIONS = f"""
    SELECT inference_date, from_class, prediction AS to_class, count(*) AS clients, avg(shift) AS mean_shift
    FROM (
        SELECT *, lag(prediction) OVER runs AS from_class,
            ({expand_template("abs({0} - lag({0}) OVER runs)", _PROBABILITIES, " + ")}) / 2 AS shift
        FROM ({VALID_SCORES}) WINDOW runs AS (PARTITION BY client_id ORDER BY inference_date)
    ) WHERE from_class IS NOT NULL GROUP BY ALL"""

SCORE_OUTCOMES = f"""
    SELECT s.client_id, inference_date, prediction,
        count(visit_id) FILTER (visit_date <= inference_date + INTERVAL 30 DAY) AS visits_next_30_days,
        first(category_id ORDER BY visit_date, visit_id) FILTER (category_id IN (0, 1, 2)) AS next_label,
        min(visit_date) FILTER (category_id IN (0, 1, 2)) AS next_label_date
    FROM ({VALID_SCORES}) s LEFT JOIN visits v ON v.client_id = s.client_id AND visit_date > inference_date
    GROUP BY ALL"""

RANKING_QUALITY = f"""
    WITH scored AS (
        SELECT inference_date, label, unnest([0, 1, 2]) AS category_id, unnest([proba_0, proba_1, proba_2]) AS chance
        FROM ({labelled_scores_sql(VALID_SCORES)})
    ), placed AS (
        SELECT *, label = category_id AS positive, row_number() OVER (ranking ORDER BY chance DESC) AS place,
            count(*) FILTER (label = category_id) OVER ranking AS positives,
            count(*) FILTER (label != category_id) OVER (ranking ORDER BY chance) AS not_above
        FROM scored WINDOW ranking AS (PARTITION BY inference_date, category_id)
    ), shared AS (
        SELECT *, avg(1 / log2(place + 1)) OVER tie AS gain, count(*) FILTER (NOT positive) OVER tie AS tied
        FROM placed WINDOW tie AS (PARTITION BY inference_date, category_id, chance)
    )
    SELECT inference_date, category_id, positives, count(*) - positives AS negatives,
        sum(not_above - tied / 2) FILTER (positive) / nullif(positives * (count(*) - positives), 0) AS auc,
        coalesce(sum(gain) FILTER (positive) / sum(1 / log2(place + 1)) FILTER (place <= positives), 0) AS ndcg
    FROM shared GROUP BY inference_date, category_id, positives"""
