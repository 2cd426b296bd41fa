"""DuckDB SQL equivalents of the ``splits`` queries that use no random sampling."""

from habitscore.plans.common_sql import LONG_HISTORIES, TRAINING_VISITS, latest

LABEL_PAIRS = f"""
    SELECT client_id, category_id, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
        count(*) OVER (PARTITION BY client_id)::INTEGER AS client_labels,
        bool_or(visit_id IN (SELECT visit_id FROM ({latest(TRAINING_VISITS, 1)}))) AS is_latest
    FROM ({TRAINING_VISITS}) GROUP BY client_id, category_id"""

VISIT_FOLDS = f"""
    SELECT visit_id, client_id, category_id,
        row_number() OVER (PARTITION BY category_id ORDER BY client_id, visit_date, visit_id) AS class_rank,
        ((class_rank - 1) * 5 // count(*) OVER (PARTITION BY category_id))::INTEGER AS fold
    FROM ({TRAINING_VISITS})"""

LONG_HISTORY_VISITS = (
    f"SELECT visit_id, client_id, client_visits FROM ({LONG_HISTORIES})"
)
