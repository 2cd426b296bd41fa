"""Jobs that route visits to two tables in a single pass. A rerun overwrites both tables together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.operators.exports import EXPORTED_COLUMNS, parse_exports
from habitscore.operators.joins import lookup_join
from habitscore.operators.splits import SPLIT_NAMES
from habitscore.operators.validation import with_failed_rules
from habitscore.sources.versions import replace_tables


def load_exports(exports: DataFrame, output_dir: str) -> list[DataFrame]:
    """Parse valid export lines into typed ``visits``, write the rest to ``quarantine``, and return both tables."""
    table_columns = {
        "visits": ["line_id", *EXPORTED_COLUMNS],
        "quarantine": [*exports.columns, "status"],
    }
    parsed_lines = parse_exports(exports).withColumn(
        "table", F.expr("if(status = 'ok', 'visits', 'quarantine')")
    )
    return replace_tables(parsed_lines, output_dir, table_columns)


def quarantine_visits(visits: DataFrame, output_dir: str) -> list[DataFrame]:
    """Write and return ``visits`` (valid rows, unchanged) and ``quarantine`` (invalid rows with their failed rules)."""
    table_columns = {
        "visits": visits.columns,
        "quarantine": [*visits.columns, "broken_rules"],
    }
    target_table = F.expr("if(broken_rules IS NULL, 'visits', 'quarantine')")
    return replace_tables(
        with_failed_rules(visits).withColumn("table", target_table),
        output_dir,
        table_columns,
    )


def write_split(
    labelled_visits: DataFrame, client_split: DataFrame, output_dir: str
) -> list[DataFrame]:
    """Write and return the ``train`` and ``test`` visits for a client-level split."""
    assignments = client_split.select("client_id", F.col("side").alias("table"))
    assigned_visits = lookup_join(
        labelled_visits, assignments, ["client_id"], "visit_id"
    )
    return replace_tables(
        assigned_visits, output_dir, dict.fromkeys(SPLIT_NAMES, labelled_visits.columns)
    )
