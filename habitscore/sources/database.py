"""Read from and append to relational database tables over JDBC."""

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.missing import non_finite_to_null
from habitscore.schema import (
    CLIENT_SCORES_SCHEMA,
    TABLE_SCHEMAS,
    VISITS_SCHEMA,
    conform_to_schema,
)
from habitscore.sources.history import validate_score_schema
from habitscore.sources.workspace import is_local

SCRATCH_JDBC_URL_KEY = "spark.habitscore.scratchJdbcUrl"

_JDBC_NUM_PARTITIONS = "8"
_JDBC_BATCH_SIZE = "10000"

# Reads of these tables are range-partitioned by row key. Other client tables are partitioned by client ID modulo the
# partition count, because the walk-in pass's ID is an outlier that would push all other clients into one range.
_ROW_KEYS = {"visits": "visit_id", "checkins": "checkin_id", "visit_exports": "line_id"}


def _conform_jdbc_columns(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    return conform_to_schema(df.toDF(*map(str.lower, df.columns)), schema, table)


def _build_visit_predicate(
    alias: str,
    stored: Mapping[str, str],
    gym_ids: Sequence[int],
    cutoff: datetime | None,
) -> str:
    """Build a predicate on ``alias`` requiring a client ID, a date up to any ``cutoff`` and a gym in ``gym_ids``."""
    client, date, gym = (
        f'{alias}."{stored[name]}"' for name in ("client_id", "visit_date", "gym_id")
    )
    date_filter = (
        f"<= CAST('{cutoff.isoformat(' ')}' AS TIMESTAMP)" if cutoff else "IS NOT NULL"
    )
    gym_list = ", ".join(f"{gym_id:d}" for gym_id in gym_ids)
    return f"{client} IS NOT NULL AND {date} {date_filter} AND " + (
        f"{gym} IN ({gym_list})" if gym_list else "1 = 0"
    )


def build_latest_visits_query(
    table: str,
    stored: Mapping[str, str],
    gym_ids: Sequence[int],
    count: int,
    cutoff: datetime | None,
) -> str:
    """Build standard SQL for each client's latest ``count`` visits to the given gyms.

    ``stored`` maps declared column names to their case-sensitive names in the database.
    """
    visit, client, date = (
        f'"{stored[name]}"' for name in ("visit_id", "client_id", "visit_date")
    )
    return f"""SELECT * FROM (
        SELECT v.*, ROW_NUMBER() OVER (PARTITION BY {client} ORDER BY {date} DESC, {visit} DESC) AS "visit_recency"
        FROM {table} v WHERE {_build_visit_predicate("v", stored, gym_ids, cutoff)}
    ) ranked WHERE "visit_recency" <= {count:d}"""


def build_latest_visits_query_without_windows(
    table: str,
    stored: Mapping[str, str],
    gym_ids: Sequence[int],
    count: int,
    cutoff: datetime | None,
) -> str:
    """Build the latest-visits query without window functions. Large tables need an index on the client ID.

    The oldest visit to keep is looked up per client, not per row, so a client with many visits costs only two sorts.
    """
    visit, client, date = (
        f'"{stored[name]}"' for name in ("visit_id", "client_id", "visit_date")
    )
    other_columns = ", ".join(
        f'v."{db_column}"' for name, db_column in stored.items() if name != "client_id"
    )
    # Use a range predicate: with equality, Derby rehashes the whole table for each client and ignores the index.
    same_client = f"o.{client} BETWEEN c.{client} AND c.{client}"
    boundary_sql = f"""FROM {table} o WHERE {same_client} AND {_build_visit_predicate("o", stored, gym_ids, cutoff)}
        ORDER BY o.{date} DESC, o.{visit} DESC OFFSET {count - 1:d} ROWS FETCH FIRST 1 ROW ONLY"""
    # Every client has a match. The outer join only forces the join order, with clients as the driving table.
    return f"""SELECT b.{client}, {other_columns} FROM (
        SELECT c.{client}, (SELECT o.{date} {boundary_sql}) AS since, (SELECT o.{visit} {boundary_sql}) AS since_id
        FROM (SELECT DISTINCT e.{client} FROM {table} e WHERE {_build_visit_predicate("e", stored, gym_ids, cutoff)}) c
    ) b LEFT JOIN {table} v ON v.{client} = b.{client} AND {_build_visit_predicate("v", stored, gym_ids, cutoff)}
        AND (b.since IS NULL OR v.{date} > b.since OR (v.{date} = b.since AND v.{visit} >= b.since_id))"""


class Database:
    """A JDBC URL and its Spark JDBC options, such as ``user`` or ``numPartitions``.

    ``prefix`` is prepended to every table name, for example a schema name followed by a dot. ``tables`` optionally
    maps declared table names to physical tables or ``SELECT`` statements in this database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        prefix: str = "",
        tables: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._prefix = prefix
        self._tables = tables or {}
        self.url = url
        self._options = {
            "url": url,
            "numPartitions": _JDBC_NUM_PARTITIONS,
            **(options or {}),
        }
        # Except for PostgreSQL, Spark passes local timestamps to JDBC as UTC instants, which JDBC renders in the
        # JVM time zone. Reverse that shift on both read and write so the database stores timestamps unchanged.
        jvm_zone = spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        self._shifting_zone = (
            None if jvm_zone == "Z" or url.startswith("jdbc:postgresql:") else jvm_zone
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self._options,
        }
        return self._spark.read.format("jdbc").options(**options)

    def _unshifted(self, df: DataFrame, *, writing: bool) -> DataFrame:
        if self._shifting_zone is None:
            return df
        zones = (
            (self._shifting_zone, "UTC") if writing else ("UTC", self._shifting_zone)
        )
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        return df.withColumns(
            {
                name: F.convert_timezone(*map(F.lit, zones), name)
                for name in timestamp_columns
            }
        )

    def _by_ranges(self, table: str, key: str) -> DataFrame:
        bounds_query = (
            f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table} t'
        )
        low, high = (
            bound or 0 for bound in self._reader().load(query=bounds_query).first()
        )
        return self._reader().load(
            dbtable=f"{table} t", partitionColumn=key, lowerBound=low, upperBound=high
        )

    def _dealt_out(self, table: str, key: str) -> DataFrame:
        num_partitions = int(self._options["numPartitions"])
        subquery = f'(SELECT t.*, ABS(MOD("{key}", {num_partitions})) AS "reader" FROM {table} t) dealt'
        return self._reader().load(
            dbtable=subquery,
            partitionColumn="reader",
            lowerBound=0,
            upperBound=num_partitions,
        )

    def source(self, name: str) -> str:
        """Resolve a declared table name to the table or subquery to use in a ``FROM`` clause."""
        source = self._tables.get(name, name)
        return (
            f"({source})"
            if re.match(r"\s*(SELECT|WITH)\s", source, re.IGNORECASE)
            else self._prefix + source
        )

    def _whole(
        self, table: str, schema: StructType
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return a single-partition read and the database names of the declared columns, all of which must exist."""
        # Small tables are filtered in Spark, because some databases cannot compare the long text type of gym labels.
        df = self._reader().load(dbtable=f"{table} t", pushDownPredicate=False)
        stored = {
            column.lower(): column
            for column in df.columns
            if column.lower() in schema.names
        }
        return _conform_jdbc_columns(df, schema, table), stored

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        table = self.source(name)
        df, stored = self._whole(table, schema)
        if _ROW_KEYS.get(name) in stored:
            return _conform_jdbc_columns(
                self._by_ranges(table, stored[_ROW_KEYS[name]]), schema, table
            )
        return (
            _conform_jdbc_columns(
                self._dealt_out(table, stored["client_id"]), schema, table
            )
            if "client_id" in stored
            else df
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a declared table, in parallel and with predicate pushdown if it has a row key or client ID."""
        return self._unshifted(
            self._scan(name, schema or TABLE_SCHEMAS[name]), writing=False
        )

    def read_latest_visits(
        self, gym_ids: Sequence[int], count: int, cutoff: datetime | None
    ) -> DataFrame:
        """Read each client's latest visits to the given gyms, pushing the selection down to the database."""
        # Derby's ROW_NUMBER does not support PARTITION BY.
        build_query = (
            build_latest_visits_query_without_windows
            if self.url.startswith("jdbc:derby:")
            else build_latest_visits_query
        )
        table = self.source("visits")
        _, stored = self._whole(table, VISITS_SCHEMA)
        latest_visits = self._dealt_out(
            f"({build_query(table, stored, gym_ids, count, cutoff)})",
            stored["client_id"],
        )
        return self._unshifted(
            _conform_jdbc_columns(latest_visits, VISITS_SCHEMA, table), writing=False
        )

    def read_visits(self, cutoff: datetime) -> DataFrame:
        """Read the visits up to and including ``cutoff``, pushing the filter down to the database."""
        visits = self._scan("visits", VISITS_SCHEMA).filter(
            F.col("visit_date") <= timestamp_ntz_literal(cutoff)
        )
        return self._unshifted(visits, writing=False)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it is missing. NaN and infinities are stored as null."""
        output_df = self._unshifted(non_finite_to_null(df), writing=True)
        options = {"batchsize": _JDBC_BATCH_SIZE, **self._options}
        output_df.write.format("jdbc").options(**options).save(
            dbtable=self.source(name), mode="append"
        )


class DatabaseScoreHistory:
    """Score history backed by a database's ``client_scores`` table."""

    def __init__(self, database: Database):
        self._database = database

    def append(self, scores: DataFrame) -> None:
        """Append scores, creating the table if it is missing. Each task writes its rows in one transaction."""
        validate_score_schema(scores, "the batch")
        self._database.append(
            "client_scores", scores.select(CLIENT_SCORES_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self._database.read("client_scores")


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a ``Database`` for scratch tables, with a unique table name prefix.

    The URL comes from ``spark.habitscore.scratchJdbcUrl``. If it is unset, a local session falls back to the
    in-memory Derby database bundled with Spark, which is only visible to the current process.
    """
    url = spark.conf.get(SCRATCH_JDBC_URL_KEY, None)
    if url is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SCRATCH_JDBC_URL_KEY} to a database that all executors can reach"
            )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.field", "java.lang.System.err"
        )
        url = "jdbc:derby:memory:habitscore;create=true"
    return Database(spark, url, prefix=f"run_{uuid.uuid4().hex}_")
