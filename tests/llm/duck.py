import duckdb
import pyarrow as pa


def query_corpus(folder, query):
    """Run a DuckDB query over the documents and benchmark tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))
