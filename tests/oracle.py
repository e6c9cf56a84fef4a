"""Compare a DataFrame job with a DuckDB statement over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ["raw_messages", "clean_messages", "alert_messages", "lake_history", "fleet_states",
          "recorded_readings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normalized(con, relation: str, columns: list[str]) -> str:
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {relation})").fetchall())
    parts = []
    for c in columns:
        t = types[c].upper()
        q = f'"{c}"'
        if t.startswith("TIMESTAMP"):
            parts.append(f"epoch_us({q}) AS {q}")
        elif t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            parts.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif t in ("INTEGER", "BIGINT", "HUGEINT", "SMALLINT", "UBIGINT"):
            parts.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            parts.append(q)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def compare(df, sql: str, tables_dir: str, scratch: str | None = None) -> tuple[int, int, list]:
    """Returns (spark rows, sql rows, differing rows sample); equal multisets give no sample."""
    scratch = scratch or tempfile.mkdtemp(prefix="oracle-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = os.path.join(scratch, "result")
    df.write.mode("overwrite").parquet(out)
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    cols = df.columns
    a = _normalized(con, "got", cols)
    b = _normalized(con, "want", cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute(f"({a}) EXCEPT ALL ({b}) LIMIT 5").fetchall()
    missing = con.execute(f"({b}) EXCEPT ALL ({a}) LIMIT 5").fetchall()
    diff = [("spark-only", r) for r in extra] + [("sql-only", r) for r in missing]
    return n_got, n_want, diff
