import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from duesbook import session as S

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("duesbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    S.configure(s)
    if not S.checkpoint_dir(s):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="duesbook-tests-"))
    yield s


def duck(sf: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["dues_rows", "expense_rows", "messages", "tool_calls", "reply_chunks", "society_terms"]:
        path = os.path.join(data_dir(sf), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
