import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))

from loadaudit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", 8, checkpoint_dir=f"{scratch}/checkpoints",
                      extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return str(Path(data_dir).parent / "odd") if not (Path(data_dir) / "odd").exists() else f"{data_dir}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the folder's parquet tables as views."""
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con.execute(sql).fetchall()


def duck_frames(frames, sql: str):
    """Run ``sql`` in DuckDB over DataFrames by name."""
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toArrow())
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:19]
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    from collections import Counter
    return Counter(tuple(norm(v) for v in r) for r in rows)
