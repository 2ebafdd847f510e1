import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["raw_bars", "ticker_profiles", "news_payloads", "raw_articles", "scorer_replies",
          "model_catalog", "return_forecasts", "direction_forecasts", "model_evaluations"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def data_dir(name: str) -> str:
    """A landed-table folder below TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, duck_rows: pd.DataFrame, key, columns=None, tol=1e-6):
    """Compare a Spark result with reference rows on ``key``; floats within
    a relative/absolute tolerance."""
    columns = columns or list(duck_rows.columns)
    left = {tuple(_norm(r[k]) for k in key): r for r in spark_df.select(*columns).collect()}
    right = {tuple(_norm(r[k]) for k in key): r for r in duck_rows.to_dict("records")}
    assert len(left) == spark_df.count(), "duplicate keys in result"
    missing = set(right) - set(left)
    extra = set(left) - set(right)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, r in right.items():
        l = left[k]
        for c in columns:
            a, b = _norm(l[c]), _norm(r[c])
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    ok = a is None and b is None
                else:
                    ok = math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
            else:
                ok = a == b
            if not ok:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
