"""Every job that has a SQL statement of its result must agree with DuckDB
running that statement over the same Parquet tables."""

import importlib
import pkgutil

import pytest

import riskframe.plans as plans
from compare import assert_same, duckdb_frame


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"riskframe.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append(pytest.param(mod, attr[:-4].lower(), id=f"{info.name}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("mod,name", _pairs())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, mod, name, scale):
    from compare import data_dir
    base = data_dir(scale)
    expected = duckdb_frame(base, getattr(mod, name.upper() + "_SQL"))
    assert_same(getattr(mod, name)(spark, base), expected)
