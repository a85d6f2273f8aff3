"""Every batch job equals its SQL statement run in DuckDB, on the smallest tables
and on the odd copy (nulls, repeated rows and repeated keys)."""

import importlib
import inspect

import pytest

from tests.oracle import assert_same, data_dir

MODULES = ["carts", "catalog", "accounts", "sessions", "changes", "images", "stock", "behaviour",
           "demand", "erasure"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"basketry.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                yield pytest.param(m, name, id=f"{m}.{name}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", list(_cases()))
def test_job_matches_sql(spark, module, name, scale):
    mod = importlib.import_module(f"basketry.plans.{module}")
    root = data_dir(scale)
    assert_same(getattr(mod, name)(spark, root), getattr(mod, name.upper() + "_SQL"), root)
