"""Every query with reference SQL returns exactly what the SQL states (sf0.01 and odd rows)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import epistar.plans
from epistar.plans.sql import available, reference_sql

from tests.support import assert_same_rows, data_root, duck_for


def _query_function(name):
    for info in pkgutil.iter_modules(epistar.plans.__path__):
        module = importlib.import_module(f"epistar.plans.{info.name}")
        fn = getattr(module, f"{name}_at", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    con = duck_for(root)
    assert_same_rows(_query_function(name)(spark, root), con, reference_sql(name))
