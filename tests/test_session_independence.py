"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from epistar.plans.sql import available, reference_sql
from tests.support import assert_same_rows, data_root, duck_for
from tests.test_reference_sql import _query_function


@pytest.fixture()
def lenient_session(spark):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    for key, value in previous.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", available())
def test_same_rows_without_ansi_in_another_time_zone(lenient_session, name):
    root = data_root("odd")
    assert_same_rows(_query_function(name)(lenient_session, root), duck_for(root), reference_sql(name))
