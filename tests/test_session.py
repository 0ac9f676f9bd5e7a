"""Work folders live under the cluster's shared checkpoint folder."""

from __future__ import annotations

from epistar.session import RECOMMENDED_CONF, checkpoint_dir, shared_work_dir


def test_work_dirs_are_fresh_folders_under_the_checkpoint_dir(spark):
    root = checkpoint_dir(spark)
    assert root
    a, b = shared_work_dir(spark, "staging"), shared_work_dir(spark, "staging")
    assert a != b and a.startswith(root.rstrip("/") + "/staging-")


def test_recommended_settings_turn_on_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_views_answer_plain_sql(spark):
    from epistar.sources.tables import register_views
    from tests.support import data_root

    names = register_views(spark, data_root("sf0.01"))
    try:
        assert {"caso", "dim_date", "fact_covid_cases"} <= set(names)
        total = spark.sql("SELECT sum(total_confirmed) FROM fact_covid_cases").first()[0]
        assert total == spark.sql("SELECT sum(confirmed) FROM caso").first()[0]
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
