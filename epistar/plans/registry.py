"""Analyses of the civil-registry deaths (``obito_cartorio``).

The registry delivers the same (date, state) cell in many extractions whose
2020 counts grow as late registrations arrive.  The number of cells is fixed
by the calendar, but the extractions per cell grow with the data, so the
latest revision is chosen with an aggregate -- ``max`` over a struct ordered
by (extracted_at, deaths_total_2020) -- that Spark pre-aggregates on the map
side, never by ranking every extraction of a cell in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.functions.text import normalise_state
from epistar.plans.series import PERCENTILE_ACCURACY
from epistar.plans.star import clean_bulletins
from epistar.sources.tables import RawTables

REGISTRY_COLUMNS = (
    "date", "state", "epidemiological_week_2019", "epidemiological_week_2020",
    "deaths_indeterminate_2019", "deaths_respiratory_failure_2019", "deaths_others_2019",
    "deaths_pneumonia_2019", "deaths_septicemia_2019", "deaths_sars_2019",
    "deaths_covid19", "deaths_total_2019",
    "deaths_indeterminate_2020", "deaths_respiratory_failure_2020", "deaths_others_2020",
    "deaths_pneumonia_2020", "deaths_septicemia_2020", "deaths_sars_2020",
    "deaths_total_2020", "extracted_at",
)

# Cause names as they appear between ``deaths_`` and the year in the columns.
CAUSES = ("indeterminate", "respiratory_failure", "others", "pneumonia", "septicemia", "sars")

LATE_AFTER_DAYS = 60
# Size of the KLL quantile sketches: rank error well under 1% of the sample.
KLL_K = 1000
MICROS_PER_DAY = 86_400_000_000


def latest_revision(rows: DataFrame) -> DataFrame:
    """Per (date, state) the row of the latest extraction; ties to the larger 2020 total.

    Works on any frame with the registry columns, so the incremental merge
    and the streaming job share it.
    """
    others = [c for c in rows.columns if c not in ("date", "state", "extracted_at", "deaths_total_2020")]
    best = rows.groupBy("date", "state").agg(
        F.max(F.struct("extracted_at", "deaths_total_2020", *others)).alias("r")
    )
    return best.select("date", "state", *[F.col(f"r.{c}").alias(c) for c in rows.columns if c not in ("date", "state")]).select(*rows.columns)


def registry_latest_revision(obito_cartorio: DataFrame) -> DataFrame:
    """Only the most recent extraction of every registry cell, all 20 columns."""
    return latest_revision(obito_cartorio.select(*REGISTRY_COLUMNS))


def registry_revision_history(obito_cartorio: DataFrame) -> DataFrame:
    """Extractions, first and last arrival and the growth of the 2020 total per cell."""
    total = F.col("deaths_total_2020")
    history = obito_cartorio.groupBy("date", "state").agg(
        F.count_distinct("extracted_at").alias("extractions"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("extracted_at", total.isNull().alias("no_total"), (-total).alias("neg_total"))).alias("first"),
        F.max(F.struct("extracted_at", total.alias("total"))).alias("last"),
    )
    return history.select(
        "date",
        "state",
        "extractions",
        "rows",
        F.col("first.extracted_at").alias("first_extracted"),
        F.col("last.extracted_at").alias("last_extracted"),
        (-F.col("first.neg_total")).alias("first_total"),
        F.col("last.total").alias("last_total"),
        (F.col("last.total") + F.col("first.neg_total")).alias("growth"),
        F.datediff(F.to_date(F.col("first.extracted_at")), iso_date("date")).alias("lag_days"),
    )


def excess_deaths_by_state_month(obito_cartorio: DataFrame) -> DataFrame:
    """2020 deaths against the same days of 2019 per state and month."""
    latest = registry_latest_revision(obito_cartorio)
    sums = latest.groupBy("state", F.substring("date", 1, 7).alias("month")).agg(
        F.sum("deaths_total_2019").alias("deaths_2019"),
        F.sum("deaths_total_2020").alias("deaths_2020"),
        F.count(F.lit(1)).alias("days"),
    )
    excess = F.col("deaths_2020") - F.col("deaths_2019")
    return sums.select(
        "state", "month", "deaths_2019", "deaths_2020", excess.alias("excess"),
        F.when(F.col("deaths_2019") != 0, excess / F.col("deaths_2019")).alias("excess_ratio"),
        "days",
    )


def covid_share_of_registry_deaths(obito_cartorio: DataFrame) -> DataFrame:
    """Share of registered 2020 deaths attributed to COVID-19 per state."""
    latest = registry_latest_revision(obito_cartorio)
    sums = latest.groupBy("state").agg(
        F.coalesce(F.sum("deaths_covid19"), F.lit(0)).alias("covid19_deaths"),
        F.sum("deaths_total_2020").alias("total_2020"),
        F.min(F.when(F.col("deaths_covid19") > 0, F.col("date"))).alias("first_covid_date"),
    )
    return sums.select(
        "state", "covid19_deaths", "total_2020",
        F.when(F.col("total_2020") != 0, F.col("covid19_deaths") / F.col("total_2020")).alias("share"),
        "first_covid_date",
    )


def registry_cause_long(obito_cartorio: DataFrame) -> DataFrame:
    """Latest registry deaths in long form per state, month, cause and year.

    The fifteen measures are summed per state and month first and unpivoted
    afterwards, so the unpivot touches one row per group instead of per cell.
    """
    measures = [(cause, year, f"deaths_{cause}_{year}") for year in (2019, 2020) for cause in (*CAUSES, "total")]
    measures.append(("covid19", 2020, "deaths_covid19"))
    latest = registry_latest_revision(obito_cartorio)
    sums = latest.groupBy("state", F.substring("date", 1, 7).alias("month")).agg(
        *[F.sum(col).alias(col) for _, _, col in measures]
    )
    long = F.explode(F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.lit(year).alias("year"), F.col(col).alias("deaths"))
        for cause, year, col in measures
    ])).alias("m")
    return sums.select("state", "month", long).select(
        "state", "month", F.col("m.cause").alias("cause"), F.col("m.year").cast("int").alias("year"),
        F.col("m.deaths").alias("deaths"),
    )


def _sum_or_null(cols: list[str]) -> F.Column:
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0)))
    any_value = F.greatest(*[F.col(c).isNotNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNotNull()
    return F.when(any_value, total)


def registry_total_consistency(obito_cartorio: DataFrame) -> DataFrame:
    """Registry rows whose totals disagree with the sum of their causes."""
    sum_2019 = _sum_or_null([f"deaths_{c}_2019" for c in CAUSES])
    sum_2020 = _sum_or_null([*(f"deaths_{c}_2020" for c in CAUSES), "deaths_covid19"])
    checked = obito_cartorio.select(
        "date", "state", "extracted_at",
        "deaths_total_2019", sum_2019.alias("sum_2019"),
        "deaths_total_2020", sum_2020.alias("sum_2020"),
    )
    return checked.where(
        ~F.col("deaths_total_2019").eqNullSafe(F.col("sum_2019"))
        | ~F.col("deaths_total_2020").eqNullSafe(F.col("sum_2020"))
    )


def registry_vs_case_deaths(obito_cartorio: DataFrame, caso_full: DataFrame) -> DataFrame:
    """Registered COVID-19 deaths against case-series deaths per state and month of 2020.

    The two sides are tagged, unioned and summed per (state, month) in one
    aggregate instead of a full outer join; a side with no rows counts 0.
    """
    registry = registry_latest_revision(obito_cartorio).select(
        "state", F.substring("date", 1, 7).alias("month"),
        F.col("deaths_covid19").alias("reg"), F.lit(None).cast("bigint").alias("case"),
    )
    cases = caso_full.where((F.col("place_type") == "city") & F.col("date").between("2020-01-01", "2020-12-31")).select(
        "state", F.date_format("date", "yyyy-MM").alias("month"),
        F.lit(None).cast("bigint").alias("reg"), F.col("new_deaths").alias("case"),
    )
    sums = registry.unionByName(cases).groupBy("state", "month").agg(
        F.coalesce(F.sum("reg"), F.lit(0)).alias("registry_deaths"),
        F.coalesce(F.sum("case"), F.lit(0)).alias("case_deaths"),
    )
    return sums.select(
        "state", "month", "registry_deaths", "case_deaths",
        (F.col("registry_deaths") - F.col("case_deaths")).alias("difference"),
        F.when(F.col("case_deaths") > 0, F.col("registry_deaths") / F.col("case_deaths")).alias("ratio"),
    )


def registry_delay_quantiles(obito_cartorio: DataFrame) -> DataFrame:
    """How late extractions arrive after the day they describe, per state."""
    midnight = F.to_timestamp_ntz(F.date_format(iso_date("date"), "yyyy-MM-dd"))
    delay = (F.timestamp_diff("MICROSECOND", midnight, F.col("extracted_at")) / MICROS_PER_DAY).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return obito_cartorio.select("state", delay).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        q.alias("q"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late_rows"),
    ).select(
        "state", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_delay", "late_rows",
    )


def registry_extraction_cadence(obito_cartorio: DataFrame) -> DataFrame:
    """How often registry cells are re-extracted and how late revisions still arrive, per state.

    Per (date, state) cell the distinct extraction times are ordered and the
    days between successive ones measured.  Per state: ``cells``;
    ``extractions`` (distinct extraction times over all cells); the mean and
    an approximate median of the days between successive extractions of a
    cell; ``revised_after_30`` and ``revised_after_60``, the share of cells
    whose 2020 total still changed in an extraction taken more than 30 or 60
    days after the day.  Cells are reduced to one row per extraction time
    (with map-side partial aggregation) before the per-cell ordering.
    """
    per_extraction = obito_cartorio.groupBy("state", "date", "extracted_at").agg(
        F.max("deaths_total_2020").alias("total")
    )
    w = Window.partitionBy("state", "date").orderBy("extracted_at")
    gap = F.timestamp_diff("MICROSECOND", F.lag("extracted_at").over(w), F.col("extracted_at")) / MICROS_PER_DAY
    delay = F.datediff(F.to_date("extracted_at"), iso_date("date"))
    changed = F.col("total") != F.lag("total").over(w)
    steps = per_extraction.select(
        "state", "date", gap.alias("gap_days"),
        F.when(changed & (delay > 30), 1).otherwise(0).alias("late30"),
        F.when(changed & (delay > 60), 1).otherwise(0).alias("late60"),
    )
    # Per-cell KLL quantile sketches merge per state, so one lineage yields
    # the median as well as the exact counts.
    cells = steps.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.sum("gap_days").alias("gap_sum"),
        F.count("gap_days").alias("gaps"),
        F.max("late30").alias("late30"),
        F.max("late60").alias("late60"),
        F.kll_sketch_agg_double("gap_days", F.lit(KLL_K)).alias("gap_sketch"),
    )
    summary = cells.groupBy("state").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("extractions").alias("extractions"),
        F.try_divide(F.sum("gap_sum"), F.sum("gaps")).alias("mean_days_between"),
        F.sum("gaps").alias("gaps"),
        F.kll_merge_agg_double("gap_sketch", F.lit(KLL_K)).alias("gap_sketch"),
        F.avg("late30").alias("revised_after_30"),
        F.avg("late60").alias("revised_after_60"),
    )
    return summary.select(
        "state", "cells", "extractions", "mean_days_between",
        F.when(F.col("gaps") > 0, F.kll_sketch_get_quantile_double("gap_sketch", F.lit(0.5))).alias("median_days_between"),
        "revised_after_30", "revised_after_60",
    )


def registry_reporting_triangle(obito_cartorio: DataFrame) -> DataFrame:
    """Deaths per state and month of death as they were known at the end of each later month.

    Extractions are reduced to one count per cell and month of extraction,
    with the work shared among map tasks.  A count holds until the cell's next month with an extraction, or
    until the last month of the whole table.  ``completeness`` compares with what is known in that last month.
    """
    known = obito_cartorio.groupBy("state", "date", F.to_date(F.date_trunc("month", "extracted_at")).alias("month")).agg(
        F.max(F.struct("extracted_at", "deaths_total_2020"))["deaths_total_2020"].alias("deaths")
    )
    last_month = obito_cartorio.agg(F.to_date(F.date_trunc("month", F.max("extracted_at")))).scalar()
    next_month = F.lead("month").over(Window.partitionBy("state", "date").orderBy("month"))
    spans = known.select("state", "date", "month", "deaths", next_month.alias("next")).select(
        "state", F.substring("date", 1, 7).alias("death_month"), "deaths", "month",
        F.coalesce(F.add_months("next", -1), last_month).alias("until"),
    )
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    totals = spans.select("state", "death_month", "deaths", months.alias("known")).groupBy("state", "death_month", "known").agg(
        F.count(F.lit(1)).alias("days"), F.sum("deaths").alias("deaths")
    )
    final = F.max_by("deaths", "known").over(Window.partitionBy("state", "death_month"))
    return totals.select(
        "state", "death_month", F.date_format("known", "yyyy-MM").alias("known_month"), "days", "deaths",
        F.when(final != 0, F.col("deaths") / final).alias("completeness"),
    )


def bulletin_registry_as_of(boletim: DataFrame, obito_cartorio: DataFrame) -> DataFrame:
    """What the registry had reported of a state when each of its bulletins came out.

    Of every day of death the latest extraction up to the end of the bulletin's date counts; where several share its time, each
    column's largest value.  A cell's extractions are reduced to one for each day on which it was extracted, and these to changes of the
    state's totals.  One pass over a state's calendar then adds up the changes for the days on which it published.
    """
    measures = {"deaths": "deaths_total_2020", "covid19_deaths": "deaths_covid19"}
    taken = obito_cartorio.groupBy(normalise_state("state").alias("state"), F.col("date").alias("death_date"), "extracted_at").agg(
        *[F.max(c).alias(name) for name, c in measures.items()])
    latest = taken.groupBy("state", "death_date", F.to_date("extracted_at").alias("date")).agg(
        F.max(F.struct("extracted_at", *measures)).alias("known")).select("state", "death_date", "date", "known.*")
    before = Window.partitionBy("state", "death_date").orderBy("date")
    changes = latest.select(
        "state", "date", "extracted_at", F.when(F.lag("date").over(before).isNull(), 1).otherwise(0).alias("days"),
        *[(F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in measures],
        *[(F.col(c).isNotNull().cast("int") - F.coalesce(F.lag(F.col(c).isNotNull().cast("int")).over(before), F.lit(0))).alias(f"{c}_held") for c in measures])

    bulletins = clean_bulletins(boletim).where("date IS NOT NULL").select("date", normalise_state("state").alias("state"), "url").distinct()
    sums = ["days", *measures, *[f"{c}_held" for c in measures]]
    asked = bulletins.select("state", "date").distinct()
    by_day = changes.unionByName(asked, allowMissingColumns=True).groupBy("state", "date").agg(
        F.max("extracted_at").alias("extracted_at"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    so_far = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select(F.col("state").alias("of_state"), F.col("date").alias("of_date"),
                           F.max("extracted_at").over(so_far).alias("last_extracted_at"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    same_day = F.col("state").eqNullSafe(F.col("of_state")) & (F.col("date") == F.col("of_date"))
    return bulletins.join(totals, same_day).select(
        "date", "state", "url", "days", *[F.when(F.col(f"{c}_held") > 0, F.col(c)).alias(c) for c in measures], "last_extracted_at")


def _over_table(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(RawTables(spark, root).obito_cartorio)
    run.__name__ = f"{fn.__name__}_at"
    run.__doc__ = f"{fn.__name__} over the registry stored under ``root``."
    return run


registry_latest_revision_at = _over_table(registry_latest_revision)
registry_revision_history_at = _over_table(registry_revision_history)
excess_deaths_by_state_month_at = _over_table(excess_deaths_by_state_month)
covid_share_of_registry_deaths_at = _over_table(covid_share_of_registry_deaths)
registry_cause_long_at = _over_table(registry_cause_long)
registry_total_consistency_at = _over_table(registry_total_consistency)
registry_reporting_triangle_at = _over_table(registry_reporting_triangle)
registry_delay_quantiles_at = _over_table(registry_delay_quantiles)
registry_extraction_cadence_at = _over_table(registry_extraction_cadence)


def registry_vs_case_deaths_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return registry_vs_case_deaths(raw.obito_cartorio, raw.caso_full)


def bulletin_registry_as_of_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return bulletin_registry_as_of(raw.boletim, raw.obito_cartorio)
