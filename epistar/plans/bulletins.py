"""Reports over the bulletin listing: duplicates, terms, hosts, coverage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import month_text
from epistar.functions.text import nfc_lower, normalise_state, url_host
from epistar.operators.series import distinct_key_dates, gap_summary
from epistar.plans.star import HEADER_TOKEN, clean_bulletins
from epistar.session import cut_lineage
from epistar.sources.tables import RawTables

TOP_TERMS = 20
SENTENCES_A_TASK = 50_000  # the search for sets of terms holds its sentences in memory


def bulletin_duplicates(boletim: DataFrame) -> DataFrame:
    """Raw bulletin rows (of those cleaning keeps) that arrived more than once."""
    kept = boletim.where(F.col("col0") != HEADER_TOKEN)
    return (
        kept.groupBy("col0", "col1", "col2", "col3")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.col("col0").alias("date_text"),
            F.col("col1").alias("notes"),
            F.col("col2").alias("state"),
            F.col("col3").alias("url"),
            "copies",
        )
    )


def bulletin_note_terms(bulletins: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` most frequent words of the notes, case and composition folded.

    A term is a maximal run of Unicode letters.  Each note contributes its
    terms (for ``occurrences``) and its distinct terms (for ``bulletins``) in
    one exploded stream, so a single shuffle on the term -- with map-side
    partial sums, which absorb very common words -- counts both.
    """
    terms = bulletins.where(F.col("notes").isNotNull() & (F.col("notes") != "")).select(
        F.regexp_extract_all(nfc_lower("notes"), F.lit(r"\p{L}+"), 0).alias("terms")
    )
    tagged = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("b"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("b"))),
    )
    counts = terms.select(F.explode(tagged).alias("t")).groupBy(F.col("t.term").alias("term")).agg(
        F.sum("t.o").cast("bigint").alias("occurrences"),
        F.sum("t.b").cast("bigint").alias("bulletins"),
    )
    ranked = counts.orderBy(F.desc("occurrences"), F.asc("term")).limit(top)
    order = Window.orderBy(F.desc("occurrences"), F.asc("term"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "term", "occurrences", "bulletins"
    )


def bulletin_term_sets(bulletins: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of words that appear together in at least ``percent`` percent of the notes' sentences.

    A sentence ends at ``.``, ``!``, ``?`` or a line break and counts if it has a term (see :func:`bulletin_note_terms`).
    A set is left out if a further term is in all of its sentences; the larger set then stands for both.

    Terms that are only ever found together are searched for as one.  A standing phrase of many words would otherwise
    give every subset of them.  Returns ``terms`` (sorted), ``sentences`` and ``share``.
    """
    sentences = cut_lineage(
        bulletins.select(F.explode(F.split(nfc_lower(F.coalesce("notes", F.lit(""))), r"[.!?]|\R")).alias("sentence"))
        .where(F.col("sentence").rlike(r"\p{L}"))  # a filter on the terms would extract them twice
        .select(F.array_sort(F.array_distinct(F.regexp_extract_all("sentence", F.lit(r"\p{L}+"), 0))).alias("terms"))
    )
    total = sentences.count()
    least = max(1, -(-total * percent // 100))
    places = F.sum(F.xxhash64("terms").cast("decimal(38,0)"))
    frequent = (
        sentences.select("terms", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("sentences"), places.alias("places")).where(F.col("sentences") >= least)
    )
    together = cut_lineage(frequent.groupBy("sentences", "places").agg(F.min("term").alias("item"), F.collect_list("term").alias("members")))
    # So many terms at most: a sentence's mean number of terms times 100 / percent.
    items = F.array(*[F.lit(row["item"]) for row in together.select("item").collect()]).cast("array<string>")
    # Half a sentence less, as the product of share and total may be rounded up.
    search = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1))
    searched = sentences.select(F.array_intersect("terms", items).alias("items")).repartition(max(1, -(-total // SENTENCES_A_TASK)))
    searched.persist(StorageLevel.MEMORY_AND_DISK)  # the search reads its sentences several times
    try:
        found = search.fit(searched).freqItemsets
        found = cut_lineage(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("sentences")))
    finally:
        searched.unpersist()
    smaller = found.select(F.explode("items").alias("item"), "items", "sentences").select(
        F.array_remove("items", F.col("item")).alias("items"), "sentences").distinct()
    closed = found.join(smaller, ["items", "sentences"], "left_anti")
    named = closed.select("items", "sentences", F.explode("items").alias("item")).join(together.select("item", "members"), "item")
    return (
        named.groupBy("items", "sentences").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("terms"))
        .where(F.size("terms") > 1)
        .select("terms", "sentences", (F.col("sentences") / F.lit(total)).alias("share"))
    )


def bulletin_url_hosts(bulletins: DataFrame) -> DataFrame:
    """Bulletins, distinct URLs and states per publishing host."""
    return (
        bulletins.select(url_host("url").alias("host"), "url", normalise_state("state").alias("st"))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("bulletins"),
            F.count_distinct("url").alias("distinct_urls"),
            F.count_distinct("st").alias("states"),
        )
    )


def bulletins_per_state_month(bulletins: DataFrame) -> DataFrame:
    """Bulletins and distinct URLs per normalised state and month."""
    return (
        bulletins.where(F.col("date").isNotNull())
        .select(normalise_state("state").alias("state"), month_text("date").alias("month"), "url")
        .groupBy("state", "month")
        .agg(F.count(F.lit(1)).alias("bulletins"), F.count_distinct("url").alias("distinct_urls"))
    )


def bulletin_coverage_gaps(bulletins: DataFrame) -> DataFrame:
    """First and last bulletin day, covered and missing days, longest silence per state."""
    dates = distinct_key_dates(
        bulletins.select(normalise_state("state").alias("state"), "date"), ["state"]
    )
    return gap_summary(dates, ["state"]).select(
        "state",
        "first_date",
        "last_date",
        F.col("days").alias("days_with_bulletin"),
        "missing_days",
        "longest_gap",
    )


def bulletin_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_duplicates(RawTables(spark, root).boletim)


def bulletin_note_terms_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_note_terms(clean_bulletins(RawTables(spark, root).boletim))


def bulletin_term_sets_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_term_sets(clean_bulletins(RawTables(spark, root).boletim))


def bulletin_url_hosts_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_url_hosts(clean_bulletins(RawTables(spark, root).boletim))


def bulletins_per_state_month_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletins_per_state_month(clean_bulletins(RawTables(spark, root).boletim))


def bulletin_coverage_gaps_at(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_coverage_gaps(clean_bulletins(RawTables(spark, root).boletim))
