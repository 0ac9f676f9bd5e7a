"""Probabilistic linkage of the spellings under which places report."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import nfc_lower, normalise_state
from epistar.session import cut_lineage
from epistar.sources.tables import RawTables

FIELDS = {"name": 3, "state": 2, "population": 3}  # compared fields and their number of levels; the highest means agreement
LINKED = 0.9  # least probability of a link


def spellings(caso: DataFrame) -> DataFrame:
    """Every way in which a city is written, with its population estimate, numbered by ``spelling``.

    The estimate belongs to the record, as two places of a state may share a name.
    """
    name = F.regexp_replace(F.trim(nfc_lower("city")), r"\s+", " ")
    written = caso.where("place_type = 'city' AND city IS NOT NULL").groupBy("state", "city", "estimated_population_2019").agg(
        F.count("*").alias("reports"), F.max("estimated_population").alias("latest_population"))
    return cut_lineage(written.select(
        F.xxhash64("state", "city", F.coalesce("estimated_population_2019", F.lit(-1))).alias("spelling"), "*",
        name.alias("name"), normalise_state("state").alias("norm_state"),
        F.coalesce("estimated_population_2019", "latest_population").alias("population")))


def compared_pairs(records: DataFrame) -> DataFrame:
    """Pairs of spellings worth comparing, with the level of agreement of each field.

    Two spellings meet if their names share all consonants, or if they state the same population.  Keys that many places share, such as a
    missing population, are none.
    """
    consonants = F.regexp_replace(F.translate("name", "áàâãäéêëíïóôõöúüç", "aaaaaeeeiioooouuc"), "[^b-df-hj-np-tv-z]", "")
    keys = F.array_compact(F.array(F.concat(F.lit("n"), consonants), F.concat(F.lit("p"), F.col("population").cast("string"))))
    keyed = records.select(F.explode(keys).alias("key"), F.struct("spelling", "name", "norm_state", "population").alias("r"))
    pairs = keyed.withColumnRenamed("r", "a").join(keyed.withColumnRenamed("r", "b"), "key").where("a.spelling < b.spelling")
    pairs = pairs.select("a", "b").dropDuplicates(["a", "b"])
    distance = F.levenshtein("a.name", "b.name")
    far = F.abs(F.col("a.population") - F.col("b.population")) > 0.01 * F.greatest("a.population", "b.population")
    level = {
        "name": F.when(distance == 0, 2).when(distance <= 2, 1).otherwise(0),
        "state": F.col("a.norm_state").eqNullSafe(F.col("b.norm_state")).cast("int"),
        "population": F.when(far.isNull(), 1).when(far, 0).otherwise(2),
    }
    return cut_lineage(pairs.select(F.col("a.spelling").alias("a"), F.col("b.spelling").alias("b"), *[c.alias(f) for f, c in level.items()]))


def link_probabilities(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """The probability that pairs with each pattern of agreement mean one place, learned without any known links.

    Expectation-maximisation splits the pairs into two classes in which the fields agree independently of each other
    (Fellegi and Sunter 1969).  It starts from the belief that pairs of one place mostly agree.
    """
    sizes = list(FIELDS.values())
    same = [[0.05 / (n - 1)] * (n - 1) + [0.95] for n in sizes]
    other = [[0.9 / (n - 1)] * (n - 1) + [0.1] for n in sizes]
    share, chance = 0.3, dict.fromkeys(patterns, 0.0)
    for _ in range(rounds):
        for p in patterns:
            a, b = share * prod(s[x] for s, x in zip(same, p)), (1 - share) * prod(o[x] for o, x in zip(other, p))
            chance[p] = a / (a + b)
        total, linked = sum(patterns.values()), sum(n * chance[p] for p, n in patterns.items())
        # A hundredth of a pair for each level keeps what was never seen possible.
        for i, size in enumerate(sizes):
            for x in range(size):
                seen = [(n * chance[p], n) for p, n in patterns.items() if p[i] == x]
                same[i][x] = (sum(s for s, _ in seen) + 0.01) / (linked + 0.01 * size)
                other[i][x] = (sum(n - s for s, n in seen) + 0.01) / (total - linked + 0.01 * size)
        share = (linked + 0.01) / (total + 0.02)
    return chance


def _grouped(records: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked spellings the smallest number among them as ``place``; a few rounds do, as groups are small."""
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    places = records.select("spelling", F.col("spelling").alias("place"))
    while True:
        near = both.join(places, both["b"] == places["spelling"]).groupBy("a").agg(F.min("place").alias("near"))
        moved = places.join(near, places["spelling"] == near["a"], "left").select("spelling", "place", F.least("place", "near").alias("next"))
        moved = cut_lineage(moved)
        places = moved.select("spelling", F.col("next").alias("place"))
        if moved.where("next < place").isEmpty():
            return places


def linked_place_names(caso: DataFrame) -> DataFrame:
    """Which spellings of city names mean the same place, found without place codes.

    Spellings are compared by name, state and population; how much each agreement counts is learned from the pairs themselves.  Returns each
    written ``state``, ``city`` and ``population_2019`` with its ``reports``, and ``place_state`` and ``place_name``, the most frequent spelling of its
    place.  ``spellings`` says how many a place has and ``best_link`` how probable a spelling's best link is, NULL if it has none.
    """
    records = spellings(caso)
    pairs = compared_pairs(records)
    patterns = {tuple(r[:-1]): r[-1] for r in pairs.groupBy(*FIELDS).count().collect()}
    chances = [(*p, c) for p, c in link_probabilities(patterns).items()]
    chances = caso.sparkSession.createDataFrame(chances, ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
    links = pairs.join(F.broadcast(chances), list(FIELDS)).where(F.col("probability") >= LINKED)
    best = links.select(F.explode(F.array("a", "b")).alias("spelling"), "probability").groupBy("spelling").agg(F.max("probability").alias("best_link"))
    named = records.join(_grouped(records, links), "spelling").join(best, "spelling", "left")
    first: Column = F.max(F.struct("reports", "city", "norm_state"))
    places = named.groupBy("place").agg(first.alias("first"), F.count("*").alias("spellings"))
    return named.join(places, "place").select(
        "state", "city", F.col("estimated_population_2019").alias("population_2019"), "reports",
        F.col("first.norm_state").alias("place_state"), F.trim("first.city").alias("place_name"), "spellings", "best_link")


def linked_place_names_at(spark: SparkSession, root: str) -> DataFrame:
    return linked_place_names(RawTables(spark, root).caso)
