"""Sampling a corpus to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed, documents_at

LEVELS = ("domain", "lang", "source")
MOST_LEAVES = 100_000  # a plan of up to so many leaves is sent to all executors; a larger one is joined by shuffle
SLOTS = 4096  # parts of a leaf's order whose sums locate the end of its prefix


def estimated_tokens(text_column: str = "text") -> Column:
    """Four bytes a token, at least one for each text that is not empty."""
    return F.ceil(F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)) / 4).cast("long")


def share_budget(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``; what one cannot supply goes to its siblings.

    ``nodes`` has a row for each child with its ``capacity``.  Children are taken in the
    order in which they run dry: the first one that its share leaves with tokens to
    spare sets the amount per unit of weight for all that follow.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    in_order = family.orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.coalesce(F.sum("capacity").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.where("weight > 0 AND capacity > 0")
        .withColumn("level", (F.col("budget") - before) / weights)
        .withColumn("dry", F.col("capacity") <= F.col("level") * F.col("weight"))
        # The amounts fall from the first child that does not run dry onwards.
        .withColumn("level", F.max(F.when(~F.col("dry"), F.col("level"))).over(family))
        .withColumn("budget", F.when(F.col("dry"), F.col("capacity")).otherwise(F.col("level") * F.col("weight")))
        .drop("level", "dry")
    )


def plan_mixture(leaves: DataFrame, weights: dict[str, dict[str, float]], share: float, max_epochs: int) -> DataFrame:
    """The token budget of every leaf, from the ``tokens`` that each one holds.

    A leaf without weight on any level supplies nothing, so it doesn't count as capacity of the branches above it.
    """
    def weight_of(level: str) -> Column:
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        return weight

    budget = leaves.agg((F.sum("tokens") * share).cast("double").alias("budget"))
    for level in LEVELS:
        leaves = leaves.where(weight_of(level) > 0)
    for depth, level in enumerate(LEVELS):
        path, parents = list(LEVELS[:depth + 1]), list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        parent = budget.select(*parents, "budget")
        nodes = nodes.join(parent, parents) if parents else nodes.join(F.broadcast(parent), F.lit(True))
        budget = share_budget(nodes.withColumn("weight", weight_of(level)), parents, level)
    return budget.select(*LEVELS, "budget").join(leaves.select(*LEVELS, "tokens"), list(LEVELS))


def mix_to_weights(docs: DataFrame, weights: dict[str, dict[str, float]] | None = None, share: float = 0.8,
                   max_epochs: int = 1, seed: int = 17, domain: Column | None = None,
                   tokens: Column | None = None, id_column: str = "doc_id") -> DataFrame:
    """Choose documents so that their tokens follow target weights.

    The budget, ``share`` of all tokens, passes down a tree of domains, languages and
    sources.  ``weights`` maps a level's name to the weight of its values (1 where none
    is given).  No leaf gives more than ``max_epochs`` times what it holds; a shortage
    goes to its siblings first and only then, through their parent, to other branches.
    Each leaf's documents have a new seeded order in each epoch; its budget takes whole
    epochs and then the longest prefix that fits.

    Returns the rows of ``docs`` that were chosen, all columns included, with a new last
    column ``mix_copies``: how often the row is to be used.  The prefix ends are found from sums over
    parts of each order, so no text is shuffled unless the tree has more than ``MOST_LEAVES`` leaves.  A null
    level counts as the value ``''``.  Rows that repeat an identifier have the same place in
    the order and are taken or left together.  An empty table gives an empty result.
    """
    domain = domain if domain is not None else F.when(F.char_length("text") >= 2000, "long-form").otherwise("short-form")
    tokens = tokens if tokens is not None else estimated_tokens()
    part = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    place = F.struct(part(domain).alias("domain"), part(F.col("lang")).alias("lang"), part(F.col("source")).alias("source"))
    rows = docs.select(F.col(id_column).alias("id"), place.alias("leaf"), tokens.alias("tokens"))
    leaves = rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens")
    plan = plan_mixture(checkpointed(leaves), weights or {}, share, max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = checkpointed(plan.select(
        F.struct(*LEVELS).alias("leaf"), whole.cast("int").alias("epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest")))

    small = F.broadcast if plan.count() <= MOST_LEAVES else lambda df: df

    # A document's place in an epoch's order: evenly spread over 2^52 positions.
    position = lambda key: F.pmod(F.xxhash64(F.lit(seed), F.col("epochs"), key), F.lit(2 ** 52))
    placed = rows.join(small(plan), "leaf").withColumn("position", position(F.col("id")))
    slot = F.floor(F.col("position") / (2 ** 52 // SLOTS))
    in_leaf = Window.partitionBy("leaf").orderBy("slot")
    last_slot = (
        placed.groupBy("leaf", slot.alias("slot")).agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
        .withColumn("upto", F.sum("tokens").over(in_leaf)).where("upto > rest")
        .groupBy("leaf").agg(F.min("slot").alias("slot"), F.min_by(F.col("rest") - F.col("upto") + F.col("tokens"), "slot").alias("left"))
    )
    in_slot = Window.partitionBy("leaf").orderBy("position")
    ends = (
        placed.withColumn("slot", slot).join(last_slot, ["leaf", "slot"])
        .withColumn("upto", F.sum("tokens").over(in_slot)).where(F.col("upto") > F.col("left") + 1e-6)
        .groupBy("leaf").agg(F.min("position").alias("end"))
    )
    plan = checkpointed(plan.join(ends, "leaf", "left"))
    names = {name: f"mix_{name}" for name in ("leaf", "epochs", "rest", "end")}
    copies = F.col("mix_epochs") + F.when(
        (F.col("mix_rest") > 0) & (F.pmod(F.xxhash64(F.lit(seed), F.col("mix_epochs"), F.col(id_column)), F.lit(2 ** 52))
                                   < F.coalesce(F.col("mix_end"), F.lit(2 ** 52))), 1).otherwise(0)
    return (
        docs.withColumn("mix_leaf", place).join(small(plan.withColumnsRenamed(names)), "mix_leaf")
        .withColumn("mix_copies", copies.cast("int")).where("mix_copies > 0")
        .drop("mix_leaf", "mix_epochs", "mix_rest", "mix_end")
    )


#: Share of each language in the mixture; sources and text lengths count alike.
LANGUAGE_WEIGHTS = {"lang": {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}}


def mixture_at(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for a corpus with fixed language shares, each used at most twice."""
    chosen = mix_to_weights(documents_at(spark, root), LANGUAGE_WEIGHTS, max_epochs=2)
    return chosen.select("doc_id", "lang", "source", estimated_tokens().alias("tokens"), F.col("mix_copies").alias("copies"))
