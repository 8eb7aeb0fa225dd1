"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words. The ratio of target to size says how often
a document of the source is expected in the mix: its whole part is given to every
document as certain copies, its fraction is the share of words in one more copy. For that copy
every document has an inclusion probability of its own: short documents a higher one than long
ones, since more of them say more different things, and such that the expected words stay the
same. Documents are ranked by the odds of a random number divided by their
inclusion odds, and each source takes its documents in that order until its target is
filled (Rosén, "On sampling with probability proportional to size", 1997).

The place where a source fills up is found from sums over cells of the rank, refined
twice, so no task ever orders the rows of a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.llm.common import documents, stored, text_or_empty, word_array

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
_CELLS = 4096


def random_number(seed: int = 7) -> Column:
    """A number in (0, 1) fixed by a document's id and text."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52))
    return (bits + 0.5) / float(1 << 52)


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, random``: size is the number of words, 0 for a null text."""
    return docs.select("doc_id", "source", F.size(word_array(text_or_empty())).cast("long").alias("size"),
                       random_number().alias("random"))


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``, one row per source, with the size of its ``longest`` document
    and the ``usual`` size, as a part of that, of the document that a word is in.

    Sources in code-point order (null last) carry ``weights`` in turn and share ``share``
    times all words. A target stops at ``most`` times its source's size and the excess is
    shared again by weight: in order of size per weight, sources are full as long as an
    even share of what is left would overfill them."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    square = (F.col("size").cast("decimal(19,0)") * F.col("size").cast("decimal(19,0)"))
    sizes = F.sum("size").alias("source_size"), F.max("size").alias("longest"), F.sum(square).cast("double").alias("squares")
    rooms = (sized.groupBy("source").agg(*sizes)
             .withColumn("place", F.row_number().over(in_order) - 1)
             .withColumn("weight", weight)
             .withColumn("full", F.col("source_size") * float(most))
             .withColumn("room", F.col("full") / F.col("weight")))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.col("filled") + F.col("full"))
             / (F.sum("weight").over(everything) - F.col("used") + F.col("weight")))
    levels = (rooms.withColumn("filled", F.sum("full").over(by_room)).withColumn("used", F.sum("weight").over(by_room))
              .withColumn("level", level)
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(everything)["level"]))
    target = F.least(F.col("full"), F.coalesce(F.col("level") * F.col("weight"), F.col("full")))
    usual = F.when(F.col("source_size") > 0, F.col("squares") / F.col("source_size") / F.col("longest")).otherwise(0.0)
    return levels.select("source", "source_size", target.alias("target"), F.greatest("longest", F.lit(1)).alias("longest"), usual.alias("usual"))


def _copies() -> Column:
    return F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)


def inclusion_chance() -> Column:
    """A document's own chance to be in the last copy, from 0 to 1. Weighted by size, the chances of a
    source average to ``chance``: what long documents lose short ones gain."""
    reach = F.least(F.col("chance"), 1 - F.col("chance"))
    return F.col("chance") + reach * (F.col("usual") - F.col("size") / F.col("longest"))


def pareto_rank(random: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, ∞) to (0, 1) in the same order."""
    odds = random * (1 - chance)
    return odds / (odds + (1 - random) * chance)


def mix_plan(sized: DataFrame, **options) -> DataFrame:
    """``source, source_size, target, copies, chance, last_rank``, one row per source: every
    document is taken ``copies`` times, and once more if its Pareto rank is at most
    ``last_rank``. Documents that tie in rank (repeated rows) are taken together."""
    targets = source_targets(sized, **options).withColumn("copies", _copies().cast("int"))
    targets = stored(targets.withColumn(
        "chance", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") - F.col("copies")).otherwise(0.0)), "targets")
    open_rows = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                 .filter((F.col("chance") > 0) & (F.col("size") > 0))
                 .select("source", "size", (F.col("chance") * F.col("source_size")).alias("wanted"), F.lit(0).cast("long").alias("before"),
                         pareto_rank(F.col("random"), inclusion_chance()).alias("rank")))
    in_rank = Window.partitionBy("source").orderBy("cell")
    for width in (_CELLS, _CELLS ** 2):
        cell = F.floor(F.col("rank") * width)
        sums = (open_rows.groupBy("source", "wanted", "before", cell.alias("cell")).agg(F.sum("size").alias("words"))
                .withColumn("upto", F.col("before") + F.sum("words").over(in_rank)))
        last = (sums.filter(F.col("upto") > F.col("wanted")).groupBy("source")
                .agg(F.min(F.struct("cell", (F.col("upto") - F.col("words")).alias("before"))).alias("last"))
                .select(F.col("source").alias("of"), "last.*").withColumnRenamed("before", "start"))
        open_rows = (open_rows.withColumn("own", cell)
                     .join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("own") == F.col("cell")))
                     .select("source", "size", "wanted", F.col("start").alias("before"), "rank"))
    ends = (open_rows.groupBy("source", "wanted", "before", F.col("rank").alias("cell")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.col("before") + F.sum("words").over(in_rank))
            .withColumn("fits", F.col("upto") - F.col("words") / 2 <= F.col("wanted")))
    # Without a fitting document the ranks below the cell are taken, and none in it.
    below = F.floor(F.min("cell") * _CELLS ** 2) / float(_CELLS ** 2)
    cut = ends.groupBy(F.col("source").alias("of")).agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("cell"))), below).alias("last_rank"))
    return (targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("last_rank", F.coalesce("last_rank", F.lit(-1.0))))


def _times() -> Column:
    more = (F.col("chance") > 0) & (pareto_rank(F.col("random"), inclusion_chance()) <= F.col("last_rank"))
    return F.col("copies") + F.when(more, 1).otherwise(0)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id, size, source_size, target, taken, copies, source``, one row per row of
    ``docs``. Null texts have size 0; a null source is a source of its own; the same input
    always gives the same mix."""
    sized = stored(sized_documents(docs), "sizes")
    rows = _with_plan(sized, stored(mix_plan(sized, **options), "plan"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"),
                       _times().alias("copies"), "source")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it."""
    plan = stored(mix_plan(stored(sized_documents(docs), "sizes"), **options), "plan")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = _with_plan(docs.select(whole, "source", F.size(word_array(text_or_empty())).alias("size"), random_number().alias("random")), plan)
    repeated = rows.select("row", F.explode(F.array_repeat(F.lit(1), _times().cast("int"))))
    return repeated.select("row.*")


def document_mix(spark, folder: str) -> DataFrame:
    """The mix of all documents in ``folder``."""
    return mix_sources(documents(spark, folder))
