"""Mixing the sources of a collection to target weights.

Each source gets a budget of words. A budget is first spent on complete epochs
(every document once more); the rest is drawn without replacement by
Efraimidis-Spirakis keys: an exponential draw divided by the document's quality
weight, smallest first, until the words add up to the budget. Sizes are summed
over buckets of the key first, so only the documents in the one bucket where a
budget ends are put in order, whatever the size of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.frames import set_aside
from revlens.session import checkpoint_root

#: Columns that mixing adds.
ADDED = ["size", "source_size", "target", "epochs", "taken"]
BLANKS = r"[\x20\x09-\x0D]+"
#: Sources up to this number are sent to every task as a table; more are joined in parts.
FEW_SOURCES = 100_000
#: Copies of each source's row when sources are joined in parts, so that a large source is dealt over as many tasks.
SPREAD = 64
#: Buckets of the sampling key within a source.
KEY_BUCKETS = 1 << 14


def count_words(text: Column) -> Column:
    """Runs of characters without ASCII white space; 0 for null."""
    flat = F.btrim(F.regexp_replace(text, BLANKS, " "))
    spaces = F.char_length(flat) - F.char_length(F.replace(flat, F.lit(" "), F.lit("")))
    return F.when(F.char_length(flat) > 0, spaces + 1).otherwise(0).cast("bigint")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling towards 0.1 with the share of symbols and exclamation marks."""
    share = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>!]+", "")) / F.greatest(F.char_length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 5 * share, F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for a table of ``source`` and ``size``.

    Sources in order of their names (null last) take the ``weights`` in turn and
    share ``total`` times all words by them. A target never exceeds ``most``
    times its source's size; what is over goes to the others by weight until
    none is above. That is one common level of words per weight: sources with
    the least room per weight fill up first, so running sums give the level.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    room = (by_source.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_room", most * F.col("source_size"))
            .withColumn("_level", F.col("_room") / F.col("_weight")))
    full = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))
    shared = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    # The level that the sources from this one on would share; the first source with room for it sets the level.
    levels = room.withColumns({"_common": left / shared, "_place": F.row_number().over(full)})
    level = F.coalesce(F.min(F.when(F.col("_common") <= F.col("_level"), F.struct("_place", "_common")))
                       .over(everything)["_common"], F.lit(float("inf")))
    return levels.select("source", "source_size",
                         F.least("_room", F.col("_weight") * level).alias("target"))


def _draw(seed: int) -> Column:
    """The sampling key: an exponential draw fixed by seed, document and text, over the quality weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality_weight(F.col("text"))


def _with_source(rows: DataFrame, sources: DataFrame, few: bool, how: str = "inner", key: str = "_key") -> DataFrame:
    """``rows`` (by ``source``) joined with ``sources`` (one row for each ``_source``), without gathering a source's rows."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    if few:
        return rows.join(F.broadcast(sources), same, how)
    copies = sources.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.join(copies, same & (F.pmod(F.hash(key), F.lit(SPREAD)) == F.col("_part")), how).drop("_part")


def _budget_ends(drawn: DataFrame, targets: DataFrame, few: bool) -> DataFrame:
    """Per source: complete ``epochs``, and the key (``last_key``) at which the rest of its budget ends.

    Documents with smaller keys are taken whole; those with this key (several
    only if rows repeat) share the ``due`` words.
    """
    sums = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    budgets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    budgets = budgets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")))
    budgets = budgets.withColumnRenamed("source", "_source")
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (_with_source(sums.withColumn("_upto", F.sum("words").over(upto)), budgets, few, key="bucket")
            .where((F.col("_upto") >= F.col("rest")) & (F.col("_upto") - F.col("words") < F.col("rest")))
            .select("_source", F.col("bucket").alias("_bucket"),
                    (F.col("rest") - F.col("_upto") + F.col("words")).alias("_left")))
    inside = (_with_source(drawn, last, few, key="key").where(F.col("bucket") == F.col("_bucket"))
              .groupBy("_source", "_left", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies")))
    by_key = Window.partitionBy("_source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (inside.withColumn("_upto", F.sum("words").over(by_key))
            .where((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("words") < F.col("_left")))
            .select(F.col("_source").alias("_end"), F.col("key").alias("last_key"),
                    ((F.col("_left") - F.col("_upto") + F.col("words")) / F.col("copies")).alias("due")))
    return (budgets.join(ends, F.col("_source").eqNullSafe(F.col("_end")), "left")
            .select("_source", "source_size", "target", "epochs", "last_key", "due"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``epochs`` and ``taken`` (in words).

    ``taken`` is ``epochs`` times the size, plus the whole size for documents
    drawn for the last, partial epoch; the document at which a budget ends gives
    only the words still due, so each source meets its target. Draws depend on
    the seed, ``doc_id`` and the text, so reruns agree; rows that repeat have
    equal draws and share what is due. Null texts have size 0 and take nothing;
    a null source is a source. Columns of these names are replaced, all others
    come back unchanged.
    """
    packed, bring_back = set_aside(docs, "doc_id", "text", "source")
    sized = packed.withColumns({"size": count_words(F.col("text")), "_key": _draw(seed)})
    checkpoint_root(docs.sparkSession)
    # Only sizes and keys are kept between the steps; the texts are read again at the end.
    drawn = sized.select("source", "size", F.col("_key").alias("key"),
                         F.floor((1 - F.exp(-F.col("_key"))) * KEY_BUCKETS).alias("bucket")).checkpoint()
    targets = source_targets(drawn, weights, total, most).checkpoint()
    few = targets.count() <= FEW_SOURCES
    ends = _budget_ends(drawn, targets, few)
    extra = (F.when(F.col("_key") < F.col("last_key"), F.col("size"))
             .when(F.col("_key") == F.col("last_key"), F.least(F.col("size"), F.floor("due"))).otherwise(0))
    mixed = _with_source(sized, ends, few, "left").withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("bigint"))
    return bring_back(mixed, ADDED)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time that a document of ``mix_sources`` is taken, without its extra columns.

    Documents are never cut: where only some words are due, the document is taken
    once more or not, whichever ends closer to the target.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    packed, bring_back = set_aside(mixed, *ADDED)
    copies = packed.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    return bring_back(copies).drop(*ADDED)
