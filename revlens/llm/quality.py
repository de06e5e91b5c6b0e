"""Quality rules whose thresholds adapt to each language and source.

Fixed rules remove texts that are too short or repeat themselves. Beyond them,
quantile sketches (KLL, merged across tasks) describe how each measure is
distributed among the texts of one language and source, and a text far outside
the usual range of its own group is rejected. The same sketches, merged, describe
each language and the whole collection; the fewer texts a group has, the more its
thresholds follow those. Everything is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.frames import set_aside
from revlens.session import checkpoint_root

#: Blanks: space and the control characters tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"
#: Measures that adapt, each with the least distance from the median that can reject a text.
ADAPTIVE = {"symbol_share": 0.02, "shout_share": 0.05, "dup_line_share": 0.3}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts further above the median than this many interquartile ranges are rejected. The range is taken as twice
#: the distance from the lower quartile to the median, which junk at the upper end cannot widen.
REACH = 4.0
#: The least distance from the median, as a share of it; matters where the lower half of a group is nearly equal.
LEAST_SHARE = 0.5
#: With this many texts, a group's own thresholds weigh as much as those of the level above.
EVEN_TEXTS = 5
#: The thresholds of up to so many groups are sent to every task.
FEW_GROUPS = 100_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also inside lambdas and when a filter is pushed down."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(flat: Column) -> Column:
    """Words inside a three-word sequence that occurs at least twice; ``flat`` has one space between words."""
    def hashes(words: Column) -> Column:
        return F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(1))),
                           lambda third, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), third))

    def repeats(found: Column) -> Column:
        # Equal sequences stand side by side after sorting by hash.
        is_repeat = lambda ordered: lambda x, i: F.coalesce(
            (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]),
            F.get(ordered, i - 1)["h"] == x["h"], F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(_let(ordered, lambda o: F.filter(o, is_repeat(o))), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        # A repeated sequence adds its three words, less those shared with the next one.
        added = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    return _let(_let(F.split(flat, " "), hashes), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), _let(repeats(found), covered)).otherwise(0))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with these counts over the whole ``text`` (a null text counts as empty):

    ``n_words`` (runs without blanks), ``word_chars`` (their characters), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_shouts`` (exclamation marks), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words inside a three-word
    sequence that occurs at least twice in the text). Columns of these names are
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    only = lambda characters: F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    spaces = F.char_length("_flat") - F.col("word_chars")
    return (docs.drop(*MEASURES)
            .withColumn("_flat", F.btrim(F.regexp_replace(text, f"{BLANK}+", " ")))
            .withColumn("word_chars", F.char_length(F.replace("_flat", F.lit(" "), F.lit(""))).cast("bigint"))
            .withColumns({
                "n_words": F.when(F.col("word_chars") == 0, 0).otherwise(spaces + 1).cast("bigint"),
                "n_symbols": only("#*$%&|<>").cast("bigint"), "n_shouts": only("!").cast("bigint"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
                "n_repeat_words": _repeated_words(F.col("_flat")).cast("bigint")}).drop("_flat"))


def _shares() -> dict[str, Column]:
    chars = F.greatest("word_chars", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / chars, "shout_share": F.col("n_shouts") / chars,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)) * 10}


def _thresholds(sketches: DataFrame, above: DataFrame | None, same: Column | None = None) -> DataFrame:
    """``sketches`` with ``max_<measure>`` in place of the sketches, drawn towards ``_above_<measure>`` of the level above."""
    at = lambda name, rank: F.kll_sketch_get_quantile_double(name, F.lit(rank))
    own = {n: at(n, 0.5) + F.greatest(F.lit(least), LEAST_SHARE * at(n, 0.5), REACH * 2 * (at(n, 0.5) - at(n, 0.25)))
           for n, least in ADAPTIVE.items()}
    keys = [n for n in sketches.columns if n not in ADAPTIVE and n != "n"]
    if above is None:
        return sketches.select(*keys, *[own[n].alias(f"max_{n}") for n in ADAPTIVE])
    above = above.withColumnsRenamed({"lang": "_lang", **{f"max_{n}": f"_above_{n}" for n in ADAPTIVE}})
    weight = F.col("n") / (F.col("n") + EVEN_TEXTS)
    return sketches.join(above, same).select(*keys, *[
        (weight * own[n] + (1 - weight) * F.col(f"_above_{n}")).alias(f"max_{n}") for n in ADAPTIVE])


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``, the highest acceptable value of each adaptive measure (``max_<measure>``).

    ``measured`` holds the counts of ``measure_texts``. Small groups follow their
    language, and small languages the whole collection. Texts under ``MIN_WORDS``
    words are left out of the sketches, as they are rejected anyway.
    """
    checkpoint_root(measured.sparkSession)
    measured = measured.where(F.col("n_words") >= MIN_WORDS)
    # Stored, as all three levels are made from them: a few KB for each group.
    groups = (measured.select("lang", "source", *[c.alias(n) for n, c in _shares().items()]).groupBy("lang", "source")
              .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in ADAPTIVE])).checkpoint()
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in ADAPTIVE]]
    everything = _thresholds(groups.groupBy().agg(*merged).where("n > 0"), None)
    languages = _thresholds(groups.groupBy("lang").agg(*merged), everything, F.lit(True))
    return _thresholds(groups, languages, F.col("lang").eqNullSafe(F.col("_lang")))


def judge_measured(measured: DataFrame) -> DataFrame:
    """``measured`` (``lang``, ``source`` and the counts of ``measure_texts``) with ``base_failed`` and ``kept``."""
    limits = adaptive_thresholds(measured).withColumnsRenamed(
        {"lang": "_lang", "source": "_source", **{f"max_{n}": f"_max_{n}" for n in ADAPTIVE}}).checkpoint()
    if limits.count() <= FEW_GROUPS:
        limits = F.broadcast(limits)
    judged = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                 | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, share in _shares().items():
        usual &= F.coalesce(share <= F.col(f"_max_{name}"), F.lit(True))
    return judged.join(limits, same_group, "left").withColumn("kept", ~F.col("base_failed") & usual)


def judge_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``measure_texts``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than half of them in
    repeated sequences. ``kept``: neither that nor beyond a threshold of the
    text's language and source (nulls form a group of their own). Every row
    comes back once; repeated rows get equal verdicts. Columns of these names are
    replaced, all others come back unchanged. Texts are measured for the thresholds
    and again for the verdicts, as a stored copy of all texts would take more room
    than the work is worth; ``judge_measured`` works on stored counts.
    """
    packed, bring_back = set_aside(docs, "text", "lang", "source")
    return bring_back(judge_measured(measure_texts(packed)), [*MEASURES, "base_failed", "kept"])
