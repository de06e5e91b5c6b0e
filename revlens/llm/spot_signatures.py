"""Fingerprints of texts from the words that follow common words (SpotSigs).

Common words such as "the" or "und" are spread evenly over prose but rare in
menus, lists and other boilerplate. Each one anchors a signature: itself and the
next content words. So that lists are not without any, a few content words, drawn
by their hash, are anchors too. A text's fingerprint is the set of its signatures; two texts
are as alike as their sets (Jaccard). Sets can only be alike if their sizes are,
so texts are compared within neighbouring partitions of set length, and of those
only texts that share one of the first signatures in a fixed order.

Everything is built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
COMMON = """
a about after all an and are as at be been but by can for from had has have he her his if in into is it its more not of
on one or out said she so than that the their there they this to up was we were what when which who will with would you
als auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch oder sich sie sind über um und vom von vor war wie wird zu zum zur
au aux avec ce cette dans du elle en est et il la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sur
un une al como con de del el ella entre era esta este hay las lo los muy más o para pero por si sin su sus también y ya
che come da dei della di e gli i nel non per più sono um uma ao com das dos em foi mais não os pelo
aan dat een er het met naar niet ook te van voor zijn
"""
#: Content words of a signature.
CHAIN = 2
#: One content word in so many is an anchor as well.
DRAWN = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column | str) -> Column:
    """The fingerprint of a text as a sorted ``array<int>`` without repeats.

    Words are runs of letters and digits, case ignored. In a text without an
    anchor every word is one, so any text with a word has a signature; null and
    wordless texts have none. Each signature is a 32-bit hash.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")
    common = sorted(set(COMMON.split()))

    def chains(words: Column, anchors: Column, content: Column) -> Column:
        # The anchor at place p is the k-th; p - k content words come before it.
        return F.transform(anchors, lambda p, k: F.when(F.get(content, p - k).isNotNull(), F.hash(
            F.get(words, p), *[F.get(content, p - k + i) for i in range(CHAIN)])))

    def drawn(content: Column) -> Column:
        return F.transform(content, lambda w, i: F.when(F.hash(w) % DRAWN == 0, F.hash(
            w, *[F.get(content, i + k) for k in range(1, CHAIN + 1)])))

    def found(words: Column) -> Column:
        anchors = F.filter(F.transform(words, lambda w, i: F.when(w.isin(common), i)), lambda i: i.isNotNull())
        content = F.filter(words, lambda w: ~w.isin(common))
        return _let(F.struct(anchors.alias("a"), content.alias("c")),
                    lambda both: F.array_compact(F.concat(chains(words, both["a"], both["c"]), drawn(both["c"]))))

    def every_word(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.hash(w, *[F.get(words, i + k) for k in range(1, CHAIN + 1)]))

    chosen = _let(words, lambda w: F.when(F.get(w, F.lit(0)) == "", F.array().cast("array<int>")).otherwise(
        _let(found(w), lambda f: F.when(F.size(f) > 0, f).otherwise(every_word(w)))))
    return F.sort_array(F.array_distinct(chosen))


def fingerprint(signatures: Column | str) -> Column:
    """Signatures as one string, for storing; equal texts have equal fingerprints."""
    return F.array_join((F.col(signatures) if isinstance(signatures, str) else signatures).cast("array<string>"), " ")


def likeness(a: Column | str, b: Column | str, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two arrays of signatures, from 0 to 1; 1 if both are empty.

    With ``at_least``, 0 where the sizes alone rule out that much.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < at_least * large, 0.0)
            .otherwise(_let(shared, lambda s: s / (small + large - s))))


def _indexed(docs: DataFrame, name: str, at_least: float, reach: int) -> tuple[DataFrame, DataFrame]:
    """The signatures by id, and a row for each signature that can be the first shared one, by length partition."""
    sets = docs.select(F.col("doc_id").alias(name), signatures("text").alias(f"{name}_set")).where(F.size(f"{name}_set") > 0)
    size = F.size(f"{name}_set")
    partition = F.floor(F.log(size) / -math.log(at_least)) if at_least < 1 else size.cast("bigint")
    # Sets that alike share one of these, whatever the order, as long as all sets are sorted the same way.
    first = F.slice(f"{name}_set", F.lit(1), (size - F.ceil(at_least * size - 1e-9) + 1).cast("int"))
    keys = sets.select(name, F.explode(F.sequence(partition - reach, partition + reach)).alias("partition"),
                       first.alias("first")).select(name, "partition", F.explode("first").alias("signature"))
    return sets, keys


def find_alike(queries: DataFrame, docs: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``query_id, doc_id, likeness`` of all documents at least that much like a query text.

    Both tables have ``doc_id`` (unique) and ``text``. ``at_least`` is above 0.
    Wordless texts are like nothing. Only ids are shuffled by signature; the sets
    of the pairs found join later.
    """
    query_sets, query_keys = _indexed(queries, "query_id", at_least, 1)
    doc_sets, doc_keys = _indexed(docs, "other_id", at_least, 0)
    pairs = query_keys.join(doc_keys, ["partition", "signature"]).select("query_id", "other_id").distinct()
    compared = pairs.join(query_sets, "query_id").join(doc_sets, "other_id").select(
        "query_id", F.col("other_id").alias("doc_id"), likeness("query_id_set", "other_id_set", at_least).alias("likeness"))
    return compared.where(F.col("likeness") >= at_least)
