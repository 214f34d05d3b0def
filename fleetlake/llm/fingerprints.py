"""Document fingerprints from the words that follow common ones.

A *spot* is an anchor (an article or another very common word) with the next
two content words after it; common words in between are skipped. Prose
is full of spots, menus and tables have hardly any, so the set of a document's
spots stands for its prose and survives changes around and inside it.
Fingerprints are compared by Jaccard similarity: spots in common by spots in
either.

Two sets can only be similar when their sizes are, which lets a search compare
nothing but sets of neighbouring size classes (``find_similar``). Everything
here is made of Spark's own functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Articles and forms of "is" and "that" in English, German, French and Spanish: spots start at these.
ANCHORS = "a an is that the was das der die ein eine ist est la le les un une el es las los una".split()
#: Other common words without content of their own, which are skipped.
FILLERS = (
    "and are as at be by for from in it of on this to with als auf dem den des für im mit nicht sich und von zu "
    "au avec dans de du en et par pas pour que qui sur al con del lo no por se su y"
).split()
CHAIN = 2


def any_of(words: list[str]) -> str:
    """A pattern for the longest of the words, which shares their common beginnings."""
    rests: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        rests.setdefault(word[:1], []).append(word[1:])
    optional = rests.pop("", None) is not None
    ways = "|".join(re.escape(first) + any_of(rest) for first, rest in rests.items())
    return f"(?:{ways})" + "?+" * optional if ways else ""


def with_spots(
    documents: DataFrame, text_column: str = "text", to: str = "spots", anchors: list[str] = ANCHORS, fillers: list[str] = FILLERS, chain: int = CHAIN
) -> DataFrame:
    """Add the sorted, distinct 32-bit hashes of each text's spots as column ``to``, replacing one of that name.

    Words are runs of letters, digits and any characters beyond ASCII, in
    lower case. The last spots of a text may be shorter. A text with words but
    no spot has one for the whole text; a text without words, or null, has none.
    """
    words, found = f"{to}: words", f"{to}: found"  # as columns, so that each is computed once
    skipped = f" {any_of([*anchors, *fillers])}(?= )"
    # A match takes no more than the space before an anchor, as spots overlap.
    spot = f"(?:^| )(?=({any_of(anchors)}(?:(?:{skipped})*+ [^ ]++){{1,{chain}}}+))"
    split = documents.withColumn(words, F.trim(F.regexp_replace(F.lower(F.coalesce(text_column, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))
    joined = split.withColumn(found, F.regexp_replace(F.array_join(F.regexp_extract_all(words, F.lit(spot), F.lit(1)), "\n"), skipped, ""))
    whole = F.split(F.when(F.col(found) == "", F.col(words)).otherwise(F.col(found)), "\n")
    hashes = F.sort_array(F.array_distinct(F.transform(whole, lambda one: F.hash(one))))
    return joined.withColumn(to, F.when(F.col(words) == "", F.array().cast("array<int>")).otherwise(hashes)).drop(words, found)


def fingerprint(spots: Column) -> Column:
    """A set of spots as text: base64 of its hashes, four bytes each."""
    digits = F.transform(spots, lambda spot: F.lpad(F.hex(spot.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of spots, from 0 to 1; two empty sets are equal."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / F.greatest(either, F.lit(1)))


def find_similar(queries: DataFrame, documents: DataFrame, least: float = 0.75) -> DataFrame:
    """Distinct sets of spots in ``documents`` that are at least ``least`` like one in ``queries``.

    Both tables have a column ``spots``. Returns ``spots``, ``similar_spots``
    and ``likeness``, one row for each pair of sets, however many documents
    share them; join by ``spots`` to find those. Documents without spots are
    similar to none.

    A set is filed under its rarest spots, as many as two sets that are alike
    can't both be without, and under its size class. Each query looks into its
    own class and the two beside it, whose sizes still allow the similarity.
    """
    size = F.size("spots")
    size_class = F.floor(F.log(F.col("size").cast("double")) / math.log(1 / least))
    sets = documents.select("spots").union(queries.select("spots")).where(size > 0).distinct().withColumn("key", F.sha2(fingerprint(F.col("spots")), 256))
    each = sets.select("key", size.alias("size"), F.explode("spots").alias("spot"))
    ranked = each.join(each.groupBy("spot").agg(F.count("*").alias("n")), "spot").groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "spot"))).alias("ranked"))
    needed = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    filed = ranked.select("key", "size", size_class.alias("class"), F.explode(F.slice("ranked", 1, needed.cast("int"))).alias("rare")).select("key", "size", "class", "rare.spot")

    def only(of: DataFrame) -> DataFrame:
        keys = of.select("spots").where(size > 0).distinct().select(F.sha2(fingerprint(F.col("spots")), 256).alias("key"))
        return filed.join(keys, "key", "left_semi")

    asked = only(queries).select(
        F.col("key").alias("query"), F.col("size").alias("query_size"), "spot", F.explode(F.array(*(F.col("class") + i for i in (-1, 0, 1)))).alias("class")
    )
    fits = F.least("size", "query_size") >= F.greatest("size", "query_size") * least - 1e-9
    pairs = asked.join(only(documents), ["spot", "class"]).where(fits).select("query", "key").distinct()
    compared = pairs.join(sets.withColumnsRenamed({"key": "query", "spots": "query_spots"}), "query").join(sets, "key")
    return compared.select(
        F.col("query_spots").alias("spots"), F.col("spots").alias("similar_spots"), likeness(F.col("query_spots"), F.col("spots")).alias("likeness")
    ).where(F.col("likeness") >= least)
