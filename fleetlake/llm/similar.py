"""Groups of near-duplicate documents: an exact join on word-shingle similarity.

Every document is a set of shingles. Hashing the set into slices, and joining
the hashes of a slice with exclusive or, gives a parity sketch: a shingle that
only one of two documents has changes one slice at most, so the number of
slices that differ is a lower bound of the sets' symmetric difference.
Similar sets can therefore differ in a known number of slices only, and two
documents that agree in none of one more than that many slices are never
compared. Candidates pass a size test and a Hamming test on compact bit
sketches, and their whole sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import Words, mix, runs, slices, utf8
from fleetlake.llm.components import connected_components
from fleetlake.llm.rows import keyed_texts
from fleetlake.sources.workspace import materialize

SETS_SCHEMA = "doc_id long, row_key long, n_shingles long, set_key long, common array<struct<shingle:long,sets:int>>"
_SETS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row_key", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_key", pa.int64()),
        ("common", pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int32())]))),
    ]
)
SLICE_SCHEMA = "slice long, set_key long, spare int, n int"
_SLICE_COLUMNS = ["slice", "set_key", "spare", "n"]
#: ``spare`` of a slice by which a set is to be compared with any other.
ALWAYS = 1 << 29
SKETCH_SCHEMA = "set_key long, n long, bits binary, short binary"
WHOLE_SCHEMA = "set_key long, shingles binary"
STAR_ROUNDS = 2
#: Words of 64 bits in the map by which texts are picked; a power of two.
MARKS = 1 << 18
#: Numbers of bits that the sketches compared within slices may have; a set gets no more than its size needs.
WIDTHS = (512, 1024, 2048)


def shingle_sets(data: np.ndarray, begins: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``length`` make one shingle."""
    words = Words(data, begins, lower=True)
    shingles = runs(words.hashes, length)
    for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
        yield np.unique(shingles[a : b - length + 1]) if b - a >= length else runs(words.hashes[a:b], b - a) if b > a else shingles[:0]


def set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(length: int):
    """Size and key of each document's set, and the shingles that several sets of a slice of documents share."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, keys, distinct = [], [], {}
            for shingles in shingle_sets(*utf8(batch.column(1)), length):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                distinct[keys[-1]] = shingles
            found, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = counts >= 2
            common = [{"shingle": s, "sets": c} for s, c in zip(found[often].view(np.int64).tolist(), counts[often].tolist(), strict=True)]
            lists = pa.array([common] + [None] * (batch.num_rows - 1), _SETS.field("common").type)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists], schema=_SETS)

    return describe


def sketch_slices(shingles: np.ndarray, similarity: float, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar sets share at least one, and what each key has to spare.

    Sets are compared within size bands; one near the lower end of its band
    also joins the band below. Of its non-empty slices a set needs as many as
    may differ, and one more. All sets choose by the same order, in which
    slices of only common shingles come last.

    Sets that meet only in such common slices share no rare one, so every
    single rare shingle of either is a difference. ``spare`` is a set's part
    of the differences that two similar sets may have, less its own; the two
    need no comparison when theirs add up to less than 0.
    """
    n = len(shingles)
    if not n:
        return shingles, np.zeros(0, np.int32)
    may_differ = int(n * (1 - similarity) / similarity + 1e-9)
    band = (n.bit_length() - 1) // 2
    keys, spares = [], []
    for b in [band, band - 1] if band and n * similarity < 4**band else [band]:
        hashes, salt = shingles, 0
        while True:
            at = hashes >> np.uint64(64 - (2 * b + 5))
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            parity = np.bitwise_xor.reduceat(mix(hashes), starts)
            key = mix(parity + at[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b * 64 + salt))
            if len(key) > may_differ:
                break
            keys.append(key)  # too few slices to be sure of a shared one: hash anew as well
            spares.append(np.full(len(key), ALWAYS, np.int32))
            salt += 1
            hashes = np.sort(mix(shingles + np.uint64(salt)))
        spare = np.full(len(key), ALWAYS, np.int32)
        order = np.argsort(key)
        if len(common) and not salt:
            place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
            rare = np.logical_or.reduceat(common[place] != hashes, starts)
            single = np.diff(np.append(starts, n)) == 1
            spare[~rare] = int(np.floor(n * (1 - similarity) / (1 + similarity) - np.count_nonzero(rare & single))) + 1
            order = np.lexsort((key, ~rare))
        keys.append(key[order[: may_differ + 1]])
        spares.append(spare[order[: may_differ + 1]])
    return np.concatenate(keys), np.concatenate(spares)


def _slices(length: int, similarity: float, common: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            sizes = []
            for shingles in shingle_sets(*utf8(batch.column(1)), length):
                if len(shingles) and (key := set_key(shingles)) not in keys:  # copies in the slice count once
                    keys[key] = sketch_slices(shingles, similarity, common)
                    sizes.append(len(shingles))
            if keys:
                each = [len(k) for k, _ in keys.values()]
                owners, n = np.repeat(np.fromiter(keys, np.int64, len(keys)), each), np.repeat(np.array(sizes, np.int32), each)
                found, spare = (np.concatenate(parts) for parts in zip(*keys.values(), strict=True))
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(owners), pa.array(spare), pa.array(n)], names=_SLICE_COLUMNS)

    return emit


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a slice that another set has too, repeated ones once; input sorted by slice and set."""
    last = np.zeros((4, 0), np.int64)
    met_before = False

    def out(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(rows[0]), pa.array(rows[1]), *(pa.array(r.astype(np.int32)) for r in rows[2:])], names=_SLICE_COLUMNS)

    for batch in batches:
        rows = np.concatenate([last, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        meets = rows[0, 1:] == rows[0, :-1]
        keep = np.append(meets, False)
        keep[1:] |= meets
        keep[0] |= met_before
        met_before = bool(keep[-1])
        yield out(rows[:, :-1][:, keep[:-1]])
        last = rows[:, -1:]
    if met_before:
        yield out(last)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each remainder of the hashes: whether an odd number of shingles has it."""
    bits = 1 << max(WIDTHS[-1].bit_length() - 1, (4 * len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def short_sketch(n: int, bits: bytes) -> bytes:
    """A sketch folded to the least of ``WIDTHS`` that still tells unrelated sets of n shingles apart."""
    width = next((w for w in WIDTHS if 4 * w >= 3 * n), WIDTHS[-1])
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 64), axis=0).tobytes()


def hamming(a: bytes, b: bytes) -> int:
    """Differing bits of two sketches, the longer one folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _sketches(length: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sizes, bits = zip(*[(set_key(s), len(s), bit_sketch(s)) for s in shingle_sets(*utf8(batch.column(0)), length)], strict=True)
            short = list(map(short_sketch, sizes, bits))
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), pa.array(short, pa.binary())], names=["set_key", "n", "bits", "short"])

    return sketches


def _whole_sets(length: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, sets = zip(*[(set_key(s), s.tobytes()) for s in shingle_sets(*utf8(batch.column(0)), length)], strict=True)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["set_key", "shingles"])

    return whole


def marked_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``row_key`` is in ``wanted``, and a few others, picked without shuffling any text.

    The wanted keys are marked in a bit map of bounded size that every task
    gets. The fuller it is, the more other texts pass; no wanted one is lost.
    """
    word = F.pmod("row_key", F.lit(MARKS))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned("row_key", 32), F.lit(64)).cast("int"))
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    return texts.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(mark) != 0).select("text")


def _sizes_allow(n: str, other_n: str, similarity: float) -> F.Column:
    return F.least(n, other_n) >= similarity * F.greatest(n, other_n) - 1e-9


def near_pairs(sets: pa.Table, similarity: float) -> np.ndarray:
    """Pairs of sets with a slice in common that sizes and sketches allow to be similar; rows sorted by slice.

    Each row is held against the one k places further on, for all rows at
    once and for every k that slices are long enough for.
    """
    most_apart = (1 - similarity) / (1 + similarity)
    slice_, keys, component, spare, n = (sets.column(c).to_numpy() for c in ("slice", "set_key", "component", "spare", "n"))
    bits = sets.column("bits").to_pylist()
    widths = np.array([8 * len(b) for b in bits])
    folded = {width: np.zeros((len(keys) if (widths >= width).any() else 0, width // 64), np.uint64) for width in WIDTHS}
    for width in WIDTHS:
        rows = np.flatnonzero(widths == width)
        own = np.frombuffer(b"".join([bits[row] for row in rows]), np.uint64)
        for narrower in WIDTHS[: WIDTHS.index(width) + 1] if len(rows) else ():
            folded[narrower][rows] = np.bitwise_xor.reduce(own.reshape(len(rows), width // narrower, -1), axis=1)
    found = [np.zeros((2, 0), np.int64)]
    for k in range(1, len(keys)):
        i = np.flatnonzero(slice_[k:] == slice_[:-k])
        if not len(i):
            break
        j = i + k
        allowed = (component[i] != component[j]) & (spare[i] + spare[j] >= 0)
        allowed &= np.minimum(n[i], n[j]) >= similarity * np.maximum(n[i], n[j]) - 1e-9
        i, j = i[allowed], j[allowed]
        for width, sketches in folded.items():  # narrow ones first; pairs with a narrower sketch have been decided
            at = np.flatnonzero(np.minimum(widths[i], widths[j]) >= width)
            apart = np.bitwise_count(sketches[i[at]] ^ sketches[j[at]]).sum(axis=1, dtype=np.int64)
            keep = np.ones(len(i), bool)
            keep[at] = apart <= most_apart * (n[i[at]] + n[j[at]]) + 1e-9
            i, j = i[keep], j[keep]
        found.append(np.sort(np.stack([keys[i], keys[j]]), axis=0))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _near(similarity: float):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(sets: pa.Table) -> pa.RecordBatch:
            node, other = near_pairs(sets, similarity)
            return pa.record_batch([pa.array(node), pa.array(other)], names=["node", "other"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            slices_ = batch.column(0).to_numpy()
            if slices_[0] != slices_[-1]:
                tail = int(np.argmax(slices_ == slices_[-1]))
                together = pa.Table.from_batches(held)
                yield pairs(together.slice(0, together.num_rows - batch.num_rows + tail))
                held = [batch.slice(tail)]
        if held:
            yield pairs(pa.Table.from_batches(held))

    return near


def _verified(pairs: DataFrame, whole_sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Those of the stored pairs (node, other) whose whole sets are similar; only these sets are made."""

    def similar(shingles: bytes, other_shingles: bytes) -> bool:
        a, b = np.frombuffer(shingles, np.uint64), np.frombuffer(other_shingles, np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared >= similarity * (len(a) + len(b) - shared) - 1e-9

    sets = whole_sets(pairs.select(F.explode(F.array("node", "other")).alias("set_key")).distinct())

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    whole = pairs.join(side("node"), "node").join(side("other"), "other")
    return whole.where(F.udf(similar, "boolean", useArrow=True)("node_shingles", "other_shingles")).select("node", "other")


def _close(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (node, other) whose sketches are close enough."""
    most_apart = (1 - similarity) / (1 + similarity)

    def close(n: int, bits: bytes, other_n: int, other_bits: bytes) -> bool:
        return hamming(bits, other_bits) <= most_apart * (n + other_n) + 1e-9

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("set_key").alias(name), F.col("n").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"))

    near = F.udf(close, "boolean", useArrow=True)("node_n", "node_bits", "other_n", "other_bits")
    return pairs.join(side("node"), "node").join(side("other"), "other").where(near).select("node", "other")


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of ``members`` with the component of their set, which is looked up once for a set and not for each slice."""
    sets = members.groupBy("set_key").agg(F.first("n").alias("n"), F.collect_list(F.struct("slice", "spare")).alias("slices"))
    found = sets.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
    return found.select("set_key", "n", F.coalesce("component", "set_key").alias("component"), F.inline("slices"))


def _linked(members: DataFrame, sketches: DataFrame, whole_sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame | None:
    """Components of the sets that share slices (slice, set_key), or None without any link.

    A slice's sets are first compared with the one that has most to spare,
    which joins large groups of near copies by a number of comparisons in
    proportion to their size. What is then still apart is compared by sketch,
    pair by pair, in the task that has the slice.
    """
    components = None
    members = members.withColumn("component", F.col("set_key"))
    for round_ in range(STAR_ROUNDS + 1):
        per_slice = members.groupBy("slice").agg(
            F.max(F.struct("spare", "set_key", "component", "n")).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        members = members.join(per_slice.where("low != high AND pivot.spare >= 0"), "slice").where("spare + pivot.spare >= 0")
        members = materialize(members.select("slice", "set_key", "spare", "n", "component", "pivot"), "open-slices")
        rows, pairs_left = members.groupBy("slice").agg(F.count("*").alias("n")).agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()
        if not rows:
            break
        last = round_ == STAR_ROUNDS or pairs_left <= 4 * rows
        if last:
            sketched = members.select("slice", "set_key", "component", "spare").join(sketches.select("set_key", "n", F.col("short").alias("bits")), "set_key")
            pairs = sketched.repartition("slice").sortWithinPartitions("slice").mapInArrow(_near(similarity), "node long, other long").distinct()
            pairs = _close(pairs, sketches, similarity)  # short sketches tell little about large sets
        else:
            starred = members.where("component != pivot.component").where(_sizes_allow("n", "pivot.n", similarity))
            pairs = _close(starred.select(F.col("set_key").alias("node"), F.col("pivot.set_key").alias("other")).distinct(), sketches, similarity)
        links = materialize(_verified(materialize(pairs, "close-pairs"), whole_sets, similarity), "links")
        known = components.select("node", F.col("component").alias("other")) if components is not None else links.limit(0)
        components = materialize(connected_components(links.unionByName(known)), "set-components")
        if last:
            break
        apart = members.where("set_key != pivot.set_key").select("slice", "set_key", "spare", "n")
        members = materialize(_with_components(apart, components), "slice-components")  # stored, as the next round reads it twice
    return components


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 5, similarity: float = 0.75, most_common: int = 1_000_000
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    A document's set holds its distinct shingles of ``length`` words (A-Z
    lower-cased, split at ASCII white space), or all words as one shingle if
    there are fewer. Documents whose sets have a Jaccard similarity of at
    least ``similarity`` are linked, and ``component_id`` is the smallest id
    that links lead to, the document's own included. Every link counts; none
    is estimated.

    Returns one row for each row of ``documents`` with ``n_shingles`` and
    ``row_key`` (see ``rows.keyed_texts``). A text that is null, empty or
    blank has no shingles and is linked with nothing, not even its copies. A
    null id never names a group unless all its members' ids are null.
    ``most_common`` bounds the list of frequent shingles that are looked at
    last; it changes the cost, never the result.
    """
    texts = keyed_texts(documents, id_column, text_column).select(F.col("doc_id").cast("long"), "text", "row_key")
    sets = materialize(texts.mapInArrow(_describe(length), SETS_SCHEMA), "shingle-sets")
    counted = sets.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.sets").alias("sets"))
    common = np.array([r.shingle for r in counted.orderBy(F.desc("sets"), "shingle").limit(most_common).collect()], np.int64)
    found = texts.mapInArrow(_slices(length, similarity, np.sort(common.view(np.uint64))), SLICE_SCHEMA)
    met = materialize(found.repartition("slice").sortWithinPartitions("slice", "set_key").mapInArrow(_met, SLICE_SCHEMA), "shared-slices")

    filled = sets.where("n_shingles > 0")
    classes = materialize(filled.groupBy("set_key").agg(F.min("doc_id").alias("least_doc"), F.min("row_key").alias("row_key")), "set-classes")

    def made_again(wanted: DataFrame, make: Callable, schema: str, label: str) -> DataFrame:
        """What ``make`` tells of the wanted sets, from one text each."""
        rows = materialize(wanted.join(classes, "set_key").select("set_key", "row_key"), f"{label}-rows")
        made = marked_texts(texts, rows).mapInArrow(make(length), schema)
        return materialize(made.join(rows, "set_key", "left_semi").dropDuplicates(["set_key"]), label)

    def whole_sets(wanted: DataFrame) -> DataFrame:
        return made_again(wanted, _whole_sets, WHOLE_SCHEMA, "whole-sets")

    sketches = made_again(met.select("set_key").distinct(), _sketches, SKETCH_SCHEMA, "set-sketches")
    components = _linked(met, sketches, whole_sets, similarity)
    if components is not None:
        linked = classes.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        least = linked.groupBy("component").agg(F.min("least_doc").alias("component_id"))
        classes = materialize(linked.join(least, "component").select("set_key", "component_id"), "set-groups")
    else:
        classes = classes.select("set_key", F.col("least_doc").alias("component_id"))
    own = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "row_key")
    return filled.join(classes, "set_key").select("doc_id", "n_shingles", "component_id", "row_key").unionByName(own)
