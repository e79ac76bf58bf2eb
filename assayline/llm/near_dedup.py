"""Finding near-duplicate documents with an LSH forest over MinHash signatures.

A document is the set of its word shingles, sketched as two bytes from each of
48 MinHash functions. Sketches are compared by the first of each two. Documents with equal sets are merged first, so a text
copied a million times costs as much as one. The sketches are then sorted in
16 orders, each beginning with other bytes. Similar sets share long prefixes
and end up next to each other; where many sketches begin alike the order
simply depends on later bytes, so the depth adapts to each region and no
bucket can overflow. Neighbours whose sketches agree well enough are candidates.

Documents that share a template without being duplicates begin alike in most of
these orders, and fill the places between true pairs. So the sketches are sorted
in 16 more orders, in which each one begins with values that few documents have.
What two documents share beyond the template then brings them together.

Hundreds of edited copies of one text lie closer to that text than to each
other, yet only a few of them can be its neighbours. So in every region of an
order the document that agrees best with its neighbours is also a candidate for
all others of the region.

Links are confirmed on the full shingle sets. Each document's most similar
candidates are tried first; what they connect needs no further comparison, and
all other candidates between different groups are then tried as well. A document
that is still outside a group it has a candidate in may be linked with only a few
of many members. These are the least edited ones, so it is tried with the members
closest to what most of the group agree on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.llm.components import connected_components
from assayline.llm.hashing import mix, text_slices, word_hashes
from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

HASHES = 48
ORDERS = 16
# Following sketches that each one is compared with, in every order.
REACH = 3
# Bytes that neighbours must share at the start.
MIN_PREFIX = 2
# Orders that begin with rare values, and how many of these each sketch is sorted by.
RARE_ORDERS = 16
RARE_VALUES = 4
# Each place's values are counted by this many of their bits, so the counts never take more than 2 MB.
COUNTED_BITS = 12
# Least edited members of a group that each document beside the group is tried with.
ORIGINALS = 16
# Up to so many ids are sent to every task to pick their texts, so that the other texts stay where they are.
SENT_IDS = 4_000_000

_SHINGLE_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and the size of each set.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    hashes, begins = word_hashes(texts)
    count = np.diff(begins)
    with np.errstate(over="ignore"):
        shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for j in range(words):
            shingles = shingles * _SHINGLE_FACTOR + hashes[j : j + len(shingles)]
        shingles = mix(shingles)
        sets = []
        for begin, n in zip(begins.tolist(), count.tolist()):
            if n >= words:
                own = np.sort(shingles[begin : begin + n - words + 1])
                fresh = np.append(True, own[1:] != own[:-1])
                sets.append(own[fresh])
            else:
                whole = np.uint64(n)
                for h in hashes[begin : begin + n]:
                    whole = whole * _SHINGLE_FACTOR + h
                sets.append(mix(np.array([whole] if n else [], np.uint64)))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), sizes


def _rows_of_bytes(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _sketch(texts: pa.Array, words: int) -> dict[str, pa.Array]:
    flat, sizes = shingle_sets(texts, words)
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    sketch, second = np.zeros((2, len(texts), HASHES), np.uint8)
    digest = np.zeros((2, len(texts)), np.uint64)
    if len(begins):
        with np.errstate(over="ignore"):
            for j, factor in enumerate(_FACTORS):
                least = mix(np.minimum.reduceat(flat * factor, begins))
                sketch[sizes > 0, j] = least & np.uint64(255)
                second[sizes > 0, j] = least >> np.uint64(56)
            # Sums over a set do not depend on its order.
            digest[0, sizes > 0] = np.add.reduceat(flat, begins)
            digest[1, sizes > 0] = np.add.reduceat(mix(flat), begins)
    return {
        "n_shingles": pa.array(sizes),
        "set1": pa.array(digest[0].view(np.int64)),
        "set2": pa.array(digest[1].view(np.int64)),
        "sketch": _rows_of_bytes(sketch),
        "second": _rows_of_bytes(second),
    }


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, a digest of the shingle set (set1, set2) and its sketch (sketch, second)."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(done, len(part))
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | _sketch(part, words))
                done += len(part)

    schema = "doc_id bigint, n_shingles bigint, set1 bigint, set2 bigint, sketch binary, second binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketches, schema)


def least_agreement(percent: int) -> int:
    """Equal sketch bytes that a ``percent`` similar pair has but for one time in ten thousand.

    That is 4.3 standard deviations under the number to expect.
    """
    share = percent / 100
    return math.floor(HASHES * share - 4.3 * math.sqrt(HASHES * share * (1 - share)))


def _pairs_that_fit(one, other, percent: int) -> pa.RecordBatch:
    """(a, b, agree) of the row-wise pairs that may be ``percent`` similar by sketch and size.

    ``one`` and ``other`` are (ids, sizes, sketches as rows of bytes).
    """
    agree = (one[2] == other[2]).sum(axis=1)
    fits = (agree >= least_agreement(percent)) & (one[0] != other[0])
    fits &= 100 * np.minimum(one[1], other[1]) >= percent * np.maximum(one[1], other[1])
    a, b = np.minimum(one[0], other[0])[fits], np.maximum(one[0], other[0])[fits]
    return pa.record_batch([pa.array(x, pa.int64()) for x in (a, b, agree[fits])], names=["a", "b", "agree"])


def _bytes_of(column: pa.Array, width: int = HASHES) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _turned(order, length: int):
    """The sketch's bytes as ``order`` sorts them, up to ``length``."""
    return F.substring(F.concat("sketch", "sketch"), order * (HASHES // ORDERS) + 1, F.lit(length))


def _sorted_neighbours(keys: DataFrame, width: int, shared: int, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of neighbours among sorted keys that may be ``percent`` similar.

    ``keys`` has order, key (``width`` bytes that end with the sketch's, in any
    order), rep and n_shingles; neighbours must have the first ``shared`` bytes
    in common. A pair cut apart by a partition's border in one order is
    together in others.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, rep, size = np.zeros((3, 0), np.int64)
        key = np.zeros((0, width), np.uint8)
        for batch in batches:
            fresh = len(order)
            columns = [batch.column(c).to_numpy() for c in ("order", "rep", "n_shingles")]
            order, rep, size = (np.append(x, y) for x, y in zip((order, rep, size), columns))
            key = np.concatenate([key, _bytes_of(batch.column("key"), width)])
            for step in range(1, REACH + 1):
                # Pairs that end in this batch.
                j = np.arange(max(fresh, step), len(order))
                i = j - step
                near = (order[i] == order[j]) & (key[i, :shared] == key[j, :shared]).all(axis=1)
                i, j = i[near], j[near]
                yield _pairs_that_fit((rep[i], size[i], key[i, -HASHES:]), (rep[j], size[j], key[j, -HASHES:]), percent)
            order, rep, size, key = order[-REACH:], rep[-REACH:], size[-REACH:], key[-REACH:]

    return (
        keys.select("order", "key", "rep", "n_shingles")
        .repartitionByRange("order", "key", "rep")
        .sortWithinPartitions("order", "key", "rep")
        .mapInArrow(neighbours, "a bigint, b bigint, agree bigint")
        .distinct()
    )


def neighbour_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of neighbours in the sorted orders that may be ``percent`` similar.

    ``sets`` has rep, n_shingles and sketch.
    """
    orders = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ORDERS - 1).cast("long"))).alias("order")
    keys = sets.select("rep", "n_shingles", "sketch", orders).withColumn("key", _turned(F.col("order"), HASHES))
    return _sorted_neighbours(keys, HASHES, MIN_PREFIX, percent)


def _values_of(batch: pa.RecordBatch) -> np.ndarray:
    """Per sketch its 48 values of 16 bits, each with its place above them."""
    first, second = (_bytes_of(batch.column(c)).astype(np.int64) for c in ("sketch", "second"))
    return np.arange(HASHES) << 16 | second << 8 | first


def _counted(values: np.ndarray) -> np.ndarray:
    return (values >> 16) << COUNTED_BITS | values & ((1 << COUNTED_BITS) - 1)


def value_counts(sets: DataFrame) -> np.ndarray:
    """How many sets have each value in each place of their sketch, by ``COUNTED_BITS`` of the value."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(HASHES << COUNTED_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_counted(_values_of(batch)).ravel(), minlength=len(total))
        found = np.nonzero(total)[0]
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["value", "n"])

    parts = sets.select("sketch", "second").mapInArrow(counts, "value bigint, n bigint")
    table = parts.groupBy("value").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(HASHES << COUNTED_BITS, np.int64)
    total[table["value"].to_numpy()] = table["n"].to_numpy()
    return total


def rare_neighbour_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of neighbours in orders that begin with rare values.

    Every order draws values from each sketch, rare ones with a higher chance,
    by a hash of the value, so that two sketches draw the same where they agree.
    """
    seen = sets.sparkSession.sparkContext.broadcast(value_counts(sets))
    width = 3 * RARE_VALUES + HASHES

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values_of(batch)
            times = seen.value[_counted(values)]
            for order in range(RARE_ORDERS):
                # The smallest of exponential variables is each one with a chance that falls with its factor.
                draw = (mix(values.view(np.uint64) + np.uint64((order + 1) << 32)) >> np.uint64(11)) + np.uint64(1)
                wait = -np.log(draw * 2.0**-53) * times
                drawn = np.take_along_axis(values, np.argsort(wait, axis=1)[:, :RARE_VALUES], axis=1)
                begin = drawn.astype(">u4").view(np.uint8).reshape(-1, RARE_VALUES, 4)[:, :, 1:]
                key = np.hstack([begin.reshape(len(values), -1), _bytes_of(batch.column("sketch"))])
                yield pa.record_batch(
                    [pa.array(np.full(len(values), order)), _rows_of_bytes(key), batch.column("rep"), batch.column("n_shingles")],
                    names=["order", "key", "rep", "n_shingles"],
                )

    sorted_by = sets.select("rep", "n_shingles", "sketch", "second").mapInArrow(
        keys, "order bigint, key binary, rep bigint, n_shingles bigint"
    )
    return _sorted_neighbours(sorted_by, width, 3, percent)


def _centres_that_fit(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of each row's document and centre that may be ``percent`` similar.

    ``members`` has rep, n_shingles and sketch, and the same of the centre as centre_rep and so on.
    """

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                (batch.column(f"{x}rep").to_numpy(), batch.column(f"{x}n_shingles").to_numpy(), _bytes_of(batch.column(f"{x}sketch")))
                for x in ("", "centre_")
            )
            yield _pairs_that_fit(one, other, percent)

    columns = [f"{x}{c}" for x in ("", "centre_") for c in ("rep", "n_shingles", "sketch")]
    return members.select(*columns).mapInArrow(fitting, "a bigint, b bigint, agree bigint").distinct()


def centre_candidates(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of every document in ``pairs`` with the centre of each region it lies in.

    A region is what begins alike in one order, its depth growing with the
    logarithm of the number of documents; its centre has the highest mean
    agreement with its neighbours.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("rep"), "agree")
    members = sets.join(ends.groupBy("rep").agg(F.avg("agree").alias("mean")), "rep")
    depth = 1 + math.ceil(math.log(max(2, sets.count()), 256))
    regions = members.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))).withColumn(
        "begin", _turned(F.col("order"), depth)
    )
    centre = F.max_by(F.struct("rep", "n_shingles", "sketch"), F.struct("mean", -F.col("rep")))
    centres = regions.groupBy("order", "begin").agg(centre.alias("c"), F.count(F.lit(1)).alias("n")).where(f"n > {REACH}")
    centre_of = [F.col(f"c.{c}").alias(f"centre_{c}") for c in ("rep", "n_shingles", "sketch")]
    return _centres_that_fit(
        regions.join(centres, ["order", "begin"]).select("rep", "n_shingles", "sketch", *centre_of), percent
    )


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different ``groups`` (node, root), with these as group_a and group_b."""
    for end in ("a", "b"):
        group = groups.select(F.col("node").alias(end), F.col("root").alias(f"group_{end}"))
        pairs = pairs.join(group, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return pairs.where("group_a != group_b")


def original_candidates(sets: DataFrame, pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, agree) of documents with the least edited members of the groups beside them.

    ``pairs`` tells which documents are beside a group. Each place of a sketch
    has the original's value in most members, so those that agree best with
    the most frequent values are closest to the original.
    """
    byte = lambda sketch, place: F.hex(F.substring(sketch, place, 1))
    places = range(1, HASHES + 1)
    members = sets.join(groups.withColumnRenamed("node", "rep"), "rep").select("root", "rep", "n_shingles", "sketch")
    usual = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("n"), F.unhex(F.concat(*[F.mode(byte("sketch", i), True) for i in places])).alias("usual")
    )
    agree = sum((byte("sketch", i) == byte("usual", i)).cast("int") for i in places)
    best = Window.partitionBy("root").orderBy(F.col("agree").desc(), "centre_rep")
    originals = (
        members.join(usual.where(f"n > {REACH}"), "root")
        .select("root", *[F.col(c).alias(f"centre_{c}") for c in ("rep", "n_shingles", "sketch")], agree.alias("agree"))
        .withColumn("place", F.row_number().over(best))
        .where(f"place <= {ORIGINALS}")
    )
    ends = F.inline(F.array(*[F.struct(F.col(x).alias("rep"), F.col(f"group_{y}").alias("root")) for x, y in ("ab", "ba")]))
    beside = between_groups(pairs, groups).select(ends).distinct()
    return _centres_that_fit(beside.join(originals, "root").join(sets, "rep"), percent)


def confirm_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    # One text per id, should rows repeat.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            done = 0
            for part in text_slices(batch.column("text_a")):
                other = batch.column("text_b").slice(done, len(part))
                (left, n), (right, m) = shingle_sets(part, words), shingle_sets(other, words)
                ends, other_ends = np.cumsum(n), np.cumsum(m)
                for i in range(len(part)):
                    x, y = left[ends[i] - n[i] : ends[i]], right[other_ends[i] - m[i] : other_ends[i]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked[done + i] = 100 * common >= percent * (n[i] + m[i] - common)
                done += len(part)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return (
        pairs.select("a", "b")
        .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
        .mapInArrow(confirmed, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, work: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle sets at least ``percent`` similar.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of its
    group) and kept (doc_id = component_id) for every row. Null and empty
    texts have no shingles and are linked with nothing. Rows repeated with
    the same id count as one document; a row without an id belongs to the
    group of the documents with an equal set, or to none. Intermediate tables
    go to ``work``, a new shared folder.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    sketches = stored(sketch_documents(docs, words), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set1", "set2")
        .agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "second")]),
        "sets",
    )
    near = stored(neighbour_candidates(sets, percent), "neighbours")
    rare = stored(rare_neighbour_candidates(sets, percent), "rare_neighbours")
    pairs = stored(near.union(rare).union(centre_candidates(sets, near, percent)).distinct(), "pairs")

    # The most similar candidate on either side of each id.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end"), F.struct("agree", "a", "b").alias("pair"))
    best = [F.max(F.when(F.col(f"pair.{side}") != F.col("end"), F.col("pair"))) for side in ("a", "b")]
    first = ends.groupBy("end").agg(F.array(*best).alias("tried")).select(F.inline("tried")).where("a IS NOT NULL")
    first = stored(first.select("a", "b").distinct(), "first")
    links = stored(confirm_links(first, docs, words, percent), "links/round=0")
    groups = connected_components(links, f"{work}/groups0")

    rest = stored(between_groups(pairs.join(first, ["a", "b"], "left_anti"), groups).select("a", "b"), "rest")
    more = stored(confirm_links(rest, docs, words, percent), "links/round=1")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(links, f"{work}/groups1")

    originals = original_candidates(sets, pairs, groups, percent).join(pairs, ["a", "b"], "left_anti")
    last = stored(confirm_links(stored(originals, "originals"), docs, words, percent), "links/round=2")
    if not last.isEmpty():
        groups = connected_components(links.unionByName(last), f"{work}/groups2")

    of_set = sets.select("set1", "set2", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    of_set = stored(of_set.select("set1", "set2", F.coalesce("root", "rep").alias("group")), "of_set")
    component = F.coalesce("group", "doc_id")
    return sketches.join(of_set, ["set1", "set2"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles are at least 85 % similar."""
    return near_duplicates(read_table(spark, data_dir, "documents"), run_dir(spark, "near_dedup"), words=3, percent=85)
