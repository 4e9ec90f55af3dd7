"""Documents whose word shingles overlap: a size-aware join of shingle sets.

Two sets link when they share at least 75% of their union. All sets order their shingles alike,
rare ones first, so linked sets meet among their first few. Small sets are joined on every pair
of those first shingles, large ones (and small against large) on single shingles through inverted
lists. The size that parts them is set by cost: up to it, pairs of shingles are no more numerous
than the entries of the lists. Pairs that met are then compared word by word.

Only rare shingles have such lists, which are short. Two sets can also link without a common rare
shingle, if frequent ones make up most of both. Those sets form classes with the same frequent
shingles. Within a class, a set that links with any other links with the smallest, and sizes alone
tell; between classes, the smallest of each speaks for the others. Frequent shingles are ordered by how
frequent they are, so of two such sets only what follows their first common shingle can be common as
well. That rules out most pairs in long lists. Equal sets count as one throughout.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wordtally.llm.blobs import bucket, buckets_of, marked, pack, unpack
from wordtally.llm.components import connected_components
from wordtally.llm.hashing import PLACES, U, mix, parts_by_bytes, shingle_sets
from wordtally.sources.tables import read_table

#: Texts are hashed in pieces of about this many bytes.
PART = 2 << 20
#: A shingle in this many documents is frequent and ordered after the others.
FREQUENT = 8
#: Slots of the table of frequent shingles.
SLOTS = 1 << 24
#: Lists of a class from which it is first compared with one other class each.
PIVOTS = 4
#: Kinds of rows about sets that meet.
PAIR, LISTED, MEMBER = 0, 1, 2
#: A member of a class: its set and its number of frequent shingles.
MEMBERS = np.dtype([("set", U), ("often", U)])
#: An entry of a frequent shingle's list: a class, and how many of its frequent shingles come before.
ENTRIES = np.dtype([("class", U), ("place", np.uint32)])


def _first(n: int, percent: int, common: int) -> int:
    """How many leading shingles of n surely hold ``common`` shingles of any linked set."""
    return min(n, n - -(-percent * n // 100) + common)


def _set_id(shingles: np.ndarray) -> int:
    """An even number that equal sets share."""
    return int(mix(np.array([np.sum(mix(shingles ^ PLACES[0])) + U(len(shingles))], U))[0] & ~U(1))


def describe_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id (equal for equal sets) of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text", PART):
                sets = shingle_sets(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, sets), pa.int64()),
                     pa.array(np.array(list(map(_set_id, sets)), U).view(np.int64))],
                    names=["doc_id", "n_shingles", "set_id"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long")


def slots_of(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each shingle in the table of frequent ones, by the lower half of its hash."""
    low = shingles.astype(np.uint32)
    return low % np.uint32(SLOTS), (low * np.uint32(0x9E3779B1) >> np.uint32(7)) % np.uint32(SLOTS)


def frequent_slots(documents: DataFrame, buckets: int) -> bytes:
    """How frequent the shingles of each slot are, in powers of two; 0 for rare ones. Compressed bytes.

    Counts cover all documents. Shingles that share slots change the order, not the result. The
    bound doubles until the frequent shingles fill an eighth of the slots at most.
    """

    def shed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text", PART):
                found, counts = np.unique(np.concatenate(shingle_sets(part["text"])), return_counts=True)
                yield pack(bucket(found, buckets), hashes=found.astype(np.uint32),
                           counts=np.minimum(counts, 65535).astype(np.uint16))

    def count(table: pa.Table) -> pa.Table:
        hashes, counts = unpack(table, "hashes", np.uint32), unpack(table, "counts", np.uint16)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
        counts = np.add.reduceat(counts, starts) if len(starts) else counts
        often = counts >= FREQUENT
        return pa.table({"hash": hashes[starts][often].astype(np.int64),
                         "level": np.log2(counts[often] / FREQUENT).astype(np.int64)})

    found = (
        documents.select("text").mapInArrow(shed, "bucket long, hashes binary, counts binary")
        .groupBy("bucket").applyInArrow(count, "hash long, level long").checkpoint()
    )
    sizes = dict(found.groupBy("level").count().collect())
    level = 0
    while 2 * sum(n for k, n in sizes.items() if k >= level) > SLOTS // 8:
        level += 1
    often = found.where(F.col("level") >= level).toPandas()
    levels = np.zeros(SLOTS, np.uint8)
    for slots in slots_of(often["hash"].to_numpy(np.int64)):
        np.maximum.at(levels, slots, (often["level"].to_numpy() - level + 1).astype(np.uint8))
    return zlib.compress(levels.tobytes(), 1)


def size_boundary(sets: DataFrame, percent: int) -> int:
    """The size below which sets are joined on pairs of shingles."""
    sizes = sets.where("n_shingles > 2").groupBy("n_shingles").agg(F.count_distinct("set_id")).collect()
    listed = sum(_first(n, percent, 1) * c for n, c in sizes)
    pairs = 0
    for n, c in sorted(sizes):
        pairs += _first(n, percent, 2) * (_first(n, percent, 2) - 1) // 2 * c
        if pairs > listed:
            return n
    return 1 << 62


def _meetings(documents: DataFrame, frequent: bytes, boundary: int, percent: int, buckets: int) -> DataFrame:
    """What sets have in common, as rows of three kinds.

    PAIR: sets a and b share ``number`` single rare shingles, or a pair of them where that is null.
    LISTED: class a is in list b, after ``number`` of its frequent shingles. MEMBER: set a is in class b and has ``number`` frequent shingles.
    """
    table = documents.sparkSession.sparkContext.broadcast(frequent)

    def shed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(zlib.decompress(table.value), np.uint8)

        def packed(kind: int, buckets: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            found = pack(buckets, keys=keys, owners=owners)
            return found.append_column("kind", pa.array(np.full(found.num_rows, kind, np.int32)))

        for batch in batches:
            for part in parts_by_bytes(batch, "text", PART):
                keys, owners, listed, classes, members = [], [], [], [], []
                for owner, found in {_set_id(s): s for s in shingle_sets(part["text"]) if len(s) > 2}.items():
                    n, one, two = len(found), _first(len(found), percent, 1), _first(len(found), percent, 2)
                    x, y = slots_of(found)
                    level = np.minimum(levels[x], levels[y])
                    order = np.argsort(level, kind="stable")
                    rare, often = np.split(found[order], [np.count_nonzero(level == 0)])
                    few = len(rare) < two
                    if n < boundary:
                        head = rare[:two]
                        i, j = np.triu_indices(len(head), 1)
                        keys.append(mix(head[i] * PLACES[1] + head[j] * PLACES[2]) | U(1))
                        owners.append(np.full(len(i), owner, U))
                    if few or 100 * n >= percent * boundary:
                        keys.append(rare[:one] & ~U(1))
                        owners.append(np.full(len(rare[:one]), owner | (few or n >= boundary), U))
                    if len(rare) < one:
                        classes.append(_set_id(often))
                        listed.append(often[: one - len(rare)])
                        members.append((owner, len(often)))
                if keys:
                    keys = np.concatenate(keys)
                    yield packed(PAIR, bucket(keys, buckets), keys.astype(np.uint32), np.concatenate(owners))
                if listed:
                    classes, lengths = np.array(classes, U), list(map(len, listed))
                    entries = np.zeros(sum(lengths), ENTRIES)
                    entries["class"] = np.repeat(classes, lengths)
                    entries["place"] = np.concatenate(list(map(np.arange, lengths)))
                    listed = np.concatenate(listed)
                    yield packed(LISTED, bucket(listed, buckets), listed.astype(np.uint32), entries)
                    yield packed(MEMBER, bucket(classes, buckets), classes, np.array(members, MEMBERS))

    def meet(table: pa.Table) -> pa.Table:
        of = lambda kind: table.filter(pa.array(table["kind"].to_numpy() == kind))
        found, alone = _pairs(*_grouped(of(PAIR)))
        members = unpack(of(MEMBER), "owners", MEMBERS)
        groups, lists, places = _lists(unpack(of(LISTED), "keys", np.uint32), unpack(of(LISTED), "owners", ENTRIES))
        join = lambda *columns: np.concatenate(columns).astype(U).view(np.int64)
        return pa.table({
            "kind": np.repeat(np.array([PAIR, LISTED, MEMBER], np.int32), [len(found), len(groups), len(members)]),
            "a": join(found[:, 0], groups, members["set"]),
            "b": join(found[:, 1], lists, unpack(of(MEMBER), "keys", U)),
            "number": pa.array(join(found[:, 2], places, members["often"]), mask=np.r_[~alone, np.zeros(len(groups) + len(members), bool)]),
        })

    return (
        documents.select("text").mapInArrow(shed, "bucket long, keys binary, owners binary, kind int")
        .groupBy("bucket").applyInArrow(meet, "kind int, a long, b long, number long")
    )


def _grouped(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys and owners in order, and where each key starts."""
    keys, owners = unpack(table, "keys", np.uint32), unpack(table, "owners", U)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    return keys, owners, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def _pairs(keys: np.ndarray, owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owners a and b with a common key and their number of those; and whether it counts single shingles."""
    lengths = np.diff(np.r_[starts, len(keys)])
    some = np.repeat(lengths, lengths) > 1
    k, o = keys[some], owners[some]
    found = [np.zeros((0, 3), U)]
    for step in range(1, lengths.max(initial=0)):
        a, b = o[:-step], o[step:]
        # Of other small sets, lists of single shingles join only those with a marked one.
        ok = (k[step:] == k[:-step]) & (((k[step:] | a | b) & 1) == 1)
        found.append(np.stack([a[ok] & ~U(1), b[ok] & ~U(1), k[step:][ok] & 1], 1))
    found = np.concatenate(found)
    found[:, :2].sort(axis=1)
    found, common = np.unique(found, axis=0, return_counts=True)
    alone = found[:, 2] == 0
    found[:, 2] = common
    return found, alone


def _lists(keys: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes, names and places of the lists with two classes or more; equal lists come once, with the first places."""

    def firsts(names: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((entries["place"], entries["class"], names))
        names, entries = names[order], entries[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (entries["class"][1:] != entries["class"][:-1])
        return names[new], entries[new]

    keys, entries = firsts(keys, entries)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    lengths = np.diff(np.r_[starts, len(keys)])
    if len(keys):
        names = mix(np.add.reduceat(mix(entries["class"] ^ PLACES[0]), starts) + lengths.astype(U))
        several = np.repeat(lengths > 1, lengths)
        keys, entries = firsts(np.repeat(names, lengths)[several], entries[several])
    return entries["class"], keys, entries["place"]


def _with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``, joined with its other columns."""
    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return marked(rows, ids, "doc_id").where("marked").drop("marked").join(ids, "doc_id")


def _texts(documents: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """A text of every set in the pairs (a, b)."""
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return _with_ids(documents, classes.join(sets, "set_id").select("doc_id", "set_id")).dropDuplicates(["doc_id"])


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose texts share enough shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text_a", PART):
                left, right = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
                both = np.array([len(np.intersect1d(a, b, True)) for a, b in zip(left, right, strict=True)])
                union = np.array(list(map(len, left))) + np.array(list(map(len, right))) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    side = lambda c: texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}"))
    return (
        pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that are linked by overlapping sets of five-word shingles.

    Two documents link when their common shingles are at least ``percent`` % of all shingles of
    both. Returns one row per document: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links, itself included. Words stand between white space, with A-Z lower-cased; a
    text of fewer than five words is one shingle. Null, empty and blank texts have no shingles and
    link with nothing. Repeated rows come back repeated; a null doc_id is its own component, null.
    Other columns are ignored.
    """
    buckets = buckets_of(documents)
    sets = describe_sets(documents).checkpoint()
    whole = sets.where("n_shingles > 0 and doc_id is not null")
    classes = whole.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).checkpoint()
    boundary = size_boundary(whole, percent)
    met = _meetings(documents, frequent_slots(documents, buckets), boundary, percent, buckets).checkpoint()

    size = lambda c, n: classes.select(F.col("set_id").alias(c), F.col("n").alias(n))
    members = met.where(F.col("kind") == MEMBER).select("a", F.col("b").alias("class"), F.col("number").alias("often"))
    members = members.distinct().join(size("a", "n"), "a").checkpoint()
    # Linked sets share so many of their first shingles that the rest can make up the difference.
    rest = lambda n: F.floor(F.lit(percent) * F.col(n) / 100)
    needed = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    pairs = (
        met.where(F.col("kind") == PAIR).groupBy("a", "b").agg(
            F.sum("number").alias("common"), F.max(F.col("number").isNull()).alias("small"))
        .join(size("a", "n_a"), "a").join(size("b", "n_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .join(members.select("a", F.lit(True).alias("few_rare")), "a", "left")
        .where(F.col("small") | F.col("few_rare") | (F.col("common") + F.greatest(rest("n_a"), rest("n_b")) >= needed))
        .select("a", "b")
    )
    # Sets that share only frequent shingles can link if these suffice.
    suffice = (100 + percent) * F.least("often", "often_b") >= percent * (F.col("n") + F.col("n_b"))
    smallest = members.groupBy("class").agg(F.min(F.struct("n", "a", "often")).alias("m")).select(
        "class", F.col("m.a").alias("b"), F.col("m.n").alias("n_b"), F.col("m.often").alias("often_b"))
    placed = members.join(smallest, "class").withColumn("same", suffice & (F.col("a") != F.col("b"))).checkpoint()
    same = placed.where("same").select("a", "b")
    lists = met.where(F.col("kind") == LISTED).groupBy(F.col("a").alias("class"), F.col("b").alias("list")).agg(
        F.min("number").alias("place"))
    speakers = lists.join(placed.where("not same").select("class", "a", "n", "often", (F.col("a") == F.col("b")).alias("first")), "class")
    speakers = speakers.checkpoint()

    # Every class is first compared with one other class of a few of its lists: the one with the fewest
    # rare shingles, which is most likely the text that the others were made from.
    first = speakers.where("first")
    pivots = first.groupBy("list").agg(F.min_by(F.struct("a", "n", "often"), F.struct(F.col("n") - F.col("often"), F.xxhash64("a", "list"))).alias("p")).select(
        "list", F.col("p.a").alias("b"), F.col("p.n").alias("n_b"), F.col("p.often").alias("often_b"))
    few = speakers.withColumn("nth", F.row_number().over(W.partitionBy("a").orderBy(F.xxhash64("list")))).where(F.col("nth") <= PIVOTS)
    tried = few.join(pivots, "list").where((F.col("a") != F.col("b")) & suffice).select("a", "b")
    tried = pairs.union(tried).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    links = _linked(tried, _texts(documents, classes, tried), percent).union(same).checkpoint()
    groups = connected_components(links)

    # Then those that ended up in different components are compared with each other.
    root = groups.select(F.col("node").alias("a"), "root")
    speakers = speakers.join(root, "a", "left").withColumn("root", F.coalesce("root", "a")).checkpoint()
    # In the list of their first common shingle, all that they share comes from there on.
    speakers = speakers.withColumn("often", F.col("often") - F.col("place"))
    split = speakers.groupBy("list").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("list")
    apart = speakers.join(split, "list")
    other = apart.where("first").select(
        "list", F.col("a").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("often").alias("often_b"))
    missed = apart.join(other, "list").where((F.col("root") != F.col("root_b")) & suffice).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
    if not missed.isEmpty():
        late = _linked(missed, _texts(documents, classes, missed), percent)
        groups = connected_components(late.union(groups.select("node", "root")).checkpoint())

    groups = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "doc_id").checkpoint()
    lowest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(lowest, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Repeated rows of that document are dropped too; null doc_ids stay as they are.
    """
    groups = similar_documents(documents, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(gone, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicates over the whole documents table."""
    return similar_documents(read_table(spark, base, "documents"))
