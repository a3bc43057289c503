"""Near-duplicate texts: word-shingle sets joined through their rarest members.

All shingles stand in one order, by hash, with those that a large share of all texts contain
(boilerplate passages) at the end.  Of two sets of Jaccard similarity 0.75 or more, one of the
first seventh of the smaller is among the first quarter of the larger, so these shingles are join
keys that lose no link, and texts meet under a common shingle only if nearly all of one is common.

Pairs that meet are compared by parity sketches before their full sets: a shingle that only one
of two texts has flips one bit, so the number of unequal bits never exceeds the sets' symmetric
difference.  Every text has a sketch of 512 bits, which tells long texts apart no better than
chance; longer ones are computed where long or many texts meet and for pairs that are left.

Within a key all texts are compared with one of them, which then leaves the key: first with the
best connected one, then with the best that no component of an earlier one holds.  Only texts
that are still in different components are compared pair by pair, so large groups of near
copies cost a few comparisons per copy, not one per pair, also where several meet under a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.llm.components import components
from segwise.llm.words import mix, shingles
from segwise.session import ship_package, stored

#: A shingle is common if more than this share of all texts, and this many texts, have it.
COMMON_SHARE, COMMON_TEXTS = 1 / 2000, 32
#: Texts counted together when common shingles are sought.
COUNTED_TOGETHER = 4096
#: Size of the bit set that tells which documents are worth a second look.
MEMBER_BITS = 1 << 23
#: Bits of the sketch that pairs are compared by before their full sets.
LONG_SKETCH = 1 << 13
#: Pairs under one key from which on they are formed with the long sketches at hand.
CROWDED_PAIRS = 1 << 11
#: Texts of a key are compared with one of them at most so often, and only while this share of all texts gets new links.
ROUNDS, WORTHWHILE = 5, 1 / 1000
WORDS_OF_BITS = [f"bits{i}" for i in range(8)]


def parity_bits(hashes: np.ndarray, bits: int = 512) -> np.ndarray:
    """The parity sketch of so many bits (a power of two) as 64-bit words."""
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def set_hash(hashes: np.ndarray) -> int:
    """A hash of the whole set (0: empty set)."""
    return int(np.bitwise_xor.reduce(mix(hashes + np.uint64(1))) ^ mix(hashes.sum(keepdims=True))[0]) if len(hashes) else 0


def join_keys(hashes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a shingle set, and those under which it only meets smaller sets.

    Of two linked sets, one of the smaller set's keys of the first kind is among all keys of the
    larger.  Both arguments are sorted hashes; ``common`` are the shingles of a large share of all texts.
    """
    size, often = len(hashes), np.zeros(len(hashes), dtype=bool)
    if len(common) and size:
        often = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    shorter, longer = (size * (100 - percent) // whole + 1 for whole in (100 + percent, 100))
    first = np.concatenate([hashes[~often], hashes[often]])[:longer]
    return first[:shorter], first[shorter:]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(flat))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few sets are in memory at once."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Hashes of the shingles that a large share of all texts contain, sorted.

    Every run of texts reports what is frequent within it; a shingle that is frequent in the
    whole is frequent in some run.  The result is bounded whatever the input's size: texts
    have room for at most (mean shingles per text) / ``COMMON_SHARE`` such shingles.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            start = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            counts = np.diff(np.append(start, len(hashes)))
            often = counts >= max(3, COMMON_SHARE * len(held))
            return pa.RecordBatch.from_arrays([_signed(hashes[start[often]]), pa.array(counts[often])], ["h", "n"])

        size = 0
        for batch in small_batches(batches):
            for hashes in shingles(batch.column(0).to_pylist(), width):
                if len(hashes):
                    held.append(hashes)
                    size += len(hashes)
                if len(held) >= COUNTED_TOGETHER or size >= 1 << 22:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    total = texts.count()
    counted = texts.mapInArrow(frequent, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(COMMON_TEXTS, total * COMMON_SHARE / 2)).select("h").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def shingle_profiles(spark: SparkSession, docs: DataFrame, text: str, width: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, set_id``, its bit sketch and the columns in ``keep``.

    ``set_id`` is a hash of the whole set, so copies share it (0: empty set).
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, ids, bits = [], [], []
            for hashes in shingles(batch.column(1).to_pylist(), width):
                sizes.append(len(hashes))
                ids.append(set_hash(hashes))
                bits.append(parity_bits(hashes))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), _signed(np.array(ids, dtype=np.uint64))]
            columns += [_signed(np.ascontiguousarray(word)) for word in np.array(bits, dtype=np.uint64).reshape(-1, 8).T]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[2:]], ["doc_id", "n_shingles", "set_id", *WORDS_OF_BITS, *keep])

    schema = "doc_id long, n_shingles long, set_id long" + "".join(f", {w} long" for w in WORDS_OF_BITS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("_text"), *keep)
    schema += "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return stored(spark, rows.mapInArrow(profile, schema), "shingle-profiles")


def keyed_sets(spark: SparkSession, docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """``set_id, key, any_size`` for all join keys; without ``any_size`` the set only meets smaller ones.

    The keys go straight to whoever groups them, as they are too many to be written down first.
    Within a task only the first of several copies has keys.
    """
    common = spark.sparkContext.broadcast(common_shingles(docs.select(text), width))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in small_batches(batches):
            ids, meeting_all, keys = [], [], []
            for hashes in shingles(batch.column(0).to_pylist(), width):
                if (set_id := set_hash(hashes)) not in seen:
                    seen.add(set_id)
                    own = join_keys(hashes, common.value, percent)
                    ids.append(set_id)
                    meeting_all.append(len(own[0]))
                    keys.append(np.concatenate(own))
            columns = [_signed(np.array(ids, dtype=np.uint64)), pa.array(meeting_all, pa.int32()), _lists(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "meeting_all", "keys"])

    sets = docs.select(F.col(text).cast("string")).mapInArrow(keyed, "set_id long, meeting_all int, keys array<long>")
    return sets.select("set_id", "meeting_all", F.posexplode("keys").alias("place", "key")).select(
        "set_id", "key", (F.col("place") < F.col("meeting_all")).alias("any_size")
    )


def could_link(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and bit sketches of struct columns ``a`` and ``b`` allow the similarity."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in WORDS_OF_BITS))
    near = (1 - similarity) / (1 + similarity)
    return (F.least(n, m) >= F.greatest(n, m) * (similarity - 1e-9)) & (apart <= (n + m) * near + 1e-6)


def _pairs(rows: DataFrame) -> DataFrame:
    a, b = F.col("x.set_id"), F.col("y.set_id")
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _bit(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(MEMBER_BITS))


def _bitmap(wanted: DataFrame) -> np.ndarray:
    """The values of ``wanted.bit`` as a bit set of fixed size (1 MB), gathered 4 KB at a time."""
    parts = wanted.groupBy(F.floor(F.col("bit") / 32768).alias("part"))
    parts = parts.agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect()
    bitmap = np.zeros(MEMBER_BITS // 8, dtype=np.uint8)
    for part, bits in parts:
        bitmap[part * 4096 : (part + 1) * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def read_again(
    spark: SparkSession, docs: DataFrame, text: str, width: int, firsts: DataFrame, ids: DataFrame, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """``set_id, data`` for the sets in ``ids(set_id)``, with what ``encode`` makes of their shingle hashes.

    ``firsts(set_id, doc_id)`` names a document of each set; only those documents are read
    again: a bit set of fixed size drops most others as they are read, and a join on the set
    itself the rest, as several texts can share a doc_id or have none.
    """
    wanted = stored(spark, ids.distinct().join(firsts, "set_id").withColumn("bit", _bit("doc_id")), "sets-to-read")
    bits = spark.sparkContext.broadcast(_bitmap(wanted))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_batches(batches):
            bit = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((bits.value[bit >> 3] >> (bit & 7)) & 1 == 1))
            found = {}
            for hashes in shingles(batch.column(0).to_pylist(), width):
                if (set_id := set_hash(hashes)) not in seen:
                    seen.add(set_id)
                    found[set_id] = encode(hashes)
            yield pa.RecordBatch.from_arrays([_signed(np.array(list(found), dtype=np.uint64)), _lists(list(found.values()))], ["set_id", "data"])

    texts = docs.select(F.col(text).cast("string"), _bit("doc_id"))
    sets = texts.mapInArrow(encoded, "set_id long, data array<long>").join(wanted.select("set_id"), "set_id", "left_semi")
    return sets.dropDuplicates(["set_id"])


def long_sketch(hashes: np.ndarray) -> np.ndarray:
    return parity_bits(hashes, LONG_SKETCH)


def folded(sketch: Column, words: Column) -> Column:
    """A long sketch cut down to so many 64-bit words (a power of two): the sketch that ``parity_bits`` gives for that size."""
    same_bits = lambda i: F.sequence(i, F.lit(LONG_SKETCH // 64 - 1), words)
    flips = lambda i: F.aggregate(same_bits(i), F.lit(0).cast("long"), lambda word, at: word.bitwiseXOR(F.get(sketch, at)))
    return F.transform(F.sequence(F.lit(0), words - 1), flips)


def near_sketches(x: Column, y: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether the long sketches ``x`` and ``y`` of sets with ``n`` and ``m`` shingles allow the similarity."""
    apart = F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    return apart * (100 + percent) <= (n + m) * (100 - percent)


def verified(
    spark: SparkSession, docs: DataFrame, text: str, width: int, percent: int, firsts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity (``firsts`` as in ``read_again``)."""

    def compared(pairs: DataFrame, encode: Callable[[np.ndarray], np.ndarray], condition: Column) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        sets = read_again(spark, docs, text, width, firsts.select("set_id", "doc_id"), ids, encode)
        both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("data").alias("x")), "a")
        both = both.join(sets.select(F.col("set_id").alias("b"), F.col("data").alias("y")), "b")
        return both.where(condition).select("a", "b")

    # Sketches first: they are a fraction of the sets, and most pairs below the similarity end here.
    sizes = [firsts.select(F.col("set_id").alias(end), F.col("n_shingles").alias(n)) for end, n in (("a", "n"), ("b", "m"))]
    sized = stored(spark, pairs.join(sizes[0], "a").join(sizes[1], "b"), "pairs")
    near = near_sketches(F.col("x"), F.col("y"), F.col("n"), F.col("m"), percent)
    pairs = stored(spark, compared(sized, long_sketch, near), "pairs-to-verify")
    common = F.size(F.array_intersect("x", "y"))
    return compared(pairs, np.copy, 100 * common >= percent * (F.size("x") + F.size("y") - common))


def _without_centres(members: DataFrame, centres: DataFrame, part: DataFrame) -> DataFrame:
    """What is left of the keys' ``members`` after a comparison with ``centres(key, y)``, which leave their keys.

    ``part(set_id, root)`` are the components so far.
    """
    own = F.coalesce("root", "set_id")
    mains = centres.select("key", F.col("y.set_id").alias("set_id")).join(part, "set_id", "left")
    mains = mains.select("key", F.col("set_id").alias("centre"), own.alias("main"))
    rows = members.drop("part").withColumn("set_id", F.col("x.set_id")).join(part, "set_id", "left").withColumn("part", own)
    rows = rows.join(mains, "key").where("set_id <> centre").withColumn("reached", F.expr("reached or part = main"))
    return rows.select(*members.columns)


def _with_sketches(spark: SparkSession, docs: DataFrame, text: str, width: int, firsts: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with their key's largest component, ``main``, and with ``bits`` where sketches of 512 bits say little.

    That is where many texts meet, as most are just below the similarity then, and where long ones do.
    Keys whose members are all in one component go.
    """
    parts = members.groupBy("key", "part").agg(F.count("*").alias("n"), F.max("x.n_shingles").alias("longest"))
    keys = parts.groupBy("key").agg(
        F.max_by("part", "n").alias("main"), ((F.sum("n") - F.max("n")) * F.sum("n")).alias("pairs"), F.max("longest").alias("longest")
    ).where("pairs > 0")
    most = LONG_SKETCH // 64
    fitting = F.least(F.lit(most), F.pow(F.lit(2), F.ceil(F.log2("longest"))) / 64).cast("int")
    words = F.when(F.col("pairs") >= CROWDED_PAIRS, most).when(F.col("longest") > 64 * len(WORDS_OF_BITS), fitting)
    # Spark splits a key with very many members between tasks only if it joins them with a table as written.
    keys = stored(spark, keys.select("key", "main", words.alias("words")), "keys-apart")
    placed = members.join(keys, "key").withColumn("set_id", F.col("x.set_id"))
    placed = stored(spark, placed.select("key", "any_size", "set_id", "x", "part", "main", "words"), "key-parts")
    ids = placed.where("words is not null").select("set_id")
    sketches = read_again(spark, docs, text, width, firsts.select("set_id", "doc_id"), ids, long_sketch)
    bits = F.when(F.col("words") == most, F.col("data")).when(F.col("words").isNotNull(), folded(F.col("data"), F.col("words")))
    # Dealt by text, the many texts of one key are compared by all tasks, not by the one that wrote the key.
    placed = placed.repartition("set_id").join(sketches, "set_id", "left")
    placed = placed.select("key", "any_size", "x", "part", "main", bits.alias("bits"))
    return stored(spark, placed, "key-sketches")


def near_groups(
    spark: SparkSession, docs: DataFrame, text: str = "text", width: int = 5, percent: int = 75, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id, n_shingles, root`` and the columns in ``keep`` for every row of ``docs(doc_id, <text>, ...)``.

    Documents link when 100 * |common shingles| >= ``percent`` * |all shingles of both|; rows
    that links connect share a ``root``, whatever their doc_ids.  Null, empty and blank texts
    have no shingles, link with nothing and have no root; copies always link.
    """
    similarity = percent / 100
    ship_package(spark)
    profiles = shingle_profiles(spark, docs, text, width, keep)
    # Keys with the same members say the same, so they become one: near copies share dozens.
    by_key, member = Window.partitionBy("key"), F.xxhash64("set_id", "any_size")
    halves = [F.sum(half).over(by_key) for half in (F.shiftrightunsigned(member, 32), member.bitwiseAND(F.lit(0xFFFFFFFF)))]
    shared = keyed_sets(spark, docs, text, width, percent).withColumn("n", F.count("*").over(by_key)).withColumn("other", F.max("set_id").over(by_key))
    shared = shared.withColumn("one", F.min("set_id").over(by_key)).withColumn("useful", F.max("any_size").over(by_key))
    shared = shared.withColumn("members", F.xxhash64(*halves)).where("one <> other and useful")
    shared = shared.groupBy(F.col("members").alias("key"), "set_id", "any_size").agg(F.sum("n").alias("n"))
    shared = stored(spark, shared, "shared-keys")

    sets = profiles.where("n_shingles > 0").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ["n_shingles", *WORDS_OF_BITS]))
    support = shared.groupBy("set_id").agg(F.sum("n").alias("support"))
    sets = stored(spark, sets.join(support, "set_id"), "sketches")
    member = F.struct("set_id", "n_shingles", *WORDS_OF_BITS)
    members = shared.join(sets, "set_id").select("key", "any_size", "support", member.alias("x"))
    members = members.withColumns({"part": F.col("x.set_id"), "reached": F.lit(False)})
    left = stored(spark, members, "key-members")
    firsts = sets.select("set_id", "doc_id", "n_shingles")
    enough = firsts.count() * WORTHWHILE

    def links(pairs: DataFrame) -> DataFrame:
        return stored(spark, verified(spark, docs, text, width, percent, firsts, pairs), "near-links")

    allowed = could_link("x", "y", similarity)
    found = None
    for _ in range(ROUNDS):
        centre = F.max_by(F.struct("x", "part"), F.struct(~F.col("reached"), "support", "x.set_id"))
        # Keys whose members are all in one component have nothing more to compare.
        centres = left.groupBy("key").agg(centre.alias("centre"), F.min("part").alias("a"), F.max("part").alias("b"))
        centres = stored(spark, centres.where("a <> b").select("key", "centre"), "key-centres")
        centres = centres.select("key", F.col("centre.x").alias("y"), F.col("centre.part").alias("q"))
        new = links(_pairs(left.join(centres, "key").where((F.col("part") != F.col("q")) & allowed)))
        found = found.union(new) if found else new
        part = components(spark, found).select(F.col("id").alias("set_id"), "root")
        left = stored(spark, _without_centres(left, centres, part), "key-members")
        if new.count() <= enough:
            break

    placed = _with_sketches(spark, docs, text, width, firsts, left)
    # Pairs of which at least one is outside the key's largest component, formed from the smaller text.
    smaller = F.struct("x.n_shingles", "x.set_id") < F.struct("y.n_shingles", "y.set_id")
    columns = ["key", F.col("x").alias("y"), F.col("part").alias("q"), F.col("bits").alias("other_bits")]
    inside, outside = (placed.where(f"part {sign} main").select(*columns) for sign in ("=", "<>"))
    near = near_sketches(F.col("bits"), F.col("other_bits"), F.col("x.n_shingles"), F.col("y.n_shingles"), percent)
    near = smaller & (F.col("part") != F.col("q")) & allowed & F.coalesce(near, F.lit(True))
    pairs = placed.where("any_size").join(outside, "key").where(near)
    pairs = pairs.union(placed.where("any_size and part <> main").join(inside, "key").where(near))
    found = found.union(links(_pairs(pairs)))

    part = components(spark, found).select(F.col("id").alias("set_id"), "root")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    ids = profiles.select("doc_id", "n_shingles", "set_id", *keep).join(part, "set_id", "left")
    return stored(spark, ids.select("doc_id", "n_shingles", own.alias("root"), *keep), "near-duplicates")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, text: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, <text>, ...)``.

    ``component_id`` is the smallest doc_id of the row's group (see ``near_groups``), its own
    for a text without shingles.  Repeated doc_ids are separate rows with one result each;
    other columns are ignored.
    """
    ids = near_groups(spark, docs, text, width, percent)
    lowest = ids.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    lowest = stored(spark, lowest, "near-duplicate-groups")
    return ids.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )
