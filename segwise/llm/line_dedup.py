"""Line deduplication that can be extended by new documents and taken back for deleted ones.

An exact table counts, for every line, the documents that have it.  Lines are spread over
shards by their hash, and an owner task per shard keeps a cuckoo filter of the lines that
enough documents share.  When documents come or go, only lines whose count crosses that limit
enter or leave their filter, so deleting documents brings back the lines they had made
frequent.  Owner tasks also test all other lines of their shard against the filter and list the
few that it takes for members by mistake; a look at the filters alone is then exact.

Cleaning reads each document once and needs no shuffle as long as the filters are small enough
to be sent to every task.  Beyond that size, the documents' lines are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.columns import unused
from segwise.llm.cuckoo import CuckooFilter, FilterShards
from segwise.session import ship_package, stored

#: Different lines per shard, about, and lines counted in a task before it reports them.
SHARD_LINES, COUNTED_TOGETHER = 1 << 14, 1 << 18
#: Bytes of filters that may be sent to every task.
BROADCAST_BYTES = 64 << 20
CLEANED = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """What is known of all lines: exact counts, and filters of the frequent ones.

    ``counts(high, low, documents)``: a line's hash in two halves, and how many documents have it.
    ``filters(shard, cells, mistaken)``: one row for each of ``2 ** bits`` shards with any lines.
    """

    counts: DataFrame
    filters: DataFrame
    bits: int
    frequent: int
    fewest_chars: int


def line_digests(text: str | None, fewest_chars: int = 1) -> list[bytes | None]:
    """A 128-bit hash for each line of a text; None for lines that are too short to count.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased.
    """
    keys = [line.strip().lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    size = len if fewest_chars <= 1 else lambda key: len(key.decode("utf-8", "surrogatepass"))
    return [xxhash.xxh3_128_digest(key) if size(key) >= fewest_chars else None for key in keys]


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def count_lines(docs: DataFrame, text: str, fewest_chars: int) -> DataFrame:
    """``high, low, n``: how many rows of ``docs`` have each line, added up within tasks first."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def report() -> pa.RecordBatch:
            halves = _halves(list(held)).view(np.int64)
            return pa.RecordBatch.from_arrays([*map(pa.array, halves.T.copy()), pa.array(list(held.values()), pa.int64())], ["high", "low", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.update(set(line_digests(value.as_py(), fewest_chars)) - {None})
                if len(held) >= COUNTED_TOGETHER:
                    yield report()
                    held.clear()
        if held:
            yield report()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "high long, low long, n long")
    return counted.groupBy("high", "low").agg(F.sum("n").alias("n"))


def _shard(bits: int) -> Column:
    return (F.shiftrightunsigned("high", 64 - bits) if bits else F.lit(0)).cast("int")


def own_shard(lines: pd.DataFrame, known: pd.DataFrame, frequent: int) -> pd.DataFrame:
    """The filter of one shard after its lines' counts went from ``before`` to ``documents``.

    ``known`` is the filter so far, if there is one: it takes in and gives up only the lines that
    crossed the limit.  A filter that is missing or full is built from all frequent lines.
    """
    keys = lines[["high", "low"]].to_numpy().view(np.uint64)
    was, now = (lines["before"] >= frequent).to_numpy(), (lines["documents"] >= frequent).to_numpy()
    own, fits = None, False
    if len(known):
        own = CuckooFilter.from_bytes(known["cells"].iloc[0])
        for high, low in keys[was & ~now].tolist():
            own.remove(high, low)
        fits = all(own.insert(high, low) for high, low in keys[now & ~was].tolist())
    room = int(now.sum())
    while not fits:
        own = CuckooFilter.for_keys(room)
        fits = all(own.insert(high, low) for high, low in keys[now].tolist())
        room = 2 * room + 1
    others = keys[~now]
    mistaken = others[FilterShards(0, {0: own.to_bytes()}).contains(others)]
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "cells": [own.to_bytes()], "mistaken": [mistaken.tobytes()]})


def _changed(index: LineIndex, docs: DataFrame, text: str, sign: int) -> LineIndex:
    spark, frequent = docs.sparkSession, index.frequent
    change = count_lines(docs, text, index.fewest_chars).select("high", "low", F.lit(0).cast("long").alias("before"), (sign * F.col("n")).alias("n"))
    rows = index.counts.select("high", "low", F.col("documents").alias("before"), F.lit(0).cast("long").alias("n")).union(change)
    rows = rows.groupBy("high", "low").agg(F.sum("before").alias("before"), F.sum("n").alias("n"))
    rows = stored(spark, rows.select("high", "low", "before", F.greatest(F.col("before") + F.col("n"), F.lit(0)).alias("documents")), "line-counts")
    bits = (rows.count() // SHARD_LINES).bit_length()

    known = index.filters if bits == index.bits else index.filters.limit(0)
    owners = rows.withColumn("shard", _shard(bits)).groupBy("shard").cogroup(known.groupBy("shard"))
    own = lambda lines, filters: own_shard(lines, filters, frequent) if len(lines) else filters.iloc[:0]
    filters = stored(spark, owners.applyInPandas(own, "shard int, cells binary, mistaken binary"), "line-filters")
    return LineIndex(rows.where("documents > 0").select("high", "low", "documents"), filters, bits, frequent, index.fewest_chars)


def index_lines(docs: DataFrame, text: str = "text", frequent: int = 10, fewest_chars: int = 1) -> LineIndex:
    """The index over ``docs(<text>, ...)``: lines are frequent from ``frequent`` documents on.

    Lines of fewer than ``fewest_chars`` characters (without white space at their ends) never count.
    """
    spark = docs.sparkSession
    counts = spark.createDataFrame([], "high long, low long, documents long")
    filters = spark.createDataFrame([], "shard int, cells binary, mistaken binary")
    return _changed(LineIndex(counts, filters, 0, frequent, fewest_chars), docs, text, 1)


def add_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index after these documents were added."""
    return _changed(index, docs, text, 1)


def remove_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index after these documents, which it must hold, were deleted."""
    return _changed(index, docs, text, -1)


def _without(text: str | None, digests: list[bytes | None], dropped: set[bytes]) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    kept = [line for line, digest in zip(lines, digests) if digest not in dropped]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_frequent_lines(docs: DataFrame, index: LineIndex, text: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with the frequent lines of the index taken out of every text.

    All columns stay; ``n_lines`` (before) and ``n_dropped`` are added and replace columns of
    these names.  The other lines stay as they are, joined by line feeds.  A null text counts as
    one empty line and becomes an empty text; so does a text that loses all its lines.
    """
    spark, fewest = docs.sparkSession, index.fewest_chars
    ship_package(spark)
    size = index.filters.agg(F.sum(F.octet_length("cells") + F.octet_length("mistaken"))).first()[0] or 0
    source, (clean,) = F.col(text).cast("string"), unused(docs, "clean")
    if size <= broadcast_bytes:
        rows = index.filters.toArrow().to_pydict()
        shards = FilterShards(index.bits, dict(zip(rows["shard"], rows["cells"])), b"".join(rows["mistaken"]))
        shared = spark.sparkContext.broadcast(shards)

        @F.pandas_udf(CLEANED)
        def look_up(texts: pd.Series) -> pd.DataFrame:
            found = []
            for value in texts:
                digests = line_digests(value, fewest)
                known = [d for d in digests if d]
                hits = shared.value.contains(_halves(known)) if known else []
                found.append(_without(value, digests, {d for d, hit in zip(known, hits) if hit}))
            return pd.DataFrame(found, columns=["text", "n_lines", "n_dropped"])

        cleaned = docs.withColumn(clean, look_up(source))
    else:
        cleaned = _joined(docs, index, source, clean)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    kept = [F.col(f"{clean}.text").alias(c) if c == text else F.col(f"`{c}`") for c in names]
    return cleaned.select(*kept, f"{clean}.n_lines", f"{clean}.n_dropped")


def _joined(docs: DataFrame, index: LineIndex, source: Column, clean: str) -> DataFrame:
    """``docs`` with the column ``clean``, by a join of all lines with the frequent ones of the table.

    Texts are told apart by hashes, so copies look their lines up once.
    """
    fewest, (x, y, dropped) = index.fewest_chars, unused(docs, "x", "y", "dropped")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [list(set(line_digests(t.as_py(), fewest)) - {None}) for t in batch.column(2)]
            sizes = [len(own) for own in digests]
            halves = _halves([d for own in digests for d in own]).view(np.int64)
            ids = [pa.array(np.repeat(batch.column(i).to_numpy(), sizes)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, halves.T.copy())], [x, y, "high", "low"])

    @F.pandas_udf(CLEANED)
    def take_out(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        found = []
        for value, halves in zip(texts, lists):
            data = b"" if halves is None else np.asarray(halves, dtype=np.int64).tobytes()
            found.append(_without(value, line_digests(value, fewest), {data[i : i + 16] for i in range(0, len(data), 16)}))
        return pd.DataFrame(found, columns=["text", "n_lines", "n_dropped"])

    body = F.coalesce(source, F.lit(""))
    ids = [F.xxhash64(body).alias(x), F.xxhash64(F.lit(1), body).alias(y)]
    found = docs.select(*ids, body).mapInArrow(lines, f"{x} long, {y} long, high long, low long").distinct()
    found = found.join(index.counts.where(F.col("documents") >= index.frequent), ["high", "low"])
    found = found.groupBy(x, y).agg(F.flatten(F.collect_list(F.array("high", "low"))).alias(dropped))
    return docs.select("*", *ids).join(found, [x, y], "left").withColumn(clean, take_out(source, F.col(dropped)))
