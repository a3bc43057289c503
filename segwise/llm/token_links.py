"""Cross-tokenizer alignment: which tokens of one vocabulary stand for which of another.

Both tokenizers cut the same bytes into tokens.  Where a token of each ends at the same byte,
the text can be cut for both.  Such cuts are found by divide and conquer: near the middle of an
interval a bisection looks for an end that both have, and both halves are treated alike; an
interval without a further common end is a group, whose tokens are linked with each other.

Both tokenizers start a new token at a space between two words, so words are aligned by
themselves, each different one once, and texts are put together from their words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.bpe import byte_letters
from segwise.session import ship_package, stored

#: Spaces that both tokenizers take into the token after them, whatever stands around.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Aligned words that a worker remembers, characters aligned together, and the longest word for the fast encoder.
REMEMBERED, TOGETHER, LONG_WORD = 1 << 17, 1 << 20, 100_000
#: Pairs of a group that are written out one by one; larger groups are counted by distinct tokens.
SMALL_GROUP = 64
PIECES_FILE = "piece_bpe_32k.model"
#: Most pairs whose counts are sent to every task.
FREQUENT_PAIRS = 1 << 20


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` has too, found by divide and conquer.

    Both are ascending and end with the same value.  All intervals of one depth are treated
    together: each tries its middle and then ever more distant places until one is common.
    """
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle, cut, waiting, step = (low + high) // 2, np.full(len(low), -1), np.arange(len(low)), 0
        while len(waiting):
            away = (step + 1) // 2
            at = middle[waiting] + (away if step % 2 else -away)
            inside = (at >= low[waiting]) & (at < high[waiting])
            value = a[np.where(inside, at, 0)]
            hit = inside & (b[np.searchsorted(b, value)] == value)
            cut[waiting[hit]] = at[hit]
            over = (middle[waiting] - away < low[waiting]) & (middle[waiting] + away >= high[waiting])
            waiting, step = waiting[~hit & ~over], step + 1
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and have ``size`` members, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Aligner:
    """Aligned words of a byte-level BPE tokenizer file (A) and a SentencePiece model (B), given as bytes."""

    def __init__(self, bpe: bytes, pieces: bytes):
        spec, back = json.loads(bpe), {letter: byte for byte, letter in byte_letters().items()}
        special = {t["id"] for t in spec.get("added_tokens") or []}
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.file, self.careful = bpe, None
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.separate = not any("▁" in p.lstrip("▁") for p in names)
        self.size_a, self.size_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.written = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(names))) for sign in ",|;\n"]
        self.number: dict[str, int] = {}
        self.texts: list[str] = []
        self.uses = np.zeros(0, dtype=np.int64)
        #: Per word: whether both tokenizers keep its bytes, tokens of A and B, groups, links, first link and number of different ones.
        self.facts = np.zeros((0, 7), dtype=np.int64)
        self.pairs, self.times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def forget(self) -> None:
        """Let go of the less used half of the words, or of more where many are used equally often."""
        kept = np.flatnonzero(self.uses > np.median(self.uses))
        words = list(self.number)
        self.number = {words[i]: n for n, i in enumerate(kept)}
        self.texts = [self.texts[i] for i in kept]
        self.facts, self.uses = self.facts[kept], self.uses[kept] // 2
        at = _ranges(self.facts[:, 5], self.facts[:, 6])
        self.pairs, self.times = self.pairs[at], self.times[at]
        self.facts[:, 5] = np.cumsum(self.facts[:, 6]) - self.facts[:, 6]

    def words(self, text: str) -> list[str]:
        """Parts of the text that can be aligned by themselves, each with the space before it left out."""
        return (BETWEEN_WORDS.split(text) if self.separate else [text]) if text else []

    def _encode(self, word: str) -> list[int]:
        if len(word) < LONG_WORD:
            return self.a.encode_ordinary(" " + word)
        if self.careful is None:
            self.careful = tokenizers.Tokenizer.from_str(self.file.decode())
            self.careful.encode_special_tokens = True
        return self.careful.encode(" " + word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        a, b = [self._encode(w) for w in words], self.b.encode(words, num_threads=1)
        part_a, part_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        same = np.zeros(len(words), dtype=bool)
        for i, word in enumerate(words):
            whole = (" " + word).encode("utf-8", "surrogatepass")
            same[i] = b"".join(map(part_a, a[i])) == whole == b"".join(map(part_b, b[i]))
        facts, texts = np.zeros((len(words), 7), dtype=np.int64), [""] * len(words)
        good = np.flatnonzero(same)
        if len(good):
            own, groups, pairs, times = self._align([a[i] for i in good], [b[i] for i in good])
            own[:, 5] += len(self.pairs)
            facts[good] = own
            for i, text in zip(good, groups):
                texts[i] = text
            self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.number |= {word: len(self.texts) + i for i, word in enumerate(words)}
        self.texts += texts
        self.facts = np.concatenate([self.facts, facts])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), dtype=np.int64)])

    def _align(self, a: list[list[int]], b: list[list[int]]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a = common_ends(ends_a, ends_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        first_a, first_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
        in_a, in_b = last_a + 1 - first_a, last_b + 1 - first_b
        word = np.repeat(np.arange(len(n_a)), n_a)[last_a]

        # The groups as text: each token with the sign that follows it, groups one after the other.
        follows_a, follows_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        follows_a[last_a], follows_b[last_b], follows_b[np.cumsum(n_b) - 1] = 1, 2, 3
        signs = np.empty(len(a) + len(b), dtype=np.int64)
        signs[np.arange(len(a)) + np.repeat(first_b, in_a)] = a * 4 + follows_a
        signs[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = b * 4 + follows_b
        texts = "".join(map(self.written.__getitem__, signs.tolist())).split("\n")[:-1]

        links, wide = in_a * in_b, len(self.bytes_b)
        small = np.flatnonzero(links <= SMALL_GROUP)
        n, nth = links[small], _ranges(np.zeros(len(small), dtype=np.int64), links[small])
        each = np.repeat(small, n)
        pairs = [a[first_a[each] + nth // in_b[each]] * wide + b[first_b[each] + nth % in_b[each]]]
        times, owner = [np.ones(len(each), dtype=np.int64)], [word[each]]
        for g in np.flatnonzero(links > SMALL_GROUP):
            x, often_x = np.unique(a[first_a[g] : last_a[g] + 1], return_counts=True)
            y, often_y = np.unique(b[first_b[g] : last_b[g] + 1], return_counts=True)
            pairs.append((x[:, None] * wide + y).ravel())
            times.append((often_x[:, None] * often_y).ravel())
            owner.append(np.full(len(x) * len(y), word[g]))
        owner = np.concatenate(owner)
        order, count = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=len(n_a))
        total = np.bincount(word, links, len(n_a)).astype(np.int64)
        facts = np.stack([np.ones(len(n_a)), n_a, n_b, np.bincount(word, minlength=len(n_a)), total, np.cumsum(count) - count, count], axis=1)
        return facts.astype(np.int64), texts, np.concatenate(pairs)[order], np.concatenate(times)[order]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its tokens of A and B, groups and links, and the groups written out.

        Then come all texts' different pairs, as ids of A * the size of B's vocabulary + ids of
        B: how many each text has, the pairs in order, and how often each occurs.  A text that is
        empty, or whose bytes a tokenizer changes, has no tokens.
        """
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [self.words(t or "") for t in texts]
        words, ends = list(chain.from_iterable(split)), np.cumsum([0, *map(len, split)])
        if new := set(words).difference(self.number):
            self.learn(list(new))
        word = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        self.uses += np.bincount(word, minlength=len(self.uses))
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        bad = np.bincount(text[self.facts[word, 0] == 0], minlength=len(texts)) > 0
        parts = list(map(self.texts.__getitem__, word.tolist()))
        groups = ["" if b else ";".join(parts[i:j]) for b, i, j in zip(bad, ends.tolist(), ends[1:].tolist())]
        word, text = word[~bad[text]], text[~bad[text]]
        numbers = np.stack([np.bincount(text, self.facts[word, k], len(texts)).astype(np.int64) for k in (1, 2, 3, 4)])

        size, all_pairs = self.facts[word, 6], len(self.bytes_a) * len(self.bytes_b)
        at = _ranges(self.facts[word, 5], size)
        found = np.repeat(text, size) * all_pairs + self.pairs[at]
        order = np.argsort(found)
        found = found[order]
        start = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else order
        times = np.add.reduceat(self.times[at][order], start) if len(found) else order
        return numbers, groups, np.bincount(found[start] // all_pairs, minlength=len(texts)), found[start] % all_pairs, times


def _aligner(bpe: bytes, pieces: bytes, known: dict = {}) -> Aligner:
    """The aligner of two files, made once per Python worker."""
    key = hashlib.sha256(bpe + pieces).digest()
    if key not in known:
        known.clear()
        known[key] = Aligner(bpe, pieces)
    return known[key]


def _together(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of up to about ``TOGETHER`` characters, with the place of their first one."""
    run, size, start = [], 0, 0
    for i, value in enumerate(texts):
        run.append(value.as_py())
        size += len(run[-1] or "")
        if size >= TOGETHER or i + 1 == len(texts):
            yield start, run
            run, size, start = [], 0, i + 1


def align_texts(docs: DataFrame, bpe_file: str, pieces_file: str, text: str = "text", written: bool = False) -> DataFrame:
    """How both tokenizers cut each whole text of ``docs(doc_id, <text>, ...)``, one row per row.

    ``n_a, n_b`` (tokens), ``n_groups, n_links``, ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``, with ``written`` also that text as ``groups``, and the different pairs
    of linked ids as ``a, b`` and how often each occurs as ``times``.  Text A is a space and the
    text; B's tokenizer adds that space itself.  A text that is null or empty, or whose bytes a
    tokenizer does not keep, has no tokens: zeros and an empty ``groups_sha256``.  The files are
    read here and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(bpe_file, "rb") as a, open(pieces_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *["groups"] * written, "a", "b", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for start, texts in _together(batch.column(1)):
                numbers, groups, sizes, pairs, times = aligner.align(texts)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                ends, wide = pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), len(aligner.bytes_b)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs // wide, pairs % wide, times)]
                columns = [batch.column(0).slice(start, len(texts)), *map(pa.array, numbers), pa.array(digests), *[pa.array(groups)] * written, *lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = dict.fromkeys(names[1:5], "long") | dict.fromkeys(["groups_sha256", "groups"], "string") | dict.fromkeys(["a", "b", "times"], "array<int>")
    schema = ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names)
    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how many texts link each pair of ids, and whether no other b has more with this a."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (column.flatten().to_numpy().astype(np.int64) for column in batch.columns)
            pairs, n = np.unique(a << 32 | b, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(n)], ["a", "b", "n"])

    counted = aligned.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counted = stored(aligned.sparkSession, counted, "pair-counts")
    most = counted.groupBy("a").agg(F.max("n").alias("most"))
    return counted.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def link_tokens(docs: DataFrame, bpe_file: str, pieces_file: str, text: str = "text", frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How well each text's token links agree with those of all texts, one row per row of ``docs``.

    The numbers and digest of ``align_texts``, and over all links of the text: ``count_sum``, the
    sum of the numbers of texts that link the same pair of ids, and ``n_best``, the links whose
    pair is the most common one (ties included) of its A id.  The counts of the most common
    pairs, at most ``frequent``, are sent to every task; only the others are joined.
    """
    spark = docs.sparkSession
    aligned = align_texts(docs, bpe_file, pieces_file, text).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(spark, aligned, "aligned-texts")
    counts = stored(spark, pair_counts(aligned), "pair-counts")

    # The counts from a power of two on, so that few enough pairs have them.
    least, held = 62, 0
    for power, pairs in sorted(counts.groupBy(F.floor(F.log2("n"))).count().collect(), reverse=True):
        held += pairs
        if held > frequent:
            break
        least = power
    table = counts.where(F.col("n") >= 2**least).toArrow()
    key = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
    order = np.argsort(key)
    shared = spark.sparkContext.broadcast((key[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            a, b, times = (column.flatten().to_numpy().astype(np.int64) for column in batch.columns[1:])
            row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(keys, a << 32 | b), max(len(keys) - 1, 0))
            known = keys[at] == (a << 32 | b) if len(keys) else np.zeros(len(a), dtype=bool)
            total, most = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            np.add.at(total, row[known], times[known] * n[at[known]])
            np.add.at(most, row[known], times[known] * best[at[known]])
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(batch)))), pa.int32())
            others = pa.StructArray.from_arrays([pa.array(x[~known]) for x in (a, b, times)], ["a", "b", "times"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), pa.array(most), pa.ListArray.from_arrays(ends, others)], ["row", "total", "most", "others"])

    sums = aligned.select("row", "a", "b", "times").mapInArrow(add_up, "row long, total long, most long, others array<struct<a:long,b:long,times:long>>")
    sums = stored(spark, sums, "link-sums")
    rare = sums.select("row", F.explode("others").alias("o")).select("row", F.col("o.a").cast("int").alias("a"), F.col("o.b").cast("int").alias("b"), "o.times")
    rare = rare.join(counts, ["a", "b"]).select("row", (F.col("times") * F.col("n")).alias("total"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("most"))
    sums = sums.select("row", "total", "most").union(rare).groupBy("row").agg(F.sum("most").alias("n_best"), F.sum("total").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
