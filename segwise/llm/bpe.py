"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

Encoding a word starts from its bytes and always applies the learned merge of lowest rank,
leftmost first.  In short words, nearly all there are, the next merge is looked for in a plain
list.  In long ones candidate merges wait in a priority queue over a doubly linked list of
symbols; an entry whose symbols have meanwhile been merged away is stale and skipped, so a
word of n bytes costs O(n log n).  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.session import ship_package

#: Words that byte-level BPE never merges across: contractions, letters, digits, other signs, white space.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Where a plain space has white space beside it, pieces between spaces are not independent.
WIDE_SPACE = regex.compile(r" \p{White_Space}|\p{White_Space} | $")
#: Longest words, in bytes, whose merges are looked for in a list.
SHORT_WORD = 48
#: Distinct pieces of text whose ids each Python worker remembers.
REMEMBERED = 1 << 17
VOCABULARY_FILE = "byte_bpe_50k.json"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file (JSON with ``model.vocab`` and ``model.merges``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        back = {letter: byte for byte, letter in letters.items()}
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        self.strings = {i: bytes(back[c] for c in token) for token, i in vocab.items()}
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        # For the list of a short word: rank and merged token in one number, the lowest rank first.
        self.ranked = {pair: rank << 32 | merged for pair, (rank, merged) in self.merges.items()}
        self.names = {i: str(i) for i in self.strings}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.merge = lru_cache(REMEMBERED // 2)(self._merge)
        self.piece = lru_cache(REMEMBERED)(self._piece)

    def _merge(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        data = word.encode("utf-8")
        return self.merge_short(data) if len(data) <= SHORT_WORD else self.merge_long(data)

    def merge_short(self, data: bytes) -> tuple[int, ...]:
        byte_ids, ranked, never = self.byte_ids, self.ranked.get, 1 << 62
        ids = [byte_ids[b] for b in data]
        waiting = [*map(ranked, zip(ids, ids[1:]), repeat(never))]
        while waiting and (first := min(waiting)) != never:
            i = waiting.index(first)
            ids[i] = merged = first & 0xFFFFFFFF
            del ids[i + 1], waiting[i]
            if i:
                waiting[i - 1] = ranked((ids[i - 1], merged), never)
            if i < len(waiting):
                waiting[i] = ranked((merged, ids[i + 1]), never)
        return tuple(ids)

    def merge_long(self, data: bytes) -> tuple[int, ...]:
        ids = [self.byte_ids[b] for b in data]
        n, merges, push, pop = len(ids), self.merges, heapq.heappush, heapq.heappop
        # Waiting merges, lowest rank first, then leftmost: the rank above the left symbol's position.
        bits = n.bit_length()
        last = (1 << bits) - 1
        queue = [merges[pair][0] << bits | i for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        before, after = [*range(-1, n)], [*range(1, n + 1)]
        ids.append(-1)
        while queue:
            first = pop(queue)
            i = first & last
            j = after[i]
            pair = ids[i], ids[j]
            if pair not in merges:
                continue
            rank, merged = merges[pair]
            if rank != first >> bits:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            before[k] = i
            pair = merged, ids[k]
            if pair in merges:
                push(queue, merges[pair][0] << bits | i)
            pair = ids[before[i]], merged
            if pair in merges:
                push(queue, merges[pair][0] << bits | before[i])
        return tuple([i for i in ids if i >= 0])

    def _piece(self, text: str) -> tuple[int, str, bytes]:
        ids = [i for word in WORD.findall(text) for i in self.merge(word)]
        return len(ids), ",".join([self.names[i] for i in ids]), self.decode_bytes(ids)

    def pieces(self, text: str) -> list[tuple[int, str, bytes]]:
        """For each piece of the text in order: its token count, ids joined by commas, and decoded bytes."""
        found = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                found.append((1, str(self.special[part]), part.encode()))
            elif WIDE_SPACE.search(part):
                found += [self.piece(word) for word in WORD.findall(part)]
            elif part:
                first, *others = part.split(" ")
                found += [self.piece(first)] if first else []
                found += [self.piece(" " + word) for word in others]
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids as 32-bit numbers."""
        ids = ",".join([ids for _, ids, _ in self.pieces(text)])
        return np.fromstring(ids, dtype=np.int32, sep=",") if ids else np.empty(0, dtype=np.int32)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.strings[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(2)
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once per Python worker."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, ids array<int>`` of every text (null and empty: no ids), with the columns named in ``keep``."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "") for t in batch.column(1)]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            flat = pa.array(np.concatenate([np.empty(0, dtype=np.int32), *ids]))
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, flat), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", *keep])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("_text"), *keep)
    schema = "doc_id long, ids array<int>" + "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return rows.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, text`` from ``encoded(doc_id, ids)`` (null ids: empty text)."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            texts = [bpe.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode every whole text and return what identifies both results.

    One row per input row: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null counts as empty text,
    which has no tokens; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            counts, ids, texts = [], [], []
            for t in batch.column(1):
                found = bpe.pieces(t.as_py() or "")
                counts.append(sum([p[0] for p in found]))
                ids.append(hashlib.sha256(",".join([p[1] for p in found]).encode()).hexdigest())
                decoded = b"".join([p[2] for p in found]).decode("utf-8", "replace")
                texts.append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(digest, schema)


def token_lengths(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``n_tokens`` of every text, with the columns named in ``keep``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).cast("string").alias("_text"), *keep)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:]) + "n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            counts = [sum([p[0] for p in bpe.pieces(t.as_py() or "")]) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], [*keep, "n_tokens"])

    return rows.mapInArrow(count, schema)
