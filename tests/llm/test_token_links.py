"""Token alignment against both tokenizers' own results and all pairs of every group."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from segwise.llm import token_links
from segwise.llm.bpe import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "  a  b ", "The quick brown fox, isn't it?", "the THE the", "<|endoftext|> and <s> </s><unk>", "日本語のテキスト 😀😀 naïve café",
    "tab\there\nand\r\n  there", "a▁b", "x\x00y \x1c z", "½ ﬁ ① Å é", "supercalifragilistic " * 40, "a" * 3000, "1234567890" * 30, "the end\n",
    "no break 　wide", "ждать ждать", "กินข้าว" * 9, "THE quick-brown_fox" * 5,
]


def by_hand(texts):
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    back = {letter: byte for byte, letter in byte_letters().items()}
    found = []
    for text in texts:
        x = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        y = [(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in x) != whole or b"".join(t for _, t in y) != whole:
            found.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (x, y)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for (i, _), end in zip((x, y)[side], ends[side]):
                groups[next(c for c in cuts if c >= end)][side].append(i)
        found.append([groups[c] for c in cuts])
    return found


@pytest.mark.parametrize("frequent", [token_links.FREQUENT_PAIRS, 5, 0])
def test_links_equal_all_pairs_of_every_group(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_links, "SMALL_GROUP", 2)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in token_links.link_tokens(docs, *FILES, frequent=frequent).collect()}
    groups = by_hand(TEXTS)
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    assert sum(map(bool, groups)) > 12 and len(got) == len(TEXTS)
    for i, (g, own) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values())), TEXTS[i]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")
        assert r.count_sum == sum(n * count[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if count[p] == most[p[0]])


def test_forgetting_words_does_not_change_results(monkeypatch):
    with open(FILES[0], "rb") as a, open(FILES[1], "rb") as b:
        aligner = token_links.Aligner(a.read(), b.read())
    first = aligner.align(TEXTS)
    monkeypatch.setattr(token_links, "REMEMBERED", 10)
    for _ in range(3):
        aligner.align(["the quick the lazy the", "ждать café"])
        assert len(aligner.number) < 60
        for x, y in zip(first, aligner.align(TEXTS)):
            assert list(map(str, x)) == list(map(str, y))


def test_common_ends_of_random_sequences():
    rng = np.random.default_rng(4)
    for share in (0.02, 0.3, 0.9):
        for _ in range(30):
            a, b = (np.append(np.flatnonzero(rng.random(300) < share), 300) for _ in "ab")
            assert a[token_links.common_ends(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_very_long_words_empty_tables_and_written_groups(spark, monkeypatch):
    monkeypatch.setattr(token_links, "LONG_WORD", 20)
    docs = spark.createDataFrame([(1, "ab" * 5000), (1, "Hello, world"), (None, " " * 3000)], "doc_id long, text string")
    rows = token_links.align_texts(docs, *FILES, written=True).collect()
    assert [r.groups.count(";") + 1 for r in rows] == [r.n_groups for r in rows]
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in rows)
    assert token_links.link_tokens(docs.limit(0), *FILES).count() == 0
