"""Token alignment against whole texts encoded in one go and a comparison of all token ends."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import token_alignment as alignment


def test_intervals_are_cut_at_all_common_ends():
    rng = random.Random(3)
    for most in (5, 40, 400):
        for _ in range(300):
            a, b, firsts, lasts, want, at = [], [], [], [], [], 0
            for _ in range(rng.randint(1, 5)):
                size = rng.randint(1, most)
                own, other = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab")
                firsts.append(len(a))
                want += [len(a) + i for i, end in enumerate(own[:-1]) if end in other]
                a, b, at = a + [at + x for x in own], b + [at + x for x in other], at + size
                lasts.append(len(a) - 1)
            assert alignment.common_ends(*map(np.array, (a, b, firsts, lasts))).tolist() == want


def test_links_of_long_groups_are_counted(monkeypatch):
    rng = np.random.default_rng(2)
    a, b, cuts = rng.integers(0, 9, 60), rng.integers(0, 9, 60), np.array([0, 5, 6, 40, 60])

    def counted():
        out = Counter()
        for group, pair, n in zip(*map(np.ndarray.tolist, alignment._links(a, b, cuts, cuts))):
            out[group, pair] += n
        return out

    one_by_one = counted()
    monkeypatch.setattr(alignment, "COMPARED", 30)
    assert counted() == one_by_one and one_by_one.total() == 25 + 1 + 34 * 34 + 400


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text(text, files):
    """Groups of token ids of one text, or none; both tokenizers see the whole text."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    b = second.encode(text or "")
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b))]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    encoded = first.encode(f" {text}", add_special_tokens=False)
    byte_of = {c: bytes([i]) for i, c in enumerate_bytes()}
    a_bytes = [b"".join(byte_of[c] for c in token) for token in encoded.tokens]
    assert b"".join(a_bytes) == f" {text}".encode()
    groups, i, j, x, y = [], 0, 0, 0, 0
    now = ([], [])
    while i < len(encoded.ids) or j < len(b):
        if x <= y:
            now[0].append(encoded.ids[i])
            x, i = x + len(a_bytes[i]), i + 1
        else:
            now[1].append(b[j])
            y, j = y + len(b_bytes[j]), j + 1
        if x == y:
            groups.append(now)
            now = ([], [])
    return groups


def enumerate_bytes():
    """Each byte with the character that byte-level vocabularies write for it."""
    extra = 0
    for byte in range(256):
        if chr(byte).isprintable() and not chr(byte).isspace():
            yield byte, chr(byte)
        else:
            yield byte, chr(256 + extra)
            extra += 1


TEXTS = [
    "The unbelievable cat sat on the mat. The cat!", " two  spaces\n\n and\ttabs  ", None, "", " ", "   ", "\n", "Straße über Köln, été 日本語のテキスト です", "</s> <|endoftext|><s>[INST] <0x0A>",
    "a▁b", "x y 　z é", "👩‍👩‍👧 emoji 💬💬", "don't it's WE'LL 12345 1,234.50", "The unbelievable cat sat on the mat. The cat!", "the " * 50 + "end", "\x00 zero", "ends with one ",
]


def test_documents_match_whole_texts(spark, files):
    rows = [(None if i == 3 else i % 12, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    every = [whole_text(text, files) for text in TEXTS]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in every]
    count = Counter(pair for linked in links for pair in linked)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for (doc_id, *_), groups, linked in zip(rows, every, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for pair, n in linked.items() if count[pair] == most[pair[0]])
        sums = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(linked.values())
        want.append((doc_id or 0, *sums, text, best, sum(n * count[pair] for pair, n in linked.items())))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    got = alignment.with_link_support(alignment.token_alignment(docs, *files)).select("doc_id", *columns).collect()
    assert sorted((r.doc_id or 0, *r[1:]) for r in got) == sorted(want)
    assert sum(w[1] > 0 for w in want) > 9
    assert alignment.with_link_support(alignment.token_alignment(docs.limit(0), *files)).count() == 0
