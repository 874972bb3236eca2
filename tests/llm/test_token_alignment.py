"""Token alignment against one that compares all byte ranges."""

import collections
import hashlib

import pytest
from samples import documents, odd_texts, words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roamlens.llm import token_alignment
from roamlens.llm.bpe import tokenizer_path

FILES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def ranges(tokens):
    at, found = 0, []
    for number, token in tokens:
        found.append((number, at, at + len(token)))
        at += len(token)
    return found


def plain_alignment(texts):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    visible = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]  # these bytes stand for themselves
    characters = {chr(x): x for x in visible}
    characters |= {chr(256 + n): x for n, x in enumerate(sorted({*range(256)} - {*visible}))}
    found = []
    for text in texts:
        a = b = []
        if text:
            a = [(x, bytes(characters[c] for c in first.id_to_token(x))) for x in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(x, bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode())
                 for x in second.encode(text)]
            if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
                a = b = []
        a, b = ranges(a), ranges(b)
        links = [(x, y) for x, start, end in a for y, begin, stop in b if start < stop and begin < end]
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(x) for x, start, end in side if low <= start and end <= high) for side in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        found.append((len(a), len(b), len(groups), links, digest))
    docs = collections.Counter(x for *_, links, _ in found for x in set(links))
    best = collections.Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links), digest)
        for n_a, n_b, n_groups, links, digest in found
    ], docs


@pytest.mark.parametrize("shared", [500_000, 20])
def test_alignment_of_odd_texts(spark, monkeypatch, shared):
    # With 20 shared pairs nearly all counts are joined by a shuffle.
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    texts = [x if x is None else x[:3000] for x in odd_texts()]
    texts += ["a▁b", "<s> </s> <unk> <0x41>", "\x00\x01", " two  spaces ", "  ", "﻿x", "é ﬁ"] + [" ".join(words(n, 30)) for n in range(20)]
    found = token_alignment.align_documents(spark, documents(spark, texts), *FILES)
    want, docs = plain_alignment(texts)
    assert [tuple(r)[1:] for r in found.documents.orderBy("doc_id").collect()] == want
    assert {(r.a, r.b): r.n_docs for r in found.pairs.collect()} == docs


def test_no_documents(spark):
    found = token_alignment.align_documents(spark, documents(spark, []), *FILES)
    assert found.documents.count() == found.pairs.count() == 0
