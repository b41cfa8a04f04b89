"""Alignment of the tokens of two tokenizers, against a plain version."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def documents(spark, texts):
    """Rows with extra columns whose names the operator uses inside."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, code int")


def plain_alignment(texts):
    """All links by comparing the byte ranges of all tokens of a text."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    # Bytes that print stand for themselves, the others for characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    links, rows = Counter(), []
    for text in texts:
        data = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        other = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(second.id_to_piece, b))
        ]
        if not text or b"".join(parts) != data or b"".join(other) != data:
            rows.append(([], [], [], ""))
            continue
        ends, other_ends = np.cumsum([0, *map(len, parts)]), np.cumsum([0, *map(len, other)])
        own = [
            (a[i], b[j]) for i in range(len(a)) for j in range(len(b))
            if ends[i] < other_ends[j + 1] and other_ends[j] < ends[i + 1]
        ]
        cuts = sorted({*ends} & {*other_ends})
        groups = ";".join(
            ",".join(str(t) for t, e in zip(a, ends[1:]) if low < e <= high)
            + "|" + ",".join(str(t) for t, e in zip(b, other_ends[1:]) if low < e <= high)
            for low, high in zip(cuts, cuts[1:])
        )
        links.update(own)
        rows.append((a, b, own, groups))
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    return {
        i: (len(a), len(b), groups.count("|"), len(own), sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (a, b, own, groups) in enumerate(rows)
    }


def test_alignment_matches_all_overlaps(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_ROWS", 5)
    r = random.Random(5)
    alphabet = ["é", "ﬁ", "漢字", "🙂", "\n", "  ", "\x00", "the ", "ing", "<s>", "</s>", "<0x0A>", "<|endoftext|>", "Zürich", "x1", "..."]
    # The mark that stands for a space in pieces can't be told from one, so that text has no tokens.
    texts = [None, "", " ", "a", "▁ marked", "same words", "same words", "x" * 3000]
    texts += ["".join(r.choice(alphabet) for _ in range(r.randrange(1, 40))) for _ in range(60)]
    files = [f"{FOLDER}/{f}" for f in (alignment.VOCABULARY, alignment.PIECES)]
    docs, expected = documents(spark, texts).repartition(3), plain_alignment(texts)
    got = alignment.alignment_digest(docs, *files).collect()
    assert {x.doc_id: tuple(x)[1:] for x in got} == expected
    assert len(got) == len(texts)
    aligned = alignment.align_tokens(docs, *files).collect()
    assert {x.doc_id: (len(x.a_ids), len(x.b_ids), x.steps.count("|"), len(x.steps)) for x in aligned} == {i: e[:4] for i, e in expected.items()}
    nothing = docs.where(F.lit(False))
    assert alignment.alignment_digest(nothing, *files).count() == alignment.align_tokens(nothing, *files).count() == 0


def test_galloping_finds_the_same_places_as_a_scan():
    r = np.random.default_rng(4)
    for n in [1, 2, 3, 50, 700]:
        for m in {1, n // 3 + 1, n}:
            longer = np.cumsum(r.integers(1, 40, n))
            cuts = np.sort(np.append(r.choice(np.arange(1, longer[-1] + 1), m - 1), longer[-1]))
            assert (alignment.gallop(cuts, longer) == [(longer < c).sum() for c in cuts]).all()
