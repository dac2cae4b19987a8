"""Alignments equal those found by comparing all tokens of a text with each other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from clickflow.llm import alignment
from clickflow.llm.alignment import ByteTokens, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(text: str) -> tuple[list[tuple], list[tuple]] | None:
    """(id, from, to) of all tokens of both kinds, or None if they don't give back the text."""
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    alphabet = alignment._byte_alphabet()
    one = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(one.ids, one.tokens, strict=True)]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    found = []
    for tokens in (a, b):
        if b"".join(x for _, x in tokens) != (" " + text).encode():
            return None
        at, placed = 0, []
        for i, x in tokens:
            placed.append((i, at, at + len(x)))
            at += len(x)
        found.append(placed)
    return found[0], found[1]


def expected(rows: list[tuple]) -> Counter:
    links, groups = {}, {}
    for text in {text for _, text in rows if text}:
        found = spans(text)
        if found:
            a, b = found
            links[text] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
            cuts = sorted({x[2] for x in a} & {y[2] for y in b})
            parts = [[[str(i) for i, _, end in side if low < end <= high] for side in found] for low, high in zip([0, *cuts], cuts)]
            groups[text] = len(a), len(b), ";".join("|".join(",".join(ids) for ids in part) for part in parts), len(cuts)
    count = Counter(link for _, text in rows for link in links.get(text, []))
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = Counter()
    for key, text in rows:
        if text not in links:
            want[key, 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        n_a, n_b, written, number = groups[text]
        counts = [(count[x], count[x] == best[x[1]]) for x in links[text]]
        digest = hashlib.sha256(written.encode()).hexdigest()
        want[key, n_a, n_b, number, len(counts), sum(x for _, x in counts), sum(n for n, _ in counts), digest] += 1
    return want


def test_equals_comparing_all_tokens(spark):
    # Made-up texts: other scripts, control characters, blanks, special tokens, and U+2581, which pieces use for blanks.
    texts = ["", None, " ", "a", "  two  blanks\n\n", "l'été naïve 中文字 \x00\x07", "with ▁ mark", "<|endoftext|> <s> <0x41>", "𝔘𝔫𝔦 😀👍🏽"]
    rng = random.Random(5)
    words = ["the", "tokenization", "of", "unbelievable", "straße,", "1234567", "x=y;", "\t", "señor"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)] + ["many copies of this"] * 50
    rows = [*enumerate(texts), (3, "a"), (None, "the the"), (None, "the the")]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, salt int, digest string")
    found = align_tokens(docs, BYTES, PIECES)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(tuple(row) for row in found.select(names).collect()) == expected(rows)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []


def test_very_long_runs_of_blanks():
    tokens = ByteTokens(BYTES).encode(" " * 1_200_000 + "x")
    assert len(tokens) > 0 and tokens[-1] == ByteTokens(BYTES).encode(" x")[-1]
