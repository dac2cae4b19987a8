"""How two tokenizers cut the same texts, and which of their tokens correspond.

A text that occurs many times is encoded and aligned once, with its number of copies as the weight of its
token pairs. How often a pair is linked in the whole corpus is then told to buckets of texts, each of
which asks for its own distinct pairs, so that no link leaves its text and no table of pairs has to fit
in one place.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.buckets import bucket_count
from clickflow.llm.maptexts import map_texts
from clickflow.llm.stored import stored

# Where the byte-level tokenizer cuts texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The splitter for ordinary texts can't go back over a million blanks; longer texts use a slower one.
LONG_TEXT = 500_000
BUCKET_BYTES = 16 << 20
# Measures of a text with many copies are joined in so many parts.
SALTS = 64


def _byte_alphabet() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Byte-level BPE from a ``tokenizers`` file; special tokens written out in a text are plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A SentencePiece model and the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, self.model.id_to_piece(list(ids)), strict=True)
        ]
        self.sizes = np.array([len(b) for b in self.bytes])


@cache
def _tokenizers(bytes_path: str, pieces_path: str) -> tuple[ByteTokens, PieceTokens, list[bytes]]:
    """Both tokenizers, and all ids in decimal followed by a comma, then by a bar, then by a semicolon."""
    one, two = ByteTokens(bytes_path), PieceTokens(pieces_path)
    number = max(len(one.sizes), len(two.sizes))
    return one, two, [b"%d%c" % (i, mark) for mark in b",|;" for i in range(number)]


def align(texts: list[str], bytes_path: str, pieces_path: str) -> dict[str, pa.Array]:
    """Tokens, groups and links of each text; see ``align_tokens``. ``links`` counts each linked pair of ids."""
    one, two, names = _tokenizers(bytes_path, pieces_path)
    b_lists = two.model.encode(texts, num_threads=1)
    spaced = [" " + t for t in texts]
    same = [bool(t) and b"".join(map(two.bytes.__getitem__, b)) == s.encode() for t, s, b in zip(texts, spaced, b_lists, strict=True)]
    none = np.zeros(0, np.int64)
    a_lists = [one.encode(s) if ok else none for s, ok in zip(spaced, same, strict=True)]
    b_lists = [np.array(b, np.int64) if ok else none for b, ok in zip(b_lists, same, strict=True)]
    n_a, n_b = (np.array([len(x) for x in lists], np.int64) for lists in (a_lists, b_lists))
    a, b = np.concatenate([none, *a_lists]), np.concatenate([none, *b_lists])

    # Texts lie end to end. Between two neighbouring token ends, of either kind, lies one link.
    a_ends, b_ends = np.cumsum(one.sizes[a]), np.cumsum(two.sizes[b])
    marks = np.zeros(a_ends[-1] + 1 if len(a) else 0, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    marks = marks[marks > 0]
    ends_a, ends_b, ends_both = marks & 1, marks >> 1, marks == 3
    upto_a, upto_b, upto_both = (np.cumsum(x, dtype=np.int64) for x in (ends_a, ends_b, ends_both))
    link_a, link_b = upto_a - ends_a, upto_b - ends_b
    rows = np.repeat(np.arange(len(texts)), n_a)[link_a]

    # Groups in writing: their A ids, then their B ids, each followed by the mark that comes next.
    group = upto_both - ends_both
    group_a, group_b = group[ends_a == 1], group[ends_b == 1]
    last_a, last_b = upto_a[ends_both], upto_b[ends_both]
    written = np.zeros(len(a) + len(b), np.int64)
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a - 1], mark_b[last_b - 1] = 1, 2
    span = len(names) // 3
    written[np.arange(len(a)) + np.concatenate([[0], last_b])[group_a]] = a + mark_a * span
    written[np.arange(len(b)) + last_a[group_b]] = b + mark_b * span
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    digests = [
        hashlib.sha256(b"".join(map(names.__getitem__, written[x:y].tolist()))[:-1]).hexdigest() if y > x else ""
        for x, y in zip(edges[:-1], edges[1:], strict=True)
    ]

    pairs = a[link_a] * len(two.sizes) + b[link_b]
    width = len(one.sizes) * len(two.sizes)
    keys, times = np.unique(rows * width + pairs, return_counts=True)
    links = pa.StructArray.from_arrays([pa.array(keys % width), pa.array(times)], ["pair", "n"])
    first = np.searchsorted(keys, np.arange(len(texts) + 1) * width).astype(np.int32)
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(rows[ends_both], minlength=len(texts))),
        "n_links": pa.array(np.bincount(rows, minlength=len(texts))),
        "groups_sha256": pa.array(digests, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(first), links),
    }


def _rate(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Sums up what is known of the pairs of each text in a bucket."""
    known = known.sort_by("pair")
    links = texts["links"].combine_chunks()
    links = pa.concat_arrays(links.chunks) if isinstance(links, pa.ChunkedArray) else links
    flat = links.flatten()
    at = np.searchsorted(known["pair"].to_numpy(), flat.field("pair").to_numpy())
    n = flat.field("n").to_numpy()
    edges = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    found = texts.drop_columns(["bucket", "links"])
    for name, value in (("n_best", known["best"].to_numpy().astype(np.int64)), ("count_sum", known["total"].to_numpy())):
        sums = np.concatenate([[0], np.cumsum(n * value[at])])[edges]
        found = found.append_column(name, pa.array(np.diff(sums)))
    return found


def align_tokens(
    docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compares how a byte-level BPE (A) and a SentencePiece model (B) cut each text.

    A gets the text after one blank, which B adds by itself. Where tokens of both end at the same
    byte, the text falls into groups. An A token and a B token that share a byte are linked. Returns
    for each row the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups_sha256``, the digest of
    all groups as ``a1,a2|b1;a3|b2,b3``, ``count_sum``, the sum over links of how many links in the whole
    corpus join the same two ids, and ``n_best``, the links for which that number is the highest of
    their B id. Texts that are null, empty or not wholly given back by B's pieces, such as those with
    U+2581, have zeros and an empty digest. Repeated rows count as often as they occur.
    """
    digest = F.unhex(F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest")
    salt = F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int").alias("salt")
    filled = docs.select(F.col(text_col).alias("text"), salt).filter("text != ''")
    buckets = bucket_count(filled, "text", BUCKET_BYTES)
    # The salts that a text's copies have are the bits of one number.
    distinct = filled.groupBy("text").agg(F.count("*").alias("copies"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    bucket = F.pmod(F.xxhash64("text"), F.lit(buckets)).cast("int").alias("bucket")
    distinct = distinct.select("text", "copies", "salts", bucket, F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))

    def start():
        return lambda rows: align(rows.column("text").to_pylist(), bytes_path, pieces_path)

    added = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair:long,n:long>>"
    aligned = stored(map_texts(distinct, "text", start, added, 2 << 20).drop("text"))

    asked = aligned.select("bucket", "copies", F.inline("links")).groupBy("bucket", "pair")
    asked = stored(asked.agg(F.sum(F.col("n") * F.col("copies")).alias("n")))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total"))
    vocabulary = len(PieceTokens(pieces_path).sizes)
    totals = stored(totals.withColumn("b", F.col("pair") % vocabulary))
    # One row for each id of the vocabulary at most.
    highest = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("highest")))
    known = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = asked.select("bucket", "pair").join(known, "pair")

    texts = aligned.filter("n_links > 0").drop("copies")
    schema = texts.drop("bucket", "links").schema.add("n_best", "long").add("count_sum", "long")
    rated = texts.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(_rate, schema)
    salts = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda i: F.call_function("getbit", F.col("salts"), i) == 1)
    rated = rated.withColumn("salt", F.explode(salts)).drop("salts")
    found = docs.select(id_col, digest, salt).join(rated, ["digest", "salt"], "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select(id_col, *numbers, "groups_sha256").fillna(0, numbers).fillna("", "groups_sha256")
