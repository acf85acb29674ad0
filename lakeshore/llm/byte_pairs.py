"""Encode texts with a byte-level BPE vocabulary, and decode the ids to bytes."""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table, text_slices

# Kinds of characters. \s may have U+001C to U+001F too, which are no white space in Unicode.
OTHER, SPACE, LETTER, NUMBER = range(4)
KINDS = {SPACE: r"\p{White_Space}+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+"}

# Pieces of up to this many bytes are remembered, and at most so many of them in each Python process: about 150 MB.
REMEMBERED_LENGTH, REMEMBERED_PIECES = 64, 1 << 19
# Texts are cut in portions of about so many bytes, which take some 30 times that room.
PORTION = 2 << 20
# Bytes that stand for an id without a token: U+FFFD.
UNKNOWN = "\ufffd".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary: each line has a token in base64 and its rank, which is its id and its order of merging."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path}: not every single byte has a token")
    return ranks


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring tokens of ``piece``, lowest rank first and leftmost among equals, until no pair has a rank.

    A segment tree over the byte positions holds, for each live token, the rank of
    the pair that starts there, and above them the least of every 16. Its root is
    the next merge. A merge changes three leaves and the nodes above them, so a
    piece of n bytes takes n log n steps, also one of a million bytes.
    """
    n, none, get = len(piece), sys.maxsize, ranks.get
    end, before = list(range(1, n + 1)), list(range(-1, n))

    # Rank and position of a pair are one number, so that the least one is the leftmost of the lowest rank.
    pairs = [none if (rank := get(piece[i:i + 2])) is None else rank * n + i for i in range(n - 1)] + [none]
    tree = [pairs]
    while len(tree[-1]) > 1:
        tree.append([min(tree[-1][i:i + 16]) for i in range(0, len(tree[-1]), 16)])
    steps, top = list(zip(tree, tree[1:])), tree[-1]

    while top[0] != none:
        left = top[0] % n
        right = end[left]
        end[left] = after = end[right]
        before[after] = left
        pairs[right] = none
        rank = get(piece[left:end[after]]) if after < n else None
        pairs[left] = none if rank is None else rank * n + left
        first = left
        if left:
            first = before[left]
            rank = get(piece[first:after])
            pairs[first] = none if rank is None else rank * n + first
        for below, above in steps:
            first, right = first >> 4, right >> 4
            for i in range(first, right + 1):
                above[i] = min(below[16 * i:16 * i + 16])

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


def word_merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """A function that gives the same ids as :func:`merge_pairs`, faster for pieces of the length of a word.

    It looks through all pairs for each merge, and finds what two tokens make by their ids.
    """
    size, none = max(ranks.values()) + 1, sys.maxsize
    single = [ranks[bytes([b])] for b in range(256)]
    joined = {ranks[token[:i]] * size + ranks[token[i:]]: rank for token, rank in ranks.items()
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
    get = joined.get

    def merge(piece: bytes) -> list[int]:
        ids = [single[b] for b in piece]
        pairs = [get(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while pairs and (lowest := min(pairs)) != none:
            i = pairs.index(lowest)
            del pairs[i], ids[i + 1]
            ids[i] = lowest
            if i:
                pairs[i - 1] = get(ids[i - 1] * size + lowest, none)
            if i < len(pairs):
                pairs[i] = get(lowest * size + ids[i + 1], none)
        return ids

    return merge


@lru_cache(1)
def char_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = np.arange(len(kinds), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in KINDS.items():
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def split_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into the pieces that merges never cross, all texts at once.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of numbers
    or of other characters with the blank before it, or white space. White space
    before a run leaves its last character to the run, or alone if it is no blank.
    Returns the pieces, and for each text the number of pieces up to its end.
    """
    # The end has three more characters, so that there is something to look at after each quote.
    text = "".join(texts) + "\0\0\0"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds, ends = char_kinds()[codes], np.cumsum([0, *map(len, texts)])
    first = np.zeros(len(codes), bool)
    first[ends] = True
    starts = first.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]

    runs = np.flatnonzero(starts & ~first & (kinds != SPACE))
    runs = runs[kinds[runs - 1] == SPACE]
    starts[runs - 1] = True
    starts[runs[codes[runs - 1] == ord(" ")]] = False

    quotes = np.flatnonzero(starts & (codes == ord("'")))
    quotes = quotes[~first[quotes + 1]]
    one, two = codes[quotes + 1], np.where(first[quotes + 2], 0, codes[quotes + 2])
    short = quotes[np.isin(one, [ord(c) for c in "stmd"])]
    long = quotes[(np.isin(one, [ord(c) for c in "rv"]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True

    at, data = np.flatnonzero(starts), text.encode()
    places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[at].astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return pieces, np.searchsorted(at, ends[1:])


def text_encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], pa.ListArray]:
    """A function from texts to the ids of each. Different pieces are merged once; those that are tokens themselves are not."""
    merge_word = word_merger(ranks)

    def ids_of(piece: bytes) -> bytes:
        whole = ranks.get(piece)
        if whole is not None:
            return array("i", [whole]).tobytes()
        return array("i", merge_word(piece) if len(piece) <= REMEMBERED_LENGTH else merge_pairs(piece, ranks)).tobytes()

    remembered = lru_cache(REMEMBERED_PIECES)(ids_of)

    def encode(texts: list[str]) -> pa.ListArray:
        pieces, text_ends = split_pieces(texts)
        coded = pieces.dictionary_encode()
        found = [remembered(p) if len(p) <= REMEMBERED_LENGTH else ids_of(p) for p in coded.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        sizes = np.diff(ends)[coded.indices.to_numpy()]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.append(0, sizes))[text_ends]), pa.int32()),
                                        ids.take(coded.indices).flatten())

    return encode


@lru_cache(1)
def shared_encoder(ranks: Broadcast) -> Callable[[list[str]], pa.ListArray]:
    """The encoder of a Python process; all its tasks share the remembered pieces."""
    return text_encoder(ranks.value)


@lru_cache(1)
def shared_tokens(ranks: Broadcast) -> pa.Array:
    """The bytes of each id, for all tasks of a Python process; those for ids without a token come last."""
    tokens = [UNKNOWN] * (max(ranks.value.values()) + 2)
    for token, rank in ranks.value.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "tokens") -> DataFrame:
    """Add the token ids of every whole text as column ``to``, an array of int.

    A NULL or empty text has no ids: an empty array. Special tokens are ordinary
    text. ``ranks`` goes to each executor once; its size is that of the vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder(shared)
        parts = text_slices(pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"]), PORTION)
        return pa.concat_arrays([encoder(part["text"].to_pylist()) for part in parts])

    return df.withColumn(to, ids(F.col(text)))


def decode(df: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``tokens`` stand for as column ``to``.

    Ids may break a character, so the result is binary. No ids give no bytes, NULL
    gives NULL, and an id that no token has (or NULL in place of one) gives U+FFFD.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text_bytes(rows: pa.Array) -> pa.Array:
        tokens = shared_tokens(shared)
        unknown = len(tokens) - 1
        ids = pc.fill_null(rows.flatten(), unknown)
        known = pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, unknown)), ids, unknown)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_numpy()], dtype=np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens.take(known)), b"")
        return pc.if_else(rows.is_valid(), joined, None)

    return df.withColumn(to, text_bytes(F.col(tokens)))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length and digests of each document's token ids, and of the bytes that they decode to.

    ``vocabulary`` is a file of ranks; by default the one for many languages in the
    folder that the environment variable TOKENIZER_DIR names. Equal digests show
    that two runs, or two tokenizers, agree on a text without storing the ids.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
