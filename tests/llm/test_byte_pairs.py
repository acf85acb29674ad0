import hashlib
import os
import random
import shutil
import time

import pytest
import regex
import tiktoken

from lakeshore.llm.byte_pairs import decode, document_tokens, encode, merge_pairs, read_ranks, split_pieces, text_encoder, word_merger

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "a", "don't  stop\n\n now ", "x" * 5000, "é" * 700, "\x1c\x1d  　a\x85", "<|endoftext|>", "数据 🙂🙂 ½²",
             "0123456789 1e5", "\x00\x00b", "Über Straße, l'été — «ça»", "don't  stop\n\n now "]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})


def test_ids_equal_those_of_another_implementation_and_decode_to_the_text(spark, vocabulary, reference):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choice("abcdeé ß'st12\n\t.,数🙂") for _ in range(draw.randrange(200))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, shared string").repartition(3)
    ranks = read_ranks(vocabulary)
    rows = decode(encode(df, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == reference.encode_ordinary(text) and bytes(row.decoded) == text.encode() and row.shared == "kept"


def test_pieces_are_those_of_the_pattern():
    """Quotes, blanks and ends of texts in all orders, cut in one go."""
    draw = random.Random(9)
    texts = ["".join(draw.choices("'''  \n\u3000\x1cstmdrevl1é,🙂", k=draw.randrange(9))) for _ in range(40_000)]
    pieces, ends = split_pieces(texts)
    pieces, starts = [p.decode() for p in pieces.to_pylist()], [0, *ends]
    pattern = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}"))
    assert [pieces[a:b] for a, b in zip(starts, ends)] == [pattern.findall(t) for t in texts]


def test_repeated_words_cost_little(vocabulary):
    """Texts are cut and looked up in columns: less time than a pattern takes just to find their words."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinrst", k=draw.randrange(1, 9))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=1000)) for _ in range(1000)]
    encoder = text_encoder(read_ranks(vocabulary))
    encoder(texts)
    start = time.process_time()
    encoder(texts)
    middle = time.process_time()
    for text in texts:
        regex.findall(PATTERN, text)
    assert middle - start < time.process_time() - middle


def test_lowest_rank_merges_first_and_the_leftmost_of_equals():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"ab": 299, b"aaa": 301}
    assert merge_pairs(b"aaaaa", ranks) == [300, 301]
    assert merge_pairs(b"aaab", ranks) == [300, 299]
    assert merge_pairs(b"z", ranks) == [122]


def test_words_take_less_time_than_long_pieces(vocabulary):
    ranks, draw = read_ranks(vocabulary), random.Random(3)
    words = ["".join(draw.choices("aeinrst é数", k=draw.randrange(1, 12))).encode() for _ in range(5000)]

    def timed(merge):
        start = time.process_time()
        return [merge(word) for word in words], time.process_time() - start

    (ids, seconds), (expected, longer) = timed(word_merger(ranks)), timed(lambda word: merge_pairs(word, ranks))
    assert ids == expected and seconds < 0.7 * longer


def test_ids_without_a_token_decode_to_the_replacement_character(spark, vocabulary):
    df = spark.createDataFrame([([64, 999_999, None],), (None,), ([],)], "tokens array<int>")
    assert [r.decoded and bytes(r.decoded) for r in decode(df, read_ranks(vocabulary)).collect()] == [b"a\xef\xbf\xbd\xef\xbf\xbd", None, b""]


def test_vocabulary_must_have_every_byte(scratch):
    with open(f"{scratch}/few", "w") as file:
        file.write("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(f"{scratch}/few")


def test_document_digests(spark, scratch, documents, vocabulary, reference):
    texts = dict(enumerate(ODD_TEXTS))
    documents([(i, t) for i, t in texts.items()]).write.parquet(f"{scratch}/documents.parquet")
    shutil.copy(vocabulary, f"{scratch}/ranks")
    result = document_tokens(spark, scratch, f"{scratch}/ranks")
    assert result.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    for row in result.collect():
        ids = reference.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_no_documents(spark, scratch, documents, vocabulary):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    assert document_tokens(spark, scratch, vocabulary).collect() == []
