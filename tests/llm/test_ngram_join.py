import random

import pytest

from lakeshore.llm.ngram_join import keep_one_of_each_class, similar_documents


def shingles(text):
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows, least=0.8):
    sets = [shingles(t) for _, t in rows]
    linked = [[i != j and bool(a) and len(a & b) >= least * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    out, reach = [], []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j, yes in enumerate(linked[todo.pop()]):
                if yes and j not in seen:
                    seen.add(j)
                    todo.append(j)
        reach.append(seen)
        out.append((rows[i][0], min(rows[j][0] for j in seen), sum(linked[i])))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: groups of copies with a few changed words, exact copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"word{k}" for k in range(3000)]
    texts = []
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 200]))
        for _ in range(rng.choice([1, 2, 9, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", None, "  \n ", "!!!", "one", "One!", "two words", "é è", "a b c d e " * 9000, texts[0], texts[1].upper()]
    return [(1000 - k, text) for k, text in enumerate(texts)]


def test_same_links_and_classes_as_all_pairs(documents, rows):
    got = similar_documents(documents(rows), small=8, block=16)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == brute_force(rows)


def test_one_document_of_each_class_stays(documents, rows):
    kept = keep_one_of_each_class(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in brute_force(rows)})


def test_repeated_rows_and_missing_ids(documents):
    text = "the same seven words in every row"
    kept = keep_one_of_each_class(documents([(3, text), (3, text), (None, text), (None, "other words that only one row has"), (4, None), (4, None)]))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("3", text), ("4", None), ("4", None), ("None", "other words that only one row has")]


def test_empty_table(documents):
    assert similar_documents(documents([])).collect() == []
    assert keep_one_of_each_class(documents([])).collect() == []


def test_ids_stay_exact_beside_missing_ones(documents):
    text = "the same seven words in every row"
    rows = [(2**60 + 3, text), (2**60 + 1, text), (None, "other words that only one row has")]
    assert {(r.doc_id, r.class_id) for r in similar_documents(documents(rows).coalesce(1)).collect()} == {
        (2**60 + 1, 2**60 + 1), (2**60 + 3, 2**60 + 1), (None, None)}
    assert {r.doc_id for r in keep_one_of_each_class(documents(rows).coalesce(1)).collect()} == {2**60 + 1, None}


def test_settled_links_take_no_further_pass(spark, monkeypatch):
    from lakeshore.llm import common
    stored, cut = [], common.cut
    monkeypatch.setattr(common, "cut", lambda df: stored.append(1) or cut(df))
    stars = spark.createDataFrame([(1, 2), (3, 1), (5, 6), (7, 7)], "a long, b long")
    assert sorted(map(tuple, common.components(stars).collect())) == [(2, 1), (3, 1), (6, 5)] and len(stored) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert sorted(map(tuple, common.components(chain).collect())) == [(i, 0) for i in range(1, 21)]


def test_few_rows_do_not_keep_the_partitions_of_their_source(spark):
    from lakeshore.llm import common
    few = common.sized(spark.range(0, 1000, 1, 300).where("id < 9"))
    assert few.count() == 9 and few.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
