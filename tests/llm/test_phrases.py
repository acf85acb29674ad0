import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshore.llm import phrases
from lakeshore.llm.phrases import collocations


def expected(rows, least, longest, share, top):
    """The same by plain counting of all phrases."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sizes[lang]
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in candidates.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        inside[phrase[i:j]] = max(inside[phrase[i:j]], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] >= share * a:
                continue
            score, k = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def texts(seed, count):
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "é", "times", "of", "and", "\x0e", " ", "　x", "🙂", "ÀB"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ;"]
    made = ["".join(draw.choices(words, [9, 3, 5, 5, 1, 2, 6, 6, 1, 1, 1, 1, 1])[0] + draw.choice(marks) for _ in range(draw.randrange(60)))
            for _ in range(count)]
    return [(t, draw.choice(["en", "de", None])) for t in made] + [(None, "en"), ("", "fr"), (" . ", None), ("a a a a a a a a", "aa")] * 2


@pytest.mark.parametrize("least, longest, share, top", [(5, 5, 100, 2000), (2, 3, 80, 7), (100_000, 5, 100, 10)])
def test_equals_plain_counting(documents, least, longest, share, top):
    rows = texts(least, 400)
    docs = documents([(i, t, None, lang) for i, (t, lang) in enumerate(rows)]).repartition(3)
    result = collocations(docs, least, longest, share, top)
    assert dict(result.dtypes) == {"lang": "string", "phrase": "string"} | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    assert sorted(map(tuple, result.collect())) == expected(rows, least, longest, share, top)


def test_two_lengths_share_a_pass_from_four_words_on(documents, monkeypatch):
    passes, count = [], phrases.frequent_hashes
    monkeypatch.setattr(phrases, "frequent_hashes", lambda texts, lengths, *rest: passes.append([*lengths]) or count(texts, lengths, *rest))
    rows = texts(3, 60) + [("one two three four five six seven", "en"), (None, None)] * 3
    docs = documents([(i, t, None, lang) for i, (t, lang) in enumerate(rows)])
    assert sorted(map(tuple, collocations(docs, 3, 6, 100, 2000).collect())) == expected(rows, 3, 6, 100, 2000)
    assert passes == [[2], [3], [4, 5], [6]]


def test_products_beyond_64_bits(spark, documents, monkeypatch):
    """Counts of a very large corpus, given instead of counted."""
    big = 3 * 10**12
    counts = spark.createDataFrame([("en", "", 1, "a", big), ("en", "", 1, "b", big + 1), ("en", "a", 2, "a b", big - 7)],
                                   "lang string, prefix string, words int, phrase string, a long")
    sizes = spark.createDataFrame([("en", 10**14)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, sizes))
    row = collocations(documents([])).first()
    assert row.score == 1000 * (big - 7) * 10**14 // (big * (big + 1))


def test_no_documents(documents):
    assert collocations(documents([])).collect() == []


def test_texts_are_counted_in_portions(documents, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "PORTION", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["abcdef", None, "gh ij kl mn op qr", "s", "", "tuvwxyz"]})
    assert sum((p["text"].to_pylist() for p in phrases.portions(batch)), []) == batch["text"].to_pylist()


def test_a_row_has_the_counts_of_many_phrases():
    """However many phrases a task finds, it shuffles a row for each language and cell at most."""
    import pyarrow as pa
    draw = random.Random(1)
    text = " ".join(draw.choices([f"w{i}" for i in range(300)], k=20_000))
    every = ~phrases.np.zeros(1 << (phrases.FILTER_BITS - 6), phrases.np.uint64)
    batch = phrases.Words(pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})).counted(every, 5)
    assert batch.num_rows <= 256 and len(batch["phrases"].flatten()) > 50_000
    assert sum(c for p, c in zip(batch["phrases"].flatten().to_pylist(), batch["counts"].flatten().to_pylist()) if " " not in p and p) == 20_000


@pytest.mark.parametrize("held", [1 << 20, 10, 3])
def test_a_task_passes_on_a_phrase_of_many_portions_once(monkeypatch, held):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "PORTION", 20)
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    every = ~phrases.np.zeros(1 << (phrases.FILTER_BITS - 6), phrases.np.uint64)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 30, "text": ["new york times", "new york"] * 30})
    found = [(row["lang"], phrase, a) for part in phrases.count_phrases(iter([batch, batch]), every, 3) for row in part.to_pylist()
             for phrase, a in zip(row["phrases"], row["counts"], strict=True)]
    total = Counter()
    for lang, phrase, a in found:
        total[lang, phrase] += a
    assert total == {("en", p): 60 for p in ["new", "york", "times", "new york", "york times", "new york times"]} | {
        ("de", p): 60 for p in ["new", "york", "new york"]} | {("en", ""): 180, ("de", ""): 120}
    assert held < 1 << 20 or len(found) == len(total)


def test_hashes_are_summed_in_cells():
    np, low = phrases.np, 1 << (phrases.HASH_BITS - phrases.CELL_BITS)
    found = [(np.array([0, 5, low + 1], np.uint64), np.array([1, 2, 3])), (np.array([5, low + 1, low + 2], np.uint64), np.array([10, 20, 30]))]
    assert phrases.in_cells(found).to_pylist() == [{"cell": 0, "hashes": [0, 5], "counts": [1, 12]}, {"cell": 1, "hashes": [1, 2], "counts": [23, 30]}]
    assert phrases.in_cells([(np.array([], np.uint64), np.array([], np.int64))]).num_rows == 0


def test_no_task_sends_the_text_of_a_longer_phrase(documents, monkeypatch):
    """Counted by its text, a common phrase would be shuffled once for every task."""
    docs, sent = documents([(i, "new york times, new york", None, "en") for i in range(80)]).repartition(8), []
    run = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *args: sent.append(run(*args)) or sent[-1])
    found = {(r.phrase, r.a) for r in phrases.frequent_phrases(docs.select("lang", "text"), 5, 3).collect()}
    assert found == {("", 400), ("new", 160), ("york", 160), ("times", 80), ("new york", 160), ("york times", 80), ("new york times", 80)}
    texts = [phrase for rows in sent if "phrases" in rows.columns for row in rows.collect() for phrase in row.phrases]
    assert "york" in texts and not [t for t in texts if " " in t]
