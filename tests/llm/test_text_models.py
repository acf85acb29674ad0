import random

import numpy as np

from lakeshore.llm import grams, language, toxicity

# Made-up languages: each has its own syllables.
SYLLABLES = {"en": ["the", "ing", "wh", "ou"], "de": ["sch", "ung", "ei", "ü"], "fr": ["eau", "que", "é", "oi"], "es": ["ción", "ñ", "lla", "rr"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(documents):
    rng = random.Random(1)
    rows = [(k, sentence(rng, lang, rng.choice([4, 50, 500])), "s", lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None), (901, ""), (902, "12 !? 34"), (903, "ö" * 70000), (None, "the thing"), (903, "the thing")]
    docs = documents(rows + odd)
    model = language.train(docs.where("doc_id % 3 != 1"))
    got = docs.select("doc_id", "text", "lang", language.language_of(docs["text"], model).alias("found")).collect()
    assert len(got) == len(rows) + len(odd)
    held_out = [r for r in got if r.lang and r.doc_id % 3 == 1]
    assert np.mean([r.found.lang_pred == r.lang for r in held_out]) > 0.97
    assert {r.doc_id: r.found.lang_pred for r in got if r.doc_id in (900, 901, 902)} == dict.fromkeys((900, 901, 902), "und")
    assert all(0 <= r.found.score <= 1 for r in got)
    kept = language.drop_unknown_languages(docs, docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(got) - 3


def test_language_without_labels(documents):
    docs = documents([(1, "the thing")])
    model = language.train(docs)
    assert docs.select(language.language_of(docs["text"], model)["lang_pred"]).first()[0] == "und"
    assert language.drop_unknown_languages(docs.limit(0), docs.limit(0)).collect() == []


def test_toxicity_of_held_out_and_misspelt_words(spark):
    """The rude words are made up for the test."""
    rng, rows = random.Random(2), []
    for k in range(1500):
        words, toxic = sentence(rng, "en", rng.choice([10, 80, 300])).split(), int(k % 5 == 0)
        for _ in range(toxic * max(1, len(words) // 30)):
            words.insert(rng.randrange(len(words)), rng.choice(["grumblefrotz", "snorkwipe", "blatherskunk"]))
        rows.append((k, " ".join(words), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id % 7 != 0"))
    odd = [(9001, None, None), (9002, "", None), (9003, "thing the grumblefrots the wh thing ou", None), (9004, "thing " * 50000, None)]
    table = spark.createDataFrame([r for r in rows if r[0] % 7 == 0] + odd, labelled.schema)
    got = table.select("doc_id", "toxic", toxicity.toxicity(table["text"], model).alias("score")).collect()
    assert len(got) == table.count() and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got if r.toxic is not None]) > 0.95
    scores = {r.doc_id: r.score for r in got}
    assert scores[9003] > 0.5 > scores[9004]
    assert scores[9001] == scores[9002] < 0.5


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    model = toxicity.train(none)
    table = spark.createDataFrame([("a",)], "text string")
    assert table.select(toxicity.toxicity(table["text"], model)).first()[0] < 0.51


def test_grams_do_not_reach_into_the_next_text():
    texts = [b"ab", b"", b"abc  def", b"x1y"]
    for size in (1, 2, 3, 4):
        together = [(g.tolist(), o.tolist()) for g, o in grams.letter_grams(texts, (size,), 1 << 12)][0]
        for place, text in enumerate(texts):
            alone = next(grams.letter_grams([text], (size,), 1 << 12))[0].tolist()
            assert [g for g, o in zip(*together) if o == place] == alone
