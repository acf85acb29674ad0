import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm.decontamination import contaminated_documents, drop_contaminated
from lakeshore.llm.line_dedup import drop_repeated_lines
from lakeshore.llm.mixing import cycled_weights, emit_copies, mix


def test_lines_that_a_site_repeats_go(documents):
    rows = [(k, f"Menu \nline {k}\n\n{'Shared by few' if k < 3 else 'own ' + str(k)}\nline {k}", "a") for k in range(40)]
    rows += [(100 + k, f"Menu\nother {k}", None) for k in range(8)] + [(200, "Menu\nonly page", "b"), (201, None, "a"), (202, "", "a")]
    copied = "a text that is copied often\nwith two lines"
    rows += [(300 + k, copied, "a") for k in range(60)]
    docs = documents(rows).withColumn("boilerplate_lines", F.lit("a column with the same name"))
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert len(got) == len(rows)
    assert got[1].text == "line 1\n\nShared by few\nline 1" and got[1].lines_dropped == 1 and got[1].n_chars == len(got[1].text)
    assert got[103].text == "other 3"
    assert got[200].text == "Menu\nonly page" and got[201].text is None and got[202].text == ""
    assert got[310].text == copied


def test_lines_of_part_of_a_site_and_of_small_sites_go(documents):
    rows = [(k, f"page {k}" + ("\nAll rights reserved." if k % 50 == 0 else ""), "large") for k in range(500)]
    rows += [(1000 + k, f"Menu\nsmall {k}" + ("\nquoted twice" if k < 2 else ""), "small") for k in range(4)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert got[50] == "page 50" and got[51] == "page 51"
    assert got[1000] == "small 0\nquoted twice" and got[1003] == "small 3"


def test_mix_reaches_targets_and_repeats_itself(documents):
    rng = random.Random(4)
    sources = ["a", "b", "c", "é", None]
    rows = [(k, "w " * rng.randint(1, 40), sources[min(4, int(rng.expovariate(0.9)))]) for k in range(6000)] + [(1, None, "a"), (2, "", "z")]
    docs = documents(rows).withColumn("size", F.lit("a column with the same name"))
    got = mix(docs, cycled_weights(), share=1.5).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    # Plain water-filling: shares by weight, what is over a source's limit goes to the others.
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    left, want, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if 2 * sizes[s] <= level * weight[s]}
        if not over:
            want |= {s: level * weight[s] for s in open_}
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.1 * want[s] + 1 for s in order)
    again = mix(docs.repartition(7), cycled_weights(), share=1.5)
    key = lambda r: (r.doc_id, r.text or "", r.source or "", r.copies)
    assert sorted(map(key, again.collect())) == sorted(map(key, got))
    assert emit_copies(again).count() == sum(r.copies for r in got)
    assert mix(docs.limit(0), cycled_weights()).collect() == []


def weighted(words):
    return {tuple(words[k:k + 5]): len(set(words[k:k + 5])) for k in range(len(words) - 4)}


def similar(a, b):
    both = sum(w for s, w in a.items() if s in b)
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_benchmark_items_are_found_wherever_windows_are_similar(spark, documents):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(500)]
    items = [(k, rng.choices(vocabulary, k=rng.randint(15, 60))) for k in range(30)]
    docs = []
    for k in range(150):
        text = rng.choices(vocabulary, k=rng.choice([3, 100, 800]))
        if k % 3 == 0:
            passage = list(rng.choice(items)[1])
            if k % 2:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = passage
        docs.append((k, text))
    want = set()
    for d, text in docs:
        for i, item in items:
            best = max((similar(weighted(text[s:s + len(item)]), weighted(item)) for s in range(max(1, len(text) - len(item) + 1))), default=0)
            if best >= 0.8:
                want.add((d, i))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(90, None), (91, "too short"), (None, "")], "item_id long, text string")
    table = documents([(d, " ".join(t).upper() + "!") for d, t in docs] + [(500, None), (501, ""), (0, " ".join(docs[0][1]))])
    got = Counter((r.doc_id, r.item_id) for r in contaminated_documents(table, benchmark).collect())
    assert set(got) == want and got[0, next(i for d, i in want if d == 0)] == 2
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want} | {500, 501}
    assert contaminated_documents(table.limit(0), benchmark).collect() == []
    assert drop_contaminated(table, benchmark.limit(0)).count() == table.count()


def test_reordered_and_very_short_items_are_found(spark, documents):
    item, other = [f"w{k}" for k in range(80)], " ".join(f"x{k}" for k in range(70))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Who wrote War, Peace?")], "item_id long, text string")
    docs = documents([(1, f"{other} {' '.join(item[40:] + item[:40])} {other}"), (2, "who wrote war peace"), (3, f"who wrote war peace {other}"),
                      (4, " ".join(item[50:] + item[25:50] + item[:25])), (5, "who wrote war"), (6, None), (7, "who wrote war\n peace!")])
    assert sorted((r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()) == [(1, 1), (2, 2), (4, 1), (7, 2)]


def test_pipeline_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
    out = corpus_pipeline.run(spark, folder)
    copies = defaultdict(int)
    for r in out.select("doc_id", "text", "copies").collect():
        copies[r.doc_id, r.text, r.copies] += 1
    assert copies and all(n % k == 0 for (_, _, k), n in copies.items())
