import hashlib
import random
import re

from pyspark.sql import functions as F

from lakeshore.llm.personal_data import base_spans, disclosing_terms, personal_data, sanitise, spans_text, without_overlaps


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """The rules with Python's patterns, which try every start."""
    def digits(m):
        return re.sub("[^0-9]", "", m.group())
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return ",".join(f"{['email', 'ip', 'card', 'phone'][k]}:{a}:{b}" for a, k, b in sorted(found))


# Invented for the test: no real person, card or machine.
TEXTS = [
    "a@b.c", "x a.b+c@d-e.example.org. next@", "a@b.com.@c.de", "@a.b a@b a@b.", "é 😀 me@x.example 1.2.3.4", "256.1.1.1 01.002.3.4 1.2.3.4.5.6.7.8 1.2.3", "0000000000255.0.0.0",
    "4111 1111 1111 1111", "4111-1111-1111-1112 4111111111111111", "4111  1111 1111 1111", "0" * 13, "0" * 14, "-".join("0" * 14), "0" * 20, "+1 (980) 555-6268", "+1-2", "+12345678901 2345678", "++1 234 567 8901", "+1 234 567 8901.",
    "", None, "\n", "1" * 50000, "a" * 50000, "a@" * 20000, "+1 " * 20000, "a@b" + ".c" * 20000, "1.2.3.4 " * 800, "".join(f"é u{k}@mail.example, " for k in range(40_000)), "4111111111111111 +14155550100 a@b.example",
]


def test_base_spans_match_plain_patterns(documents):
    docs = documents(list(enumerate(TEXTS)))
    got = docs.select("doc_id", spans_text(base_spans(F.coalesce("text", F.lit(""))))).collect()
    assert {i: hashlib.sha256(s.encode()).hexdigest() for i, s in got} == {i: hashlib.sha256(plain(t).encode()).hexdigest() for i, t in enumerate(TEXTS)}


def test_terms_beside_and_inside_other_spans(spark):
    rng = random.Random(2)
    span = lambda kind: (lambda a: (a, kind, a + rng.randint(1, 6), ""))(rng.randint(0, 120))
    rows = [(k, [span(rng.randrange(4)) for _ in range(k % 9)], [span(4) for _ in range(k % 25)]) for k in range(120)]
    kind = "array<struct<start int, kind int, end int, match string>>"
    got = spark.createDataFrame(rows, f"id int, base {kind}, terms {kind}").select("id", without_overlaps(F.col("base"), F.col("terms")).alias("spans"))
    assert {r.id: [tuple(s) for s in r.spans] for r in got.collect()} == {
        k: sorted(base + [t for t in terms if not any(b[0] < t[2] and t[0] < b[2] for b in base)]) for k, base, terms in rows}


def test_terms_that_give_an_entity_away(documents):
    """The name and the address are invented for the test."""
    rows = [(k, f"report {k} by zanzibarov me.z@mail.example the end {'x' * k}") for k in range(6)]
    rows += [(100 + k, f"the report {k} by us has the usual end and the words {k}") for k in range(60)]
    rows += [(200, rows[0][1]), (201, None), (None, "")]
    docs = documents(rows)
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == len({r[0] for r in rows})
    text = rows[3][1]
    assert [text[s.start:s.end] for s in got[3].spans] == ["zanzibarov", "me.z@mail.example"]
    assert [s.match for s in got[3].base] == ["me.z@mail.example"]
    assert got[101].spans == [] and got[201].spans == []
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[3] == "report 3 by  [email] the end xxx"
    assert clean[101] == dict(rows)[101] and clean[201] is None
    assert sanitise(docs).columns == docs.columns


def test_terms_go_everywhere(documents):
    """The name and the address are invented for the test."""
    far = " and so on" * 20
    rows = [(k, f"Zanzibarov wrote{far} {k} me.z@mail.example{far} (ZANZIBAROV)") for k in range(6)]
    rows += [(100 + k, f"they wrote{far} number {k}") for k in range(200)] + [(300, "Ask zanzibarov"), (301, "Ask zanzibarovs")]
    clean = {r.doc_id: r.text for r in sanitise(documents(rows)).collect()}
    assert clean[3] == f" wrote{far} 3 [email]{far} ()"
    assert clean[300] == "Ask " and clean[301] == "Ask zanzibarovs" and clean[101] == dict(rows)[101]


def test_address_of_a_single_text(documents):
    """The name and the address are invented for the test."""
    rows = [(k, f"they wrote to us at {'again' if k % 2 else 'once'}{' !' * k}") for k in range(1500)] + [(2000, "they wrote to Zanzibarov once at me.z@mail.example")]
    assert {r.doc_id: r.text for r in sanitise(documents(rows)).where("doc_id in (7, 2000)").collect()} == {7: rows[7][1], 2000: "they wrote to  once at [email]"}


def test_empty_table(documents):
    assert personal_data(documents([])).collect() == []


def test_each_pass_splits_a_text_once(documents, capsys):
    texts = documents([(1, "some words")]).select(F.col("doc_id").alias("text_key"), F.lit(1.0).alias("share"), "text")
    entities = texts.select("text_key", F.lit("me.z@mail.example").alias("entity"))
    disclosing_terms(entities, texts, 0.9).explain()
    assert capsys.readouterr().out.count("split(") == 2  # one pass counts all texts, the other those with an entity


def test_copies_and_repeated_ids_count_once(documents):
    """The name and the address are invented for the test."""
    known = "ZANZIBAROV Zanzibarov wrote from me.z@mail.example"
    rows = [(1, known), (1, known), (2, known), (None, known), (3, None), (3, "")] + [(10 + k, f"they wrote from here{' !' * k}") for k in range(1500)]
    found = personal_data(documents(rows)).where("doc_id is null or doc_id < 10").collect()
    assert sorted((r.doc_id or 0, [(s.start, s.end) for s in r.spans]) for r in found) == [
        (0, [(0, 10), (11, 21), (33, 50)]), (1, [(0, 10), (11, 21), (33, 50)]), (1, [(0, 10), (11, 21), (33, 50)]), (2, [(0, 10), (11, 21), (33, 50)]), (3, []), (3, [])]
