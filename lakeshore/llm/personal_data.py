"""Find personal data in texts, and the terms that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table, sized, text_key

# Possessive quantifiers, and no start inside a run that has failed, keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "term"]
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` reads it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each entry and all before it: running sums, say, or maxima.

    An array that grows is copied for each entry. So the n entries are taken in
    blocks of about the square root of n, and no array that grows is longer than that.
    """
    def plain(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.when(F.size(done) == 0, x).otherwise(combine(F.element_at(done, -1), x)))))

    def in_blocks(items: Column) -> Column:
        step = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), step)
        blocks = F.filter(F.transform(starts, lambda k: plain(F.slice(items, k, step))), lambda b: F.size(b) > 0)
        return bound(blocks, lambda done: bound(plain(F.transform(done, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(F.transform(
            done, lambda b, k: F.when(k == 0, b).otherwise(F.transform(b, lambda x: combine(F.get(ends, k - 1), x)))))))

    return bound(values, in_blocks)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches from left to right, as structs (start, end, match) in code points, the end exclusive."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    ends = lambda p: running(F.transform(p, lambda x: F.length(x["between"]) + F.length(x["found"])), lambda a, b: a + b)
    return bound(pairs, lambda p: bound(ends(p), lambda end: F.transform(p, lambda x, k: F.struct(
        (F.get(end, k) - F.length(x["found"])).alias("start"), F.get(end, k).alias("end"), x["found"].alias("match")))))


def without_overlaps(base: Column, terms: Column) -> Column:
    """All spans of ``base`` and the terms that overlap none of them, in order."""
    is_term = lambda s: s["kind"] == KINDS.index("term")

    def kept(spans: Column) -> Column:
        before = running(F.transform(spans, lambda s: F.when(is_term(s), 0).otherwise(s["end"])), F.greatest)
        after = F.reverse(running(F.transform(F.reverse(spans), lambda s: F.when(is_term(s), 2**31 - 1).otherwise(s["start"])), F.least))
        return bound(before, lambda low: bound(after, lambda high: F.filter(
            spans, lambda s, k: ~is_term(s) | ((F.get(low, k) <= s["start"]) & (s["end"] <= F.get(high, k))))))

    return bound(F.array_sort(F.concat(base, terms)), kept)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digit sum is a multiple of ten, every second digit from the right doubled."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, place: F.when(d == "", 0).otherwise(value(d, place)))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, payment cards and phone numbers as structs (start, kind, end, match).

    ``kind`` is the place in :data:`KINDS`. Within a kind, matches are leftmost
    and do not overlap; one that fails its check is dropped.
    """
    # Most texts hold no address or card: a cheap look for the least that a match needs spares them the full search.
    tests = [
        (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        (IP, text.rlike(r"[0-9](?:\.[0-9]++){3}"), lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), lambda m: F.length(_digits(m)).between(14, 19) & _luhn(_digits(m))),
        (PHONE, text.contains("+"), lambda m: F.length(_digits(m)).between(10, 15)),
    ]
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def of_kind(kind: int) -> Column:
        pattern, may, test = tests[kind]
        good = F.filter(matches(text, pattern), lambda m: test(m["match"]))
        spans = F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["match"].alias("match")))
        return F.coalesce(F.when(may, spans), none)

    return F.array_sort(F.concat(*[of_kind(kind) for kind in range(len(tests))]))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _forms(text: Column) -> Column:
    """The distinct words of two letters or more, as written."""
    return F.filter(F.array_distinct(F.split(text, r"[^\p{L}]+")), lambda w: F.length(w) > 1)


def _words(text: Column) -> Column:
    """The distinct words of two letters or more, in lower case."""
    return F.array_distinct(F.transform(_forms(text), F.lower))


def disclosing_terms(entities: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Words that give personal data away, in lower case, as rows (term).

    ``entities`` has the distinct pairs (text_key, entity); ``texts`` has every text
    with its text_key and the share it counts. A term discloses an entity if seeing
    it removes at least ``threshold`` of the entity's information: PMI(entity; term) /
    IC(entity), from the numbers of different texts that hold the entity, the term, and both. One more text with the term and without the
    entity is assumed, so that a single text is weaker evidence than many. A rare
    word that leads to the only text with an address discloses it.
    """
    n_texts = texts.agg(F.round(F.sum("share"))).first()[0] or 0.0
    # Entities of the same texts disclose alike and count as one, so a long list of addresses adds one row per word.
    same = [F.bit_xor(F.xxhash64("text_key", F.lit(k))).alias(f"texts_{k}") for k in range(2)]
    groups = sized(entities.groupBy("entity").agg(F.count("*").alias("n_entity"), *same))
    held = cut(entities.join(groups, "entity").select("text_key", "n_entity", "texts_0", "texts_1").distinct())
    # A term in more texts than this cannot disclose an entity, even if all the entity's texts hold it.
    most = F.col("n_entity") * F.pow(n_texts / F.col("n_entity"), F.lit(1 - threshold))
    limit = held.agg(F.max(most)).first()[0] or 0.0
    # Words are split where they are exploded: of a column of words, Spark also tests the size, and so splits each text twice.
    term = F.explode(_words(F.col("text"))).alias("term")
    counts = texts.select("share", term).groupBy("term").agg(F.round(F.sum("share")).alias("n_term")).where(F.col("n_term") + 1 <= limit)
    inside = texts.join(sized(held.select("text_key").distinct()), "text_key").select("text_key", term).distinct()
    both = (inside.join(counts, "term").join(held, "text_key").where(F.col("n_term") + 1 <= most)
            .groupBy("term", "n_term", "n_entity", "texts_0", "texts_1").agg(F.count("*").alias("n_both")))
    information = -F.log2(F.col("n_entity") / n_texts)
    return both.where((information > 0) & (1 + F.log2(F.col("n_both") / (F.col("n_term") + 1)) / information >= threshold)).select("term").distinct()


def term_places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """All places of the terms in every text, as rows (text_key, terms)."""
    forms = texts.select("text_key", F.explode(_forms(F.col("text"))).alias("form")).withColumn("term", F.lower("form"))
    held = forms.join(sized(terms), "term").groupBy("text_key").agg(F.array_join(F.collect_set("form"), "|").alias("any_form"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.col("any_form"), F.lit(r")(?!\p{L})"))
    spans = F.transform(matches(F.col("text"), pattern), lambda m: F.struct(m["start"].alias("start"), F.lit(4).alias("kind"), m["end"].alias("end"), F.lit("").alias("match")))
    return texts.join(sized(held, 100_000), "text_key").select("text_key", spans.alias("terms")).groupBy("text_key").agg(F.any_value("terms").alias("terms"))


def personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Spans of personal data in every text, as rows (doc_id, text_key, base, spans).

    ``base`` holds what the patterns find; ``spans`` adds every place of the
    :func:`disclosing_terms`, also in texts without personal data, that does not
    overlap it. Copies of a text count once in the statistics. A NULL text counts
    as empty and has no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", text_key(F.col("text")))
    base = cut(texts.select("doc_id", "text_key", base_spans(F.col("text")).alias("base")))
    entities = cut(base.select("text_key", F.explode("base.match").alias("entity")).distinct())
    # Each of n copies of a text counts as one nth, so that all together count once.
    copies = sized(base.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"))
    shared = texts.join(copies, "text_key", "left").select("text_key", (1 / F.coalesce("copies", F.lit(1))).alias("share"), "text")
    extra = sized(term_places(texts, disclosing_terms(entities, shared, threshold)), 100_000)
    return (base.join(extra, "text_key", "left")
            .select("doc_id", "text_key", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(without_overlaps(F.col("base"), F.col("terms"))).alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind, like ``[email]``, and disclosing terms removed."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS[:-1]], F.lit(""))

    def step(state: Column, span: Column) -> Column:
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["kind"]))
        return F.when(span["start"] >= state["at"], F.struct(more.alias("out"), span["end"].alias("at"))).otherwise(
            F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at")))

    return F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """Replace the text of every document by its sanitised form; other columns and NULL texts stay."""
    spans = personal_data(docs, **settings).groupBy("text_key").agg(F.any_value("spans").alias("found_spans")).where(F.size("found_spans") > 0)
    few = sized(spans.withColumnRenamed("text_key", "found_key"))
    new = F.when(few["found_spans"].isNull(), docs["text"]).otherwise(sanitised(docs["text"], few["found_spans"]))
    return docs.join(few, text_key(docs["text"]) == few["found_key"], "left").select(*[new.alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(k) for k in range(4)], F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
