"""Find the phrases of a corpus whose words stand together more often than by chance.

Each task counts the phrases of its texts and deals them out by their hash, so a
shuffled row has the counts of many phrases. Only single words are counted as text.
Longer phrases are told apart and counted by 64-bit hashes, one length after the
other, and from four words on two lengths in each pass. The text of a frequent one
is that of the phrase without its last word, and that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, packed, read_table, text_slices

# Characters that end a piece; no phrase crosses them.
STOPS = r"[.,;:!?\n-\r]"
# Texts are counted in portions of about so many bytes, before anything is shuffled.
PORTION = 8 << 20
# Phrases are dealt out by the first bits of their hash.
HASH_BITS, CELL_BITS, TEXT_CELL_BITS = 64, 10, 8
# The hash of a phrase is that of the phrase without its last word, times STEP, plus that of the word (modulo 2**64).
STEP = 0x9E3779B97F4A7C15
# Bits of a phrase's place in the filter of frequent phrases: 16 MB. More phrases make it less sharp, never wrong.
FILTER_BITS = 27
# A task holds up to about so many hashes, or phrases, before it passes them on.
HELD, HELD_PHRASES = 1 << 22, 1 << 20


def hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about PORTION bytes of text each, or one longer text."""
    return text_slices(batch, PORTION)


class Words:
    """The words of some texts, numbered, with the places where phrases can start."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        # The blank in front makes the empty word one of the numbered; a line end ends each text.
        text = pc.binary_join_element_wise("", pc.ascii_lower(pc.fill_null(batch["text"], "")), "\n", " ")
        lists = pc.split_pattern_regex(pc.replace_substring_regex(text, STOPS, " \n "), "[ \t]+")
        coded, langs = lists.flatten().dictionary_encode(), batch["lang"].dictionary_encode()
        self.names, self.langs = coded.dictionary, langs.dictionary
        self.hash, self.lang_hash = hashes(self.names), hashes(self.langs)
        filled = (ids := coded.indices.to_numpy()) != self.names.index("").as_py()
        self.ids = ids[filled]
        self.lang = np.repeat(langs.indices.to_numpy(), pc.list_value_length(lists).to_numpy())[filled]
        stops = np.flatnonzero(self.ids == self.names.index("\n").as_py())
        self.room = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(self.ids))

    def phrase_hash(self, at: np.ndarray, length: int, shift: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each place (moved by ``shift``) and their language."""
        total = self.lang_hash[self.lang[at]]
        for j in range(shift, shift + length):
            total = total * np.uint64(STEP) + self.hash[self.ids[at + j]]
        return total

    def starts(self, length: int, frequent: np.ndarray, known: int) -> np.ndarray:
        """Places of phrases that can be frequent, given a filter of frequent phrases of up to ``known`` words.

        A phrase of one word more than that is looked up by its parts without the last and the first word.
        """
        at = np.flatnonzero(self.room >= length)
        for shift in range(length - min(length, known) + 1 if known else 0):
            place = self.phrase_hash(at, min(length, known), shift) >> np.uint64(HASH_BITS - FILTER_BITS)
            at = at[(frequent[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1]
        return at

    def phrases(self, length: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The different phrases of ``length`` words at the given places: language, cell, text and count of each."""
        codes = self.lang[at].astype(np.int64)
        for j in range(length):
            codes = pd.factorize(codes * len(self.names) + self.ids[at + j])[0].astype(np.int64)
        counts = np.bincount(codes)
        start = np.empty(len(counts), np.int64)
        start[codes] = at
        names = [self.names.take(pa.array(self.ids[start + j])) for j in range(length)]
        cells = self.phrase_hash(start, length) >> np.uint64(HASH_BITS - TEXT_CELL_BITS)
        return self.lang[start], cells.astype(np.int64), pc.binary_join_element_wise(*names, " "), counts

    def counted(self, frequent: np.ndarray, longest: int) -> pa.RecordBatch:
        """Counts of all phrases that can be frequent, a row for each language and cell. The empty phrase counts all words."""
        sizes = np.bincount(self.lang[self.room > 0], minlength=len(self.langs))
        found = [(np.arange(len(sizes)), np.zeros(len(sizes), np.int64), pa.array([""] * len(sizes), pa.string()), sizes)]
        found += [self.phrases(length, self.starts(length, frequent, longest - 1)) for length in range(1, longest + 1)]
        lang, cell, _, counts = (np.concatenate(x) if k != 2 else None for k, x in enumerate(zip(*found)))
        return phrases_in_cells(self.langs, lang, cell, pa.concat_arrays([x[2] for x in found]), counts)


def phrases_in_cells(langs: pa.Array, lang: np.ndarray, cell: np.ndarray, texts: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Pack phrases and their counts in a row for each language and cell; ``lang`` has places in ``langs``."""
    order = np.lexsort((cell, lang))
    lang, cell = lang[order], cell[order]
    heads = np.flatnonzero(np.diff(lang, prepend=-1) | np.diff(cell, prepend=-1))
    ends = pa.array(np.append(heads, len(order)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        langs.take(pa.array(lang[heads])), pa.array(cell[heads].astype(np.int32)),
        pa.ListArray.from_arrays(ends, texts.take(pa.array(order))), pa.ListArray.from_arrays(ends, pa.array(counts[order].astype(np.int64)))],
        ["lang", "cell", "phrases", "counts"])


def summed(counted: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum the counts of equal phrases in packed rows."""
    if len(counted) == 1:
        return counted[0]
    rows = pa.Table.from_batches(counted)
    row = pa.array(np.repeat(np.arange(len(rows)), pc.list_value_length(rows["phrases"]).to_numpy()))
    sums = (rows.select(["lang", "cell"]).take(row).append_column("phrase", pc.list_flatten(rows["phrases"]))
            .append_column("a", pc.list_flatten(rows["counts"]))
            .group_by(["lang", "cell", "phrase"], use_threads=False).aggregate([("a", "sum")]).combine_chunks())
    langs = pa.concat_arrays(sums["lang"].chunks).dictionary_encode()
    return phrases_in_cells(langs.dictionary, langs.indices.to_numpy(), sums["cell"].to_numpy(), pa.concat_arrays(sums["phrase"].chunks),
                            sums["a_sum"].to_numpy())


def count_phrases(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that can be frequent in all texts of a task.

    A common phrase stands in nearly every portion. Summed here, it is shuffled
    once for a task and not once for each of its portions.
    """
    held = []
    for portion in (p for batch in batches for p in portions(batch) if p.num_rows):
        held.append(Words(portion).counted(frequent, longest))
        if sum(len(c["phrases"].values) for c in held) > HELD_PHRASES:
            held = [summed(held)]
            if len(held[0]["phrases"].values) > HELD_PHRASES // 2:
                yield held.pop()
    if held:
        yield summed(held)


def in_cells(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Sum the counts of equal hashes; a row has all hashes that begin with the same bits.

    ``found`` has hashes, their counts and, if wanted, the hashes of the last words.
    """
    hashed, counts, *last = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(hashed)
    hashed = hashed[order]
    heads = np.flatnonzero(np.diff(hashed, prepend=hashed[:1] + np.uint64(1)))
    hashed, counts = hashed[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts
    rest = np.uint64(HASH_BITS - CELL_BITS)
    cells, starts = np.unique(hashed >> rest, return_index=True)
    ends = pa.array(np.append(starts, len(hashed)).astype(np.int32))
    values = [(hashed & ((np.uint64(1) << rest) - np.uint64(1))).astype(np.int64), counts.astype(np.int32), *(x[order[heads]].view(np.int64) for x in last)]
    return pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *(pa.ListArray.from_arrays(ends, pa.array(v)) for v in values)],
                                      ["cell", "hashes", "counts", "last"][:1 + len(values)])


def with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of each word in its language, and of the word alone."""
    for batch in batches:
        last = hashes(batch["phrase"])
        hashed = hashes(batch["lang"]) * np.uint64(STEP) + last
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashed.view(np.int64)), pa.array(last.view(np.int64))],
                                         [*batch.schema.names, "hash", "last"])


def with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of each phrase without its last word."""
    for batch in batches:
        hashed, last = (batch[c].to_numpy().view(np.uint64) for c in ("hash", "last"))
        prefix = (hashed - last) * np.uint64(pow(STEP, -1, 1 << HASH_BITS))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefix.view(np.int64))], [*batch.schema.names, "prefix"])


def frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """The words that occur ``least`` times or more: lang, phrase, a and hashes. The empty word has the number of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_phrases(batches, np.zeros(0, np.uint64), 1)

    return (texts.mapInArrow(count, "lang string, cell int, phrases array<string>, counts array<long>").repartition("lang", "cell")
            .select("lang", "cell", F.explode(F.arrays_zip("phrases", "counts")).alias("entry"))
            .groupBy("lang", "cell", F.col("entry.phrases").alias("phrase")).agg(F.sum("entry.counts").alias("a"))
            .where((F.col("a") >= least) | (F.col("phrase") == "")).drop("cell")
            .mapInArrow(with_hashes, "lang string, phrase string, a long, hash long, last long"))


def frequent_hashes(texts: DataFrame, lengths: range, least: int, shorter: Broadcast) -> DataFrame:
    """The phrases of so many words that occur ``least`` times or more, by their hashes: hash, last, a and prefix."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for portion in (p for batch in batches for p in portions(batch) if p.num_rows):
            words = Words(portion)
            for length in lengths:
                at = words.starts(length, shorter.value, lengths[0] - 1)
                hashed, first, counts = np.unique(words.phrase_hash(at, length), return_index=True, return_counts=True)
                found.append((hashed, counts, words.hash[words.ids[at[first] + length - 1]]))
            del words
            if sum(len(f[0]) for f in found) > HELD:
                yield in_cells(found)
                found = []
        if found:
            yield in_cells(found)

    return (texts.mapInArrow(count, "cell int, hashes array<long>, counts array<int>, last array<long>").repartition("cell")
            .select("cell", F.explode(F.arrays_zip("hashes", "last", "counts")).alias("entry"))
            .groupBy("cell", "entry.hashes", "entry.last").agg(F.sum("entry.counts").alias("a")).where(F.col("a") >= least)
            .select(F.shiftleft(F.col("cell").cast("long"), HASH_BITS - CELL_BITS).bitwiseOR(F.col("hashes")).alias("hash"), "last", "a")
            .mapInArrow(with_prefixes, "hash long, last long, a long, prefix long"))


def filter_of(found: DataFrame) -> np.ndarray:
    """Filter bits of the phrases found, by the first bits of their hashes."""
    bits = (found.select(F.shiftrightunsigned("hash", HASH_BITS - FILTER_BITS).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
            .toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[bits["slot"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint64)


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """The phrases of 1 to ``longest`` words that occur ``least`` times or more: lang, phrase and a.

    The empty phrase has the number of all words. Each pass over the texts counts
    those that can be frequent, as all phrases in them that are already counted are so.
    Few have four words or more, so two of these lengths share a pass. No task sends
    the text of a longer phrase; it is put together once, from what was found before.
    """
    context = texts.sparkSession.sparkContext
    words = shorter = cut(frequent_words(texts, least))
    ends = words.select("lang", "last", F.col("phrase").alias("word"))
    found, frequent = words.select("lang", "phrase", "a"), np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for length in (n for n in (2, 3, *range(4, longest + 1, 2)) if n <= longest):
        lengths = range(length, min(length + (2 if length > 3 else 1), longest + 1))
        frequent = frequent | filter_of(shorter)
        hashed = frequent_hashes(texts, lengths, least, context.broadcast(frequent))
        hashed = cut(hashed) if len(lengths) > 1 else hashed
        for _ in lengths:
            starts = shorter.select("lang", F.col("hash").alias("prefix"), F.col("phrase").alias("start"))
            longer = cut(hashed.join(starts, "prefix").join(ends, ["lang", "last"])
                         .select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "a", "hash"))
            shorter = packed(longer, longer.count())
            found = found.unionByName(shorter.drop("hash"))
    return found


def phrase_counts(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of 1 to ``longest`` words that occur ``least`` times or more in a language, and the number of all words.

    Returns (lang, prefix, words, phrase, a) and (lang, n).
    """
    found = frequent_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), least, longest)
    phrases = (found.where("phrase != ''").withColumn("words", F.size(F.split("phrase", " ")))
               .select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("prefix"), "words", "phrase", "a"))
    return phrases, found.where("phrase = ''").select("lang", F.col("a").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are lower-cased (A-Z only) and split at punctuation and line ends, then
    into words at spaces and tabs. A phrase of 2 to ``longest`` words counts if it
    occurs ``least`` times. Cut in two parts that occur l and r times among n words,
    a phrase that occurs a times scores floor(1000 * a * n / (l * r)); its weakest
    cut counts. A phrase is left out if a longer one around it occurs ``share``
    percent as often or more. Documents without a language form the language
    ``und``; NULL and empty texts have no words; repeated rows count each time.
    """
    phrases, sizes = phrase_counts(docs, least, longest)
    longer = phrases.where("words > 2")
    around = (longer.select("lang", F.col("prefix").alias("phrase"), "a")
              .unionByName(longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    chosen = (phrases.where("words > 1").join(around, ["lang", "phrase"], "left")
              .where(F.coalesce(F.col("around") * 100 < F.col("a") * share, F.lit(True))))
    counts = phrases.select("lang", "phrase", "a")
    cuts = (chosen.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substr(phrase, length(left) + 2)")))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .join(sizes, "lang").withColumns(exact).withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "n", "cut.*")
              .withColumns({c: F.col(c).cast("long") for c in "alrn"}))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share_of_lang = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (scored.withColumn("rank", F.row_number().over(share_of_lang)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
