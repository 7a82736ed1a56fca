"""The most tightly bound phrases of each language, by best-first branch and bound.

A phrase scores high if its words seldom occur apart.  Counting every phrase
of a large corpus is too costly, so phrases grow word by word, and only where
a good one can still be found: however a phrase goes on, it occurs no more
often than its beginning, so the counts of the beginning and of its first
word bound every score below it.  The same holds for endings and their last
word.

Each round expands, for each language, all phrases whose bound reaches a
threshold.  The round settles a language if enough phrases at or above the
threshold survive; otherwise the threshold drops and the next round expands
more.  Tasks find the phrases to expand in bit tables of a fixed size.  These
can only let too much through, never too little, and whatever is counted is
counted exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.stages import write_stage

LONGEST = 4
LEAST_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
# A phrase goes if a longer one that holds it has at least this share of its count.
ABSORBED_PERCENT = 80
SCALE = 2_000_000

# Words that a task numbers before it hands over their counts.
BLOCK_WORDS = 2_000_000
SLICE_BYTES = 4_000_000
# A language's phrases are ranked in so many parts first, so that no task sorts all of them.
RANKED_PARTS = 64
FILTER_BITS = 2**26
BITS_PER_ROW = 32768

BREAK = b"\xff"  # in no UTF-8 text
_MARKS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + BREAK * 10)


class Numbers(dict):
    """Numbers words from 0 on in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(text: str, numbers: Numbers) -> np.ndarray:
    """The text's words as numbers, with the number of ``BREAK`` where no phrase may continue."""
    data = text.encode().lower().translate(_MARKS).replace(BREAK, b" " + BREAK + b" ")
    parts, start = [], 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        start = end
    return np.concatenate([*parts, [numbers[BREAK]]])


class PhraseFilter:
    """A set of phrases as bits at hashed places: holds all of them, and by chance some others."""

    def __init__(self, rows, bits: int):
        self.bits = np.zeros(bits // 8, np.uint8)
        for row in rows:
            start = row.part * BITS_PER_ROW // 8
            self.bits[start:start + BITS_PER_ROW // 8] = np.frombuffer(row.bitmap, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes % (8 * len(self.bits))
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def longer_hash(shorter, word):
    """The hash of a phrase from that of all its words but the last and the checksum of the last.

    Works on columns and on arrays alike.  The hash of no words is the language's checksum.
    """
    return (shorter * 1_000_003 + word) % 2_147_483_647


def phrase_filter(phrases: DataFrame, bits: int = FILTER_BITS) -> PhraseFilter:
    """A filter of the rows (lang, phrase); what reaches the Spark driver is at most its own size, however many rows there are."""
    place = F.aggregate(F.split("phrase", " "), F.crc32("lang"), lambda acc, word: longer_hash(acc, F.crc32(word))) % bits
    parts = phrases.groupBy(F.floor(place / BITS_PER_ROW).alias("part")).agg(
        F.bitmap_construct_agg(place % BITS_PER_ROW).alias("bitmap"))
    return PhraseFilter(parts.toLocalIterator(), bits)


def phrases_in_block(language: str, words: np.ndarray, names: list[bytes], length: int, frequent: list[PhraseFilter],
                     ends: tuple[PhraseFilter, PhraseFilter] | None) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``length`` words, each as a row of word numbers, and their counts.

    Words and shorter phrases inside must be in ``frequent``, which has a
    filter per number of words.  With ``ends``, the phrase without its last
    word must be in the first of these, or that without its first in the second.
    """
    stop = names.index(BREAK)
    if length == 1:
        counts = np.bincount(words, minlength=len(names))
        counts[stop] = 0
        found = np.flatnonzero(counts)
        return found[:, None], counts[found]
    checksums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    hashes = longer_hash(np.int64(zlib.crc32(language.encode())), checksums)
    good = frequent[0].holds(hashes)
    good[stop] = False
    at = np.flatnonzero(good[words])  # where phrases of the current length start
    hashes = hashes[words[at]]
    for size in range(2, length + 1):
        grows = np.flatnonzero(at[1:] == at[:-1] + 1)
        if size == length:
            if ends is not None:
                grows = grows[ends[0].holds(hashes[grows]) | ends[1].holds(hashes[grows + 1])]
            at = at[grows]
            break
        at, hashes = at[grows], longer_hash(hashes[grows], checksums[words[at[grows] + size - 1]])
        if size < length - 1:
            kept = frequent[size - 1].holds(hashes)
            at, hashes = at[kept], hashes[kept]
    kinds, kind = np.arange(len(names))[:, None], words[at]  # the different phrases, and which of them each is
    for size in range(2, length + 1):
        codes = kind * len(names) + words[at + size - 1]
        if size < length:
            codes, kind = np.unique(codes, return_inverse=True)
        else:
            codes, counts = np.unique(codes, return_counts=True)
        kinds = np.column_stack([kinds[codes // len(names)], codes % len(names)])
    return kinds, counts


def spelled(kinds: np.ndarray, names: list[bytes]) -> list[bytes]:
    """The phrases whose words have the numbers in each row of kinds."""
    return [b" ".join([names[w] for w in words]) for words in kinds.tolist()]


def count_phrases(docs: DataFrame, length: int, least_count: int, frequent: tuple[PhraseFilter, ...] = (),
                  ends: tuple[PhraseFilter, PhraseFilter] | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, how often it occurs in docs(lang, text), if at least ``least_count`` times.

    For single words there is also a row with a null phrase per language,
    which counts all its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((list(frequent), ends))

    def rows(language: str, phrases: list[bytes | None], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
             pa.array(counts, pa.int64())], ["lang", "phrase", "f"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, ends = shared.value
        numbers, texts, held = {}, {}, 0

        def block():
            for language, parts in texts.items():
                names, words = list(numbers[language]), np.concatenate(parts)
                kinds, counts = phrases_in_block(language, words, names, length, filters, ends)
                if length == 1:
                    yield rows(language, [None], counts.sum(keepdims=True))
                for i in range(0, len(kinds), 100_000):
                    part = slice(i, i + 100_000)
                    yield rows(language, spelled(kinds[part], names), counts[part])
            numbers.clear()
            texts.clear()

        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = number_words(text or "", numbers.setdefault(language, Numbers()))
                texts.setdefault(language, []).append(words)
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield from block()
                    held = 0
        yield from block()

    parts = docs.select("lang", "text").mapInArrow(counted, "lang string, phrase string, f bigint")
    return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(f"f >= {least_count} or phrase is null")


def words_of(phrase: str, count: Column) -> Column:
    """The first ``count`` words of a phrase; the last ones if count is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of phrases(lang, phrase, f), by their lowest-scoring cut.

    Phrases with a part that is not in counts(lang, phrase, f) are left out.
    """
    cut = (phrases.withColumn("cuts", F.size(F.split("phrase", " ")) - 1)
           .select("lang", "phrase", F.col("f").alias("a"), "cuts", F.explode(F.sequence(F.lit(1), "cuts")).alias("k"))
           .withColumn("first", words_of("phrase", F.col("k")))
           .withColumn("rest", words_of("phrase", F.col("k") - F.col("cuts") - 1)))
    scored = (cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .withColumn("score", scaled_share("a", F.col("l") + F.col("r"))))
    return (scored.groupBy("lang", "phrase", "a", "cuts")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("low"), F.count("*").alias("known"))
            .where("known = cuts").select("lang", "phrase", "a", "low.l", "low.r", "low.score"))


def scaled_share(part: str, whole: Column) -> Column:
    """``SCALE * part / whole``, rounded down, exact also where the product passes 64 bits."""
    return F.call_function("div", F.col(part).cast("decimal(20,0)") * F.lit(SCALE), whole.cast("decimal(20,0)"))


def surviving(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """The scored phrases that no phrase one word longer holds nearly as often.

    Longer phrases need no look: one in between would hold as often as they do.
    """
    words = F.size(F.split("phrase", " "))
    inside = F.array(words_of("phrase", words - 1), words_of("phrase", 1 - words))
    longer = (counts.where(words > 2).select("lang", F.explode(inside).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {ABSORBED_PERCENT}")
            .drop("longer"))


def best_of_each_language(scored: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each language with their ``rank``: by score, then frequency, then byte order.

    Only the best of each part of a language meet in one task.
    """
    best, part = (F.desc("score"), F.desc("a"), "phrase"), F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (("lang", part), ("lang",)):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(
            F.col("rank") <= count)
    return scored


def strongest_phrases(docs: DataFrame, per_language: int = PHRASES_PER_LANGUAGE, least_count: int = LEAST_COUNT,
                      first_frontier: int | None = None) -> DataFrame:
    """Each language's best phrases of 2 to 4 words in docs(lang, text): ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its
    lowest-scoring cut (of equal ones the first), ``n`` all words of the
    language, and ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases
    do not cross punctuation or line ends; capital A to Z count as small.
    Phrases that mostly occur within a longer one are left out.  Ties go to
    the more frequent phrase, then to the one first in byte order.

    A null language counts as ``und``, a null text as empty.  Repeated rows
    count each time.  Without phrases that occur ``least_count`` times a
    language has no rows.  ``first_frontier`` (by default twice
    ``per_language``) is how many phrases the first round looks at closely;
    it changes the work, not the result.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = write_stage(count_phrases(docs, 1, least_count), "words")
    totals = words.where("phrase is null").select("lang", F.col("f").alias("n"))
    words = words.where("phrase is not null")
    frequent_words = phrase_filter(words)
    pairs = write_stage(count_phrases(docs, 2, least_count, (frequent_words,)), "pairs")
    frequent_pairs = phrase_filter(pairs)
    scored_pairs = write_stage(score_phrases(pairs, words), "scored-pairs")

    frontier, settled, found = first_frontier or 2 * per_language, None, []
    while True:
        limits = (best_of_each_language(scored_pairs, frontier).groupBy("lang").agg(
            F.when(F.count("*") == frontier, F.min("score")).otherwise(0).alias("least")))
        if settled is not None:
            limits = limits.join(settled, "lang", "left_anti")
        limits = write_stage(limits, "limits")
        counts, grown = words.unionByName(pairs), pairs
        for length in range(3, LONGEST + 1):
            bounded = grown.join(limits, "lang")
            for end, count in ((1, "first"), (-1, "last")):
                word = words.select("lang", F.col("phrase").alias(f"{count}_word"), F.col("f").alias(count))
                bounded = (bounded.withColumn(f"{count}_word", words_of("phrase", F.lit(end)))
                           .join(word, ["lang", f"{count}_word"]))
            bounded = write_stage(bounded.select("lang", "phrase", *[
                (scaled_share("f", F.col("f") + F.col(count)) >= F.col("least")).alias(end)
                for end, count in (("opens", "first"), ("closes", "last"))]), "frontier")
            ends = phrase_filter(bounded.where("opens")), phrase_filter(bounded.where("closes"))
            unsettled = docs.join(limits, "lang", "left_semi")
            frequent = (frequent_words, frequent_pairs)[:length - 2]
            grown = write_stage(count_phrases(unsettled, length, least_count, frequent, ends), "phrases")
            counts = counts.unionByName(grown)
        scored = score_phrases(counts.where("phrase like '% %'"), counts).join(limits, "lang").where("score >= least")
        ranked = write_stage(best_of_each_language(surviving(scored, counts), per_language), "ranked")
        full = write_stage(limits.where("least = 0").select("lang").unionByName(
            ranked.where(F.col("rank") == per_language).select("lang")).distinct(), "settled")
        found.append(ranked.join(full, "lang"))
        settled = full if settled is None else settled.unionByName(full)
        if limits.join(full, "lang", "left_anti").isEmpty():
            break
        frontier *= 4
    return reduce(DataFrame.unionByName, found).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return strongest_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
