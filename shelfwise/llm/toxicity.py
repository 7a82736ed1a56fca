"""Toxicity from subword-bag embeddings.

A document is the average of the vectors of all its character n-grams, and a
linear softmax tells toxic documents from others, so a misspelt or inflected
word that was never seen shares most of its n-grams with known ones.  In a
long document one toxic word hardly moves the average.  The softmax therefore
also gets the average of the worst word alone; training passes each
document's error on to its worst words.  Vectors and softmax are trained
together.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.labelled import held_out, training_sample

SHORTEST, LONGEST = 3, 6
BUCKETS, DIMENSIONS = 2**18, 8
HELD_OUT = (5, 0)
# Scripts without blanks between words: Thai and Lao, Burmese, Khmer, kana, Han characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                      "\U00020000-\U0003ffff]{2,}")


def words_of(text: str) -> list[str]:
    """The words in small letters; where a script has no blanks, every two neighbouring characters are one."""
    text = text.lower()
    if not text.isascii():
        text = UNSPACED.sub(lambda run: f" {' '.join(map(''.join, zip(run[0], run[0][1:])))} ", text)
    return text.split()


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words' n-grams, a mark at each end included, and the word that each belongs to."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edges = np.concatenate([[0], np.cumsum(codes == 32)])
    buckets, owners = [], []
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        count = len(codes) - n + 1
        if count <= 0:
            break
        rolling = rolling[:count] * np.uint64(0x100000001B3) + (codes[n - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if n >= SHORTEST:
            starts = np.arange(count)
            inside = np.flatnonzero(edges[starts + n - 1] == edges[starts + 1])
            mixed = (rolling[inside] ^ (rolling[inside] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            buckets.append((mixed >> np.uint64(64 - 18)).astype(np.int64))
            owners.append(edges[inside + 1] - 1)
    return np.concatenate(buckets), np.concatenate(owners)


def subwords_by_word(words: list[str], part: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, word after word, and how many each word has."""
    buckets, sizes = [], []
    for i in range(0, len(words), part):
        found, owners = subwords(words[i:i + part])
        buckets.append(found[np.argsort(owners, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owners, minlength=len(words[i:i + part])))
    return np.concatenate(buckets), np.concatenate(sizes)


class SubwordModel:
    """``gains`` has, for each n-gram, how far its vector speaks for toxic in the document's average and in its worst word."""

    def __init__(self, gains: np.ndarray, offset: float, cached_words: int = 1_000_000):
        self.gains, self.offset, self.cached_words = gains.astype(np.float32), offset, cached_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.facts = np.zeros((0, 3))

    def __getstate__(self):
        return {**self.__dict__, "known": {}, "facts": np.zeros((0, 3))}

    def word_facts(self, words: list[str]) -> np.ndarray:
        """Per word the sum of its gains for the average, the number of its n-grams, and its own gain."""
        buckets, owners = subwords(words)
        sums = [np.bincount(owners, gains[buckets], len(words)) for gains in self.gains]
        grams = np.bincount(owners, minlength=len(words))
        return np.column_stack([sums[0], grams, sums[1] / np.maximum(grams, 1)])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1; a text without words gets the lowest score of all."""
        bags = [words_of(t) for t in texts]
        if len(self.known) > self.cached_words:
            self.forget()
        new = list(set().union(*bags).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.facts = np.concatenate([self.facts, self.word_facts(new)])
        logits = np.full(len(texts), -1e3)
        for i, bag in enumerate(bags):
            if bag:
                facts = self.facts[np.fromiter(map(self.known.__getitem__, bag), np.int64, len(bag))]
                gain, grams, _ = facts.sum(0)
                logits[i] = gain / max(grams, 1) + facts[:, 2].max()
        return 1 / (1 + np.exp(-np.clip(logits + self.offset, -50, 50)))


def train_subwords(samples: list[tuple[str, int]], steps: int = 48_000, rate: float = 0.5, seed: int = 1) -> SubwordModel:
    """Fit on (text, label) pairs, label 1 for toxic documents, by gradient steps of one document each.

    Small samples are gone through more often, at most 60 times, and training
    ends early once every document is told apart well.
    """
    labels = np.array([y for _, y in samples], int)
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros((2, BUCKETS)), 4.0 if len(labels) and labels.all() else -4.0)
    index: dict[str, int] = {}
    bags, times = zip(*[np.unique(np.array([index.setdefault(w, len(index)) for w in words_of(t)], np.int64), return_counts=True)
                        for t, _ in samples])
    buckets, sizes = subwords_by_word(list(index))
    sizes_at = np.cumsum(sizes) - sizes
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (2, DIMENSIONS, 2)).astype(np.float32)  # of the average and of the worst word
    bias = 0.0
    for _ in range(min(60, -(-steps // len(samples)))):
        missed = 0.0
        for i in random.permutation(len(samples)):
            there = sizes[bags[i]] > 0
            bag = bags[i][there]
            if not len(bag):
                continue
            n = sizes[bag]
            firsts = np.cumsum(n) - n
            grams = buckets[np.repeat(sizes_at[bag] - firsts, n) + np.arange(n.sum())]
            sums = np.add.reduceat(vectors[grams], firsts)
            words = sums / n[:, None]
            often = times[i][there]
            average = often @ sums / (often @ n)
            for_average, for_word = softmax[:, :, 1] - softmax[:, :, 0]
            logits = words @ for_word
            share = np.exp(logits - logits.max())
            share /= share.sum()
            error = labels[i] - 1 / (1 + np.exp(-np.clip(logits @ share + average @ for_average + bias, -50, 50)))
            missed = max(missed, abs(error))
            if abs(error) < 0.01:
                continue
            blame = (error * share).astype(np.float32)
            told = share > 1e-4
            rows = np.repeat(told, n)
            np.add.at(vectors, grams[rows], np.repeat((rate * blame)[:, None] * for_word, n, axis=0)[rows])
            pull = np.bincount(grams, np.repeat(often, n) / (often @ n), BUCKETS)
            present = np.flatnonzero(pull)
            vectors[present] += rate * error * pull[present, None] * for_average
            step = 0.1 * rate * np.stack([error * average, blame @ words])
            softmax[:, :, 1] += step
            softmax[:, :, 0] -= step
            bias += 0.02 * rate * error
        if missed < 0.1:
            break
    return SubwordModel((softmax[:, :, 1] - softmax[:, :, 0]) @ vectors.T, bias)


def score_toxicity(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """The rows of docs with ``score``, 0 to 1, higher for more toxic texts.

    A null or empty text has no words and gets the lowest score.  A column
    named ``score`` is replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores([t or "" for t in texts.to_pylist()]), pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_toxicity(docs, train_subwords(training_sample(docs, labels, "toxic", *HELD_OUT)))
    return scored.select("doc_id", held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
