"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its features are shares of characters
and words (capitals, digits, symbols, repeated words, ...), its own and those
of the lines before and after it; a transition weight lets labels run on.
Only whole documents have known labels, so training alternates: fit the
field, then in bad documents call those lines good that it finds good.  A
document's quality is a logistic function of the share of its characters on
bad lines, each line counted by its forward-backward marginal.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.labelled import held_out, training_sample

LETTER, CAPITAL, DIGIT, MARK, SYMBOL, BLANK, BREAK = range(7)
SENTENCE_MARKS = ".,;:!?'\"()-"
HELD_OUT = (3, 1)


def _character_kinds(size: int = 0x3000) -> np.ndarray:
    kinds = np.full(size + 1, LETTER, np.uint8)
    for code in range(size):
        character, category = chr(code), unicodedata.category(chr(code))
        kinds[code] = (BREAK if character == "\n" else BLANK if character.isspace() else
                       MARK if character in SENTENCE_MARKS else CAPITAL if category == "Lu" else
                       DIGIT if category[0] == "N" else SYMBOL if category[0] in "SPC" else LETTER)
    return kinds


_KINDS = _character_kinds()
_CODE_HASHES = np.random.default_rng(3).integers(0, 2**63, 65536, dtype=np.uint64)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths, and each text's number of lines (at least one)."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    ends = np.flatnonzero(kinds == BREAK)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines_to = np.searchsorted(ends, text_ends) + 1
    n_lines = np.diff(lines_to, prepend=0)

    def per_line(flags):
        """Sum over each line; its line break adds nothing."""
        return np.add.reduceat(flags, starts, dtype=np.int64)

    counts = {k: per_line(kinds == k) for k in (LETTER, CAPITAL, DIGIT, MARK, SYMBOL)}
    visible = kinds < BLANK
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    last = visible.copy()
    last[:-1] &= ~visible[1:]
    word_starts, word_ends = np.flatnonzero(first), np.flatnonzero(last)
    n_words = per_line(first)
    repeated, odd_ends = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    if len(word_starts):
        hashes = np.where(visible, _CODE_HASHES[codes & 0xFFFF], np.uint64(0))
        words = np.add.reduceat(hashes, word_starts)
        lines = np.searchsorted(ends, word_starts)
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (lines[1:] == lines[:-1])
        repeated = np.bincount(lines, same, len(starts))
        odd_ends = np.bincount(lines, kinds[word_ends] == SYMBOL, len(starts))
    chars = np.maximum(sum(counts.values()), 1)
    words = np.maximum(n_words, 1)
    capitals = counts[CAPITAL] / np.maximum(counts[LETTER] + counts[CAPITAL], 1)
    own = np.stack([capitals, (capitals > 0.6) & (n_words > 2), counts[DIGIT] / chars, counts[MARK] / chars,
                    counts[SYMBOL] / chars, counts[SYMBOL] / chars > 0.05, odd_ends / words, repeated / words,
                    repeated / words > 0.3, n_words < 3, np.log1p(lengths) / 10, np.minimum(chars / words, 30) / 30],
                   axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines_to[:-1]], after[lines_to - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lengths, n_lines


def features_in_parts(texts: list[str], part: int = 250) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same as ``line_features``, a part of the texts at a time, to hold few arrays as long as the texts."""
    parts = [line_features(texts[i:i + part]) for i in range(0, len(texts), part)]
    return tuple(np.concatenate(arrays) for arrays in zip(*parts))


def forward_backward(scores: np.ndarray, n_lines: np.ndarray, transitions: np.ndarray):
    """Marginals of every line, and of every step from a line to the next, for chains laid end to end.

    All chains advance together, so the work in Python follows the longest.
    """
    order = np.argsort(-n_lines, kind="stable")
    starts, sizes = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]) if len(sizes) else 0)]
    emit, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = emit[at] if t == 0 else emit[at] * (forward[at - 1] @ step)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        now = (emit[at + 1] * backward[at + 1]) @ step.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(axis=1, keepdims=True)
    inner = np.ones(len(scores), bool)
    inner[np.cumsum(n_lines) - 1] = False
    at = np.flatnonzero(inner)
    pairs = forward[at][:, :, None] * step * (emit[at + 1] * backward[at + 1])[:, None, :]
    return marginals, pairs / pairs.sum(axis=(1, 2), keepdims=True), at


class LineField:
    """The fitted field: weights of features, transitions, and of the share of bad text."""

    def __init__(self, n_features: int):
        self.weights, self.transitions = np.zeros((n_features, 2)), np.zeros((2, 2))
        self.slope, self.offset = -10.0, 3.0

    def marginals(self, features, n_lines):
        return forward_backward(features @ self.weights, n_lines, self.transitions)

    def fit(self, features, n_lines, labels, steps: int, rate: float = 0.05, decay: float = 1e-4) -> None:
        """Maximise the likelihood of the labels with Adam."""
        wanted = np.eye(2)[labels]
        moments = [np.zeros((2, *p.shape)) for p in (self.weights, self.transitions)]
        for step in range(1, steps + 1):
            found, pairs, at = self.marginals(features, n_lines)
            known = np.zeros((2, 2))
            np.add.at(known, (labels[at], labels[at + 1]), 1)
            gradients = [features.T @ (wanted - found) / len(features) - decay * self.weights,
                         (known - pairs.sum(axis=0)) / len(features) - decay * self.transitions]
            for p, g, m in zip((self.weights, self.transitions), gradients, moments):
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                p += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)

    def bad_shares(self, texts: list[str]) -> np.ndarray:
        """Share of each text's characters on bad lines, by marginals."""
        features, lengths, n_lines = features_in_parts(texts)
        bad = self.marginals(features, n_lines)[0][:, 1] * (lengths + 1)
        starts = np.cumsum(n_lines) - n_lines
        return np.add.reduceat(bad, starts) / np.add.reduceat(lengths + 1, starts)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.slope * self.bad_shares(texts) + self.offset)))


def train_line_field(samples: list[tuple[str, int]], rounds: int = 4, steps: int = 80) -> LineField:
    """Fit on (text, label) pairs, label 1 for good documents.  Without both labels every text scores the same."""
    texts, good = [t for t, _ in samples], np.array([q for _, q in samples], int)
    field = LineField(line_features([""])[0].shape[1])
    if len(set(good.tolist())) < 2:
        field.slope, field.offset = 0.0, 4.0 if good.all() else -4.0
        return field
    features, _, n_lines = features_in_parts(texts)
    of_bad = np.repeat(good == 0, n_lines)
    starts = np.cumsum(n_lines) - n_lines
    labels = of_bad.astype(int)
    for _ in range(rounds):
        field.fit(features, n_lines, labels, steps)
        bad = field.marginals(features, n_lines)[0][:, 1]
        worst = np.repeat(np.maximum.reduceat(bad, starts), n_lines)
        labels = (of_bad & ((bad > 0.5) | (bad == worst))).astype(int)
    shares = field.bad_shares(texts)
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for _ in range(3000):
        miss = balance * (good - 1 / (1 + np.exp(-(field.slope * shares + field.offset))))
        field.slope += 2.0 * float((miss * shares).mean())
        field.offset += 2.0 * float(miss.mean())
    return field


def score_quality(docs: DataFrame, field: LineField, text: str = "text", output: str = "score") -> DataFrame:
    """The rows of docs with a score from 0 to 1, higher for better texts, in the column ``output``.

    A null text counts as empty, which is one line without characters.  A
    column of that name is replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores([t or "" for t in texts.to_pylist()]), pa.float64())

    return docs.withColumn(output, F.arrow_udf(score, "double")(F.col(text)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents that are not held out, then score all: adds ``score`` to docs."""
    return score_quality(docs, train_line_field(training_sample(docs, labels, "quality", *HELD_OUT)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
