"""Exact token counts without producing token ids.

The count of a word is its number of bytes minus the number of merges that
byte-pair encoding applies to it.  A heap holds the adjacent pairs that can
merge, by rank and then position, and a linked list holds the symbols, so a
run of n bytes without a blank costs O(n log n) however long it is.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.vocabulary import SPLIT_PATTERN, ByteBpe, WordCache, broadcast_vocabulary


class TokenCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: ByteBpe, cached_words: int = 1_000_000):
        self.byte_ids = [vocabulary.tokens[bytes([b])] for b in range(256)]
        self.merges = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(vocabulary.merges)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self.run_counts: dict[str, int] = {}
        self.cached_words = cached_words
        self.words = WordCache(self.count_whole, cached_words)

    def merged_length(self, run: bytes) -> int:
        """Number of symbols left after merging the lowest-ranked adjacent pair again and again."""
        merges, symbols, size = self.merges, [self.byte_ids[b] for b in run], len(run)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], i) for i in range(size - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        left = size
        while heap:
            rank, i = heappop(heap)
            j = following[i]
            if symbols[i] is None or j >= size:
                continue
            found = merges.get((symbols[i], symbols[j]))
            if not found or found[0] != rank:
                continue  # one of the two has merged with another neighbour meanwhile
            symbols[i], symbols[j] = found[1], None
            k = following[i] = following[j]
            left -= 1
            if k < size:
                previous[k] = i
                if found := merges.get((symbols[i], symbols[k])):
                    heappush(heap, (found[0], i))
            h = previous[i]
            if h >= 0 and (found := merges.get((symbols[h], symbols[i]))):
                heappush(heap, (found[0], h))
        return left

    def count_ordinary(self, text: str) -> int:
        counts, total = self.run_counts, 0
        for run in self.split(text):
            count = counts.get(run)
            if count is None:
                if len(counts) >= self.cached_words:
                    counts.clear()
                count = self.merged_length(run.encode())
                if len(run) < 100:
                    counts[run] = count
            total += count
        return total

    def count_whole(self, text: str) -> int:
        """Tokens of a text in one go; each special string in it is one token."""
        if self.special is None:
            return self.count_ordinary(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.count_ordinary, parts))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self.count_whole(text)
        try:
            return self.count_whole(first) + sum(map(self.words.__getitem__, rest))
        except TypeError:  # white space beside white space
            return self.count_whole(text)


def token_count_column(spark: SparkSession, text, vocabulary_path: str | None = None):
    """A column with the number of tokens of a text column; null counts as empty."""
    shared = broadcast_vocabulary(spark, vocabulary_path)
    held: list[TokenCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(TokenCounter(shared.value))
        return pa.array([held[0].count(t) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "bigint")(F.col(text) if isinstance(text, str) else text)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text", limit: int = 512) -> DataFrame:
    """The rows of docs with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty: no bytes, no tokens.  Repeated rows stay.
    Columns of docs that have one of the three names are replaced.
    """
    limit_batches(docs.sparkSession)
    counted = docs.withColumn("n_tokens", token_count_column(docs.sparkSession, text, vocabulary_path))
    if text in ("n_tokens", "n_bytes", "over_limit"):
        raise ValueError(f"the text column cannot be named {text!r}")
    return (counted.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it is too long for a context of 512 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")
