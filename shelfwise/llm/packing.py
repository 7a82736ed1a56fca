"""Packing documents into training sequences of a fixed length.

Each document becomes token ids with an end mark and is cut into pieces of at
most one sequence.  Pieces are dealt into random groups; each group is packed
by itself with first-fit decreasing: the longest piece first, always into the
first sequence with room for it.  A tournament tree over the sequences' free
room finds that sequence in logarithmic time.  A group has thousands of
pieces, enough for nearly full sequences, and its size does not grow with the
corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.vocabulary import SPLIT_PATTERN, ByteBpe, WordCache, broadcast_vocabulary

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DOCUMENTS_PER_GROUP = 8192

# The encoder's own search for words gives up within white space of a million characters.
LONG_BLANKS = regex.compile(r"\s{100000,}")

PIECE_COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, pack_key bigint"


class TokenEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: ByteBpe):
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.tokens,
                                          special_tokens=vocabulary.special)
        self.undivided = tiktoken.Encoding("run", pat_str="(?s).+", mergeable_ranks=vocabulary.tokens, special_tokens={})
        self.special = tuple(vocabulary.special)
        self.words = WordCache(self.encode_whole)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text in one go; each special string in it is its own id."""
        ids, start = [], 0
        for blanks in LONG_BLANKS.finditer(text):
            # The last blank belongs to what follows, unless that is the end or a special string.
            end = blanks.end() if text.startswith(self.special, blanks.end()) or blanks.end() == len(text) else blanks.end() - 1
            ids += self.encoding.encode(text[start:blanks.start()], allowed_special="all")
            ids += self.undivided.encode(text[blanks.start():end])
            start = end
        return np.array(ids + self.encoding.encode(text[start:], allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self.encode_whole(text)
        try:
            return self.encode_whole(first) + b"".join(map(self.words.__getitem__, rest))
        except TypeError:  # white space beside white space
            return self.encode_whole(text)


def first_fit_decreasing(lengths, capacity: int) -> tuple[list[int], list[int]]:
    """For each length the sequence it goes to and its offset there.

    The tree's leaves hold the free room of each sequence, in order; each
    inner node holds the larger of its two children.
    """
    size = 1
    while size < max(1, len(lengths)):
        size *= 2
    room = [capacity] * (2 * size)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[i], 1
        while node < size:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - size, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def cut_into_pieces(docs: DataFrame, vocabulary_path: str | None, id_column: str, text: str, capacity: int,
                    end_token: int, keep_ids: bool) -> DataFrame:
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([end_token], "<u4").tobytes()

    def pieces(batches):
        encoder = TokenEncoder(shared.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found, taken = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    row += 1
                    taken.append(i)
                    found.append((start, len(part) // 4, zlib.crc32(part), total, row, part if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 5 + [pa.binary()])]
            if found:
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "pack_key", "ids"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(taken)), *columns][:6 + keep_ids],
                                                 names[:6 + keep_ids])

    return rows.mapInArrow(pieces, f"doc_id {id_type}, {PIECE_COLUMNS}" + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, id_column: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   documents_per_group: int = DOCUMENTS_PER_GROUP, keep_ids: bool = False, seed: int = 0) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (all of the document, end mark
    included), ``sequence_id`` and ``offset`` (its place there, without gaps
    from 0), and with ``keep_ids`` also ``ids`` in that byte form.

    A null or empty text is its end mark alone.  Repeated rows and rows
    without an id are packed like any other.  An empty table gives no rows.
    Other columns are left out.
    """
    limit_batches(docs.sparkSession)
    groups = max(1, -(-docs.count() // documents_per_group))
    pieces = cut_into_pieces(docs, vocabulary_path, id_column, text, capacity, end_token, keep_ids)
    grouped = pieces.withColumn("pack_key", F.pmod(F.xxhash64("pack_key", F.lit(seed)), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"].tolist(), capacity)
        rows["sequence_id"] = np.array(bins, "int64") * groups + int(key[0])
        rows["offset"] = np.array(offsets, "int64")
        return rows.drop(columns="pack_key")

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema if f.name != "pack_key"]
    return grouped.groupBy("pack_key").applyInPandas(pack, ", ".join([*kept, "sequence_id bigint", "offset bigint"]))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
