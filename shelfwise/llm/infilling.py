"""Training texts for filling in a missing middle, put together by a secondary sort.

A text is cut twice between tokens, and its suffix is moved before the middle
or before everything, so that a model learns to write what belongs between
two given parts.  Cuts and form follow from the document's id alone.

Texts are not rearranged in memory.  Each is cut into pieces of whole tokens,
keyed by document and by position in the output; one shuffle sorts them
within partitions, and each output streams by, piece after piece.  The same
stream is then sorted by where its parts came from, without another shuffle,
and gives back the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts that can be rearranged, this many are; of 100 of these, this many start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
PIECE_CHARS = 65_536
PARTITION_BYTES = 32_000_000

RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


class Layout(NamedTuple):
    """How a text of n tokens is rearranged; cut positions are in code points, and null for a plain text."""

    n: int
    form: str
    prefix_end: int | None
    middle_end: int | None


def token_ends(text: str) -> np.ndarray:
    """Where the tokens of a text end: words with the blanks before them, and blanks at its end."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    last = np.append(blank[1:], True)
    ends = np.flatnonzero(~blank & last) + 1
    return np.append(ends, len(text)) if len(text) and blank[-1] else ends


def lay_out(doc_id, text: str, ends: np.ndarray, seed: int) -> Layout:
    name = "" if doc_id is None else doc_id
    drawn = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    first, second, chance, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(ends)
    if not text or chance % 100 >= REARRANGED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Layout(n, "plain", None, None)
    cuts = sorted((first % (n + 1), second % (n + 1)))
    prefix_end, middle_end = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    return Layout(n, "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm", prefix_end, middle_end)


def pieces_between(text: str, ends: np.ndarray, start: int, stop: int) -> Iterator[str]:
    """The stretch from start to stop in pieces of whole tokens; a token too long for a piece is cut."""
    while start < stop:
        end = min(start + PIECE_CHARS, stop)
        if end < stop:
            whole = np.searchsorted(ends, end, "right")
            if whole and ends[whole - 1] > start:
                end = int(ends[whole - 1])
        yield text[start:end]
        start = end


def output_pieces(text: str, ends: np.ndarray, layout: Layout) -> Iterator[str]:
    """The rearranged text, piece by piece.  Each mark is a piece of its own."""
    if layout.form == "plain":
        yield from pieces_between(text, ends, 0, len(text))
        return
    prefix = PREFIX, 0, layout.prefix_end
    suffix = SUFFIX, layout.middle_end, len(text)
    middle = MIDDLE, layout.prefix_end, layout.middle_end
    for mark, start, stop in (suffix, prefix, middle) if layout.form == "spm" else (prefix, suffix, middle):
        yield mark
        yield from pieces_between(text, ends, start, stop)


def document_partition(key: tuple) -> int:
    """All pieces of a document share a partition; neighbouring documents are spread."""
    return (key[0] * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 32


def sorted_pieces(docs: DataFrame, id_column: str, text: str, seed: int) -> RDD:
    """((document's number, position), piece) in order; position -1 holds the document's id and layout."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    rows = docs.select(F.monotonically_increasing_id(), F.col(id_column), F.coalesce(text, F.lit("")))

    def pieces(row) -> Iterator[tuple]:
        number, doc_id, whole = row
        ends = token_ends(whole)
        layout = lay_out(doc_id, whole, ends, seed)
        yield (number, -1), (doc_id, layout)
        for position, piece in enumerate(output_pieces(whole, ends, layout)):
            yield (number, position), piece.encode()

    return rows.rdd.flatMap(pieces).repartitionAndSortWithinPartitions(partitions, document_partition)


def columns_of(doc_id, layout: Layout) -> tuple:
    plain = layout.form == "plain"
    return (doc_id, layout.n, layout.form, layout.prefix_end, None if plain else layout.middle_end - layout.prefix_end)


def infilling_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars`` and the rearranged ``text`` of every row of docs.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for a text left as it is: empty ones, those that
    hold one of the marks, and by chance half of the others.  ``n`` counts
    tokens.  A null text is empty.  Repeated rows each give a row, rows with
    equal ids are cut at the same tokens, and a null id counts as an empty
    one.  An empty table gives no rows.  Other columns are left out.
    """
    def assembled(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, document in groupby(pieces, lambda piece: piece[0][0]):
            about = next(document)[1]
            yield *columns_of(*about), b"".join(piece for _, piece in document).decode()

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.sparkSession.createDataFrame(sorted_pieces(docs, id_column, text, seed).mapPartitions(assembled),
                                             f"doc_id {id_type}, {RESULT}, text string", verifySchema=False)


def infilling_digests(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """As ``infilling_texts``, with SHA-256 digests of the output and of the text restored from it.

    No text is held as a whole: both digests are taken from streams of pieces.
    """
    origin = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}

    def digested(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for number, document in groupby(pieces, lambda piece: piece[0][0]):
            doc_id, layout = next(document)[1]
            digest, part = hashlib.sha256(), 0
            for (_, position), piece in document:
                digest.update(piece)
                if layout.form != "plain" and piece in origin:
                    part = origin[piece]
                else:
                    yield (number, part, position), piece
            yield (number, len(origin), 0), (*columns_of(doc_id, layout), digest.hexdigest())

    def restored(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, document in groupby(pieces, lambda piece: piece[0][0]):
            digest = hashlib.sha256()
            for (_, part, _), piece in document:
                if part == len(origin):
                    yield *piece, digest.hexdigest()
                else:
                    digest.update(piece)

    outputs = sorted_pieces(docs, id_column, text, seed)
    by_origin = outputs.mapPartitions(digested, preservesPartitioning=True).repartitionAndSortWithinPartitions(
        outputs.getNumPartitions(), document_partition)
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        by_origin.mapPartitions(restored), f"doc_id {id_type}, {RESULT}, output_sha256 string, restored_sha256 string",
        verifySchema=False)


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the output and of the restored text."""
    return infilling_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
