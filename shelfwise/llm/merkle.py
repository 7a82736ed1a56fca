"""Document fingerprints as Merkle trees.

A text's lines are its paragraphs, runs of paragraphs are sections, and the
leaves are pieces of a few words.  A leaf's digest is that of its text; each
paragraph's, each section's and the root's is that of the digests below.  Equal roots mean
equal texts; where roots differ, the branches that differ show where.  A
section ends after a paragraph whose digest starts with 0, so inserting a
paragraph changes the sections around it only.

A piece ends after a word whose hash says so, so an edit changes the pieces
around it only, and the leaves that two trees share tell how alike the texts
are even if all their paragraphs differ a little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words end after a blank; in scripts without blanks each character is one.
WORD_END = r"(?<=[ \p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
# One word in so many ends a piece.  Text that repeats itself may have no such
# word, so pieces also end after so many characters.
WORDS_IN_PIECE, LONGEST_PIECE = 4, 400


def _leaves(text: Column) -> Column:
    """The digests of each paragraph's pieces; null counts as empty, and an empty paragraph has none."""
    def digests(paragraph):
        marked = F.transform(F.split(paragraph, WORD_END), lambda word: F.when(
            F.xxhash64(word) % WORDS_IN_PIECE == 0, F.concat(word, F.lit("\n"))).otherwise(word))
        found = F.regexp_extract_all(F.array_join(marked, ""), F.lit(f"[^\n]{{1,{LONGEST_PIECE}}}+"), F.lit(0))
        return F.transform(found, lambda piece: F.sha2(piece, 256))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), digests)


def _paragraphs(leaves: Column) -> Column:
    return F.transform(leaves, lambda digests: F.sha2(F.array_join(digests, ""), 256))


def merkle_tree(text: Column) -> Column:
    """A struct of ``root``, ``sections`` (digest and number of paragraphs each) and ``paragraphs`` (digests)."""
    return F.transform(F.array(_paragraphs(_leaves(text))), _tree)[0]


def _sections(paragraphs: Column) -> Column:
    """Each section as its paragraphs' digests in one string."""
    marked = F.transform(paragraphs, lambda d: F.when(d.startswith("0"), F.concat(d, F.lit(" "))).otherwise(d))
    return F.split(F.rtrim(F.array_join(marked, "")), " ")


def _root(section_digests: Column) -> Column:
    return F.sha2(F.array_join(section_digests, ""), 256)


def _tree(paragraphs: Column) -> Column:
    sections = F.transform(_sections(paragraphs), lambda s: F.struct(
        F.sha2(s, 256).alias("digest"), (F.length(s) / 64).cast("int").alias("n_paragraphs")))
    return F.struct(_root(sections["digest"]).alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"))


def _fingerprint(leaves: Column) -> Column:
    return _root(F.transform(_sections(_paragraphs(leaves)), lambda s: F.sha2(s, 256)))


def _pieces(leaves: Column) -> Column:
    return F.array_distinct(F.transform(F.flatten(leaves), lambda digest: F.xxhash64(digest)))


def fingerprint(text: Column) -> Column:
    """The root of the text's tree, in hexadecimal; null counts as empty."""
    return _fingerprint(_leaves(text))


def pieces(text: Column) -> Column:
    """The distinct leaves of the text's tree, as short hashes of their digests; none for an empty or null text."""
    return _pieces(_leaves(text))


def likeness(pieces_a: Column, pieces_b: Column) -> Column:
    """Share of the larger text's pieces that both have, 0 to 1; two empty texts are alike."""
    larger = F.greatest(F.size(pieces_a), F.size(pieces_b))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(pieces_a, pieces_b)) / larger)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the paragraphs of the new tree that the old one lacks; none if the roots are equal.

    Only sections whose digests the old tree lacks are looked into.
    """
    known = old["sections"]["digest"]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("found"))

    def look(state, section):
        numbers = F.sequence(state["at"], state["at"] + section["n_paragraphs"] - 1)
        changed = F.filter(numbers, lambda i: ~F.array_contains(old["paragraphs"], F.get(new["paragraphs"], i)))
        return F.struct((state["at"] + section["n_paragraphs"]).alias("at"),
                        F.when(F.array_contains(known, section["digest"]), state["found"])
                        .otherwise(F.concat(state["found"], changed)).alias("found"))

    walked = F.aggregate(new["sections"], start, look, lambda state: state["found"])
    return F.when(old["root"] == new["root"], F.array().cast("array<int>")).otherwise(walked)


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs with ``fingerprint`` and ``pieces`` of a text column; such columns of docs are replaced."""
    both = F.transform(F.array(_leaves(F.col(text))), lambda leaves: F.struct(
        _fingerprint(leaves).alias("root"), _pieces(leaves).alias("pieces")))[0]
    return docs.withColumn("pieces", both).withColumns({"fingerprint": F.col("pieces.root"), "pieces": F.col("pieces.pieces")})
