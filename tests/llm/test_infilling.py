"""Infilling texts against a plain rearrangement of each text in one go."""

import hashlib
import re

import pytest

from shelfwise.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Made-up texts; some hold the marks, or parts of them at places where cuts can fall.
TEXTS = [None, "", " ", "\n\n\t", "one", " one", "one ", "a b\x0bc\x0cd", "é🙂 漢字 x y z", "with <S> inside", "<P", "<M>",
         "< S> <P <M < S", "x" * 200_000, " " * 150_000, "word " * 60_000, "y" * 70_000 + " end"]
TEXTS += [f"text {i} has some words, and\nlines <S {'more ' * (i % 7)}" for i in range(200)]


def rearranged(doc_id, text):
    text, name = text or "", "" if doc_id is None else doc_id
    tokens = TOKEN.findall(text)
    drawn = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS * 2)] + [(None, "no id here", "clash", 1)] * 2
    return spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int").repartition(3)


def test_texts_equal_those_rearranged_at_once(docs):
    want = sorted((str(r.doc_id), *map(str, rearranged(r.doc_id, r.text))) for r in docs.collect())
    assert sorted(tuple(map(str, row)) for row in infilling.infilling_texts(docs).collect()) == want
    assert {row[2] for row in want} == {"plain", "spm", "psm"}


def test_digests_are_of_output_and_original(docs):
    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    want = sorted((str(r.doc_id), digest(rearranged(r.doc_id, r.text)[4]), digest(r.text)) for r in docs.collect())
    found = infilling.infilling_digests(docs).select("doc_id", "output_sha256", "restored_sha256").collect()
    assert sorted((str(a), b, c) for a, b, c in found) == want


def test_an_empty_table_gives_no_rows(docs):
    assert infilling.infilling_digests(docs.limit(0)).count() == infilling.infilling_texts(docs.limit(0)).count() == 0


def test_restoring_needs_no_second_shuffle(docs):
    lineage = infilling.infilling_digests(docs).rdd.toDebugString().decode()
    assert lineage.count("PythonPartitioner") + lineage.count("ShuffledRDD") <= 2
