"""Phrase mining against a count of every phrase."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm.collocations import strongest_phrases

ODD = [None, "", " \t ", "...", "\n\n", "one", "a b", "É é", "x" * 50_000, "tab\tbetween\tWords", "nul\x00byte here"]


def counted(texts):
    counts = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def by_brute_force(rows, least, top):
    result = {}
    for lang in {lang or "und" for lang, _ in rows}:
        f = counted([text for own, text in rows if (own or "und") == lang])
        scored = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = any(100 * b >= 80 * a and b >= least and len(q) > len(phrase)
                         and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in f.items())
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        words = sum(n for phrase, n in f.items() if len(phrase) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, words, -score)
    return result


@pytest.mark.parametrize("top, frontier", [(10, 3), (25, None), (10_000, None)])
def test_phrases_equal_brute_force(spark, top, frontier):
    draw = random.Random(3)
    words = "the of Red fox new york city hall and über so-called 12% x".split()
    rows = [("en", text) for text in ODD] + [(None, "lone words only here"), ("und", "lone words again. Lone words"), ("xx", None)]
    for i in range(150):  # made-up sentences, some with set phrases
        said = draw.choices(words, [9, 8, 1, 1, 1, 1, 1, 1, 5, 1, 1, 1, 1], k=30)
        said[draw.randrange(30)] = draw.choice(["new york city hall", "Red fox,", "so-called über x", "the.\nthe"])
        rows.append((draw.choice(["en", "de", None]), " ".join(said)))
    rows += [("hot", "again and again and again")] * 60
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "n bigint, lang string, text string, rank int")
    found = strongest_phrases(docs.repartition(3), top, least_count=3, first_frontier=frontier).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == by_brute_force(rows, 3, top)
    assert len(found) == len({(r.lang, r["rank"]) for r in found})


def test_no_texts_no_phrases(spark):
    assert strongest_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
