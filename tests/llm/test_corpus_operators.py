"""Corpus operators against brute force on small invented texts, odd rows included."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import (exact_duplicates, line_quality, merkle, mixing, near_duplicates, packing, reply_trees, sharding,
                           token_counts, toxicity, vocabulary)
from shelfwise.llm.labelled import training_sample

WORDS = [f"{a}{b}" for a in "ka lo mi re tu sol ver".split() for b in "den ster ling o".split()]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD = [None, "", "  ", "\n\n", "a", " a  b\t\nc ", "x" * 30_000, "é🙂漢字   don't <|endoftext|> 12.5%", prose(1, 9000)]


def table(spark, texts, **more):
    """doc_id, text and columns whose names operators use themselves."""
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string, row int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary.default_path())


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark, tokenizer):
    texts = ODD + [prose(i, 50) + "  \n" + prose(i + 1, 5) for i in range(20)]
    for r in token_counts.count_tokens(table(spark, texts)).collect():
        assert r.n_tokens == len(ids(tokenizer, r.text)), r.text[:50]
        assert (r.n_bytes, r.over_limit) == (len((r.text or "").encode()), r.n_tokens > 512)
    assert token_counts.count_tokens(table(spark, texts).limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    texts = ODD + [prose(i, 3 * i) for i in range(300)] + ["same"] * 40
    pieces = packing.pack_documents(table(spark, texts), documents_per_group=100, keep_ids=True).collect()
    documents, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        documents.setdefault(p.doc_id, []).append((p.start, p.ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        want = b"".join(n.to_bytes(4, "little") for n in [*ids(tokenizer, text), 1])
        assert b"".join(part for _, part in sorted(documents[i])) == want
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 200_000 + "b c", "a" + "\n" * 200_000 + "b",
                                  "a" + " " * 200_000 + "<|endoftext|> b", "a b" + " \n\t" * 100_000])
def test_ids_of_endless_white_space_equal_the_library(tokenizer, text):
    encoder = packing.TokenEncoder(vocabulary.read_vocabulary())
    assert encoder.encode(text) == b"".join(n.to_bytes(4, "little") for n in ids(tokenizer, text))


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    lengths = [random.Random(5).randint(1, 100) for _ in range(500)]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room = []
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        place = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [100] * (place == len(room))
        assert (bins[i], offsets[i]) == (place, 100 - room[place])
        room[place] -= lengths[i]


def shingles(text):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates_equal_brute_force(spark, block):
    texts = list(ODD)
    for group in range(8):
        words = prose(group, 120).split()
        for copy in range(12):  # made-up copies with more and more changed words
            changed = list(words)
            for i in range(copy):
                changed[(i * 37 + copy) % 120] = f"new{copy}{i}"
            texts.append(" ".join(changed))
    texts += [texts[-1].upper(), "A", "three short words", "three short  words"]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = near_duplicates.near_duplicate_groups(table(spark, texts), block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_whose_sketches_differ_much(spark):
    # Made-up pairs that share 60 of 80 shingles, chosen for sketches that differ in far more bits than usual.
    texts = [" ".join([f"w{pair}x{i}" for i in range(64)] + [f"{end}{pair}x{i}" for i in range(10)])
             for pair in (131, 271, 2460, 5468) for end in "ab"]
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(8)}


def test_near_duplicates_without_an_id_keep_their_links(spark):
    words = prose(5, 100)
    rows = [(1, words), (None, words + " end"), (None, prose(6, 100)), (3, prose(7, 100)), (3, prose(8, 100))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (3, 3, True), (3, 3, True)]


def test_exact_duplicates_equal_brute_force(spark):
    long = prose(3, 9000)
    texts = ODD + [long, long.replace(" ", "\n"), long + " ", long[:-1] + "?", "a b c", "abc", "ab c", None]
    blanks = str.maketrans("", "", " \t\n\v\f\r")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(blanks), []).append((-len(text or ""), i))
    rows = exact_duplicates.exact_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items() for _, i in g}
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id bigint, text string")
    assert sorted(r.kept for r in exact_duplicates.exact_duplicate_groups(repeated).collect()) == [False, False, True, True]


def test_shards_hold_every_row_once_and_evenly(spark):
    docs = table(spark, ODD + ["same"] * 200)
    rows = sharding.shuffled_shards(docs, 7, bucket_bytes=5000).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(209)) and rows[0].node == "clash"
    assert {len(s) for s in slots.values()} == {29, 30} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffled_shards(docs.limit(0), 7).count() == 0


def test_mixing_reaches_the_target_shares(spark):
    rows = [(i, "word " * 5, "big" if i % 10 else None if i % 20 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    counts = dict(mixing.mix_sources(docs, {"big": 1.0, "small": 1.0, None: 2.0}).groupBy("source").count().collect())
    assert all(abs(counts[s] - want) < 400 for s, want in {"big": 5000, "small": 5000, None: 10_000}.items())
    table_of_3 = docs.limit(1).select(mixing.poisson_table(F.lit(3.0)).alias("p")).first().p
    assert abs(table_of_3[0] - 0.0497871) < 1e-6 and abs(table_of_3[3] - 0.6472319) < 1e-6 and table_of_3[-1] > 1 - 1e-12
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    # Made-up junk: shouting and words repeated over and over.
    good = [prose(i, 60) + ".\n" + prose(-i, 40) + "." for i in range(80)]
    bad = [prose(i, 10) + ".\n" + (prose(i, 90).upper() if i % 2 else "spam " * 90) for i in range(80)]
    field = line_quality.train_line_field([(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]])
    scores = line_quality.score_quality(table(spark, good[40:] + bad[40:] + ODD), field).select("doc_id", "score").collect()
    right = sum((r.score >= 0.5) == (r.doc_id < 40) for r in scores if r.doc_id < 80)
    assert right >= 78 and all(0 <= r.score <= 1 for r in scores) and len(scores) == 89
    assert 0 <= line_quality.train_line_field([]).scores([""])[0] <= 1


def test_toxicity_knows_misspellings(spark):
    # Invented insults; the held-out texts hold spellings that training never saw.
    clean = [prose(i, 60) for i in range(100)]
    toxic = [prose(i, 30) + " " + ["grumblefink", "snotwaddle"][i % 2] + " " + prose(-i, 30) for i in range(100)]
    model = toxicity.train_subwords([(t, 0) for t in clean[:80]] + [(t, 1) for t in toxic[:80]])
    unseen = [t.replace("fink", "finkk").replace("snot", "sn0t") for t in toxic[80:]]
    rows = toxicity.score_toxicity(table(spark, clean[80:] + unseen + ODD[:4]), model).select("doc_id", "score").collect()
    assert all((r.score >= 0.5) == (20 <= r.doc_id < 40) for r in rows)


def test_toxicity_without_blanks_between_words(spark):
    # Made-up characters in random order; a made-up bad word stands between blanks in training only.
    draw = random.Random(4)
    texts = [["".join(draw.choices([chr(0x4E00 + i) for i in range(300)], k=9)) for _ in range(5)] for _ in range(200)]
    samples = [(" ".join([*words, "\u9f8d\u9f99\u9f20"] if i % 2 else words), i % 2) for i, words in enumerate(texts[:160])]
    unseen = ["".join([*words[:2], "\u9f8d\u9f99\u9f20", *words[2:]] if i % 2 else words) for i, words in enumerate(texts[160:])]
    scores = toxicity.train_subwords(samples).scores(unseen)
    assert [s >= 0.5 for s in scores] == [i % 2 == 1 for i in range(40)]


def test_toxicity_by_how_often_words_occur():
    # Made-up texts from the same words, of which the toxic ones say "grim" more often.
    def text(i, grim):
        return " ".join(random.Random(i).sample(["grim"] * grim + ["plain"] * (20 - grim), 20))

    samples = [(text(i, 14 if i % 2 else 4), i % 2) for i in range(100)]
    low, high = toxicity.train_subwords(samples).scores([text(1000, 4), text(1001, 14)])
    assert low < 0.5 <= high


def test_documents_get_a_toxicity_decision(spark, tmp_path):
    texts = [prose(i, 20) + " grumblefink" * (i % 2) for i in range(120)]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(120))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.predicted == (r.score >= 0.5) == r.doc_id % 2


def test_training_leaves_held_out_documents_alone(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(300)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    taken = training_sample(docs, labels, "quality", 3, 1, per_class=50)
    assert len(taken) == 100 and all(zlib.crc32(t.encode()) % 3 != 1 and int(t) % 2 == y for t, y in taken)


def test_best_branch_of_a_reply_tree(spark):
    # A made-up tree: 1 - 2 - 4 - 5 and 1 - 3, then an orphan and two messages that answer each other.
    rows = [(1, 1, None, "user", "hi <|end|>", 0.0), (1, 2, 1, "assistant", "<\\|low", 0.0), (1, 3, 1, "assistant", "high", 3.0),
            (1, 4, 2, None, None, None), (1, 5, 4, "assistant", "late", 9.0), (2, 1, 99, "assistant", "alone", 1.0),
            (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, "
                                           "score double")
    read = reply_trees.format_branches(messages, branches=2).select(
        "tree_id", "branch", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.read_learned(F.col("formatted"), F.col("learned")).alias("learned")).orderBy("tree_id", "branch").collect()
    assert [(r.tree_id, r.branch, [tuple(t) for t in r.turns], r.learned) for r in read] == [
        (1, 1, [("user", "hi <|end|>"), ("assistant", "<\\|low"), ("", ""), ("assistant", "late")], ["<\\|low", "late"]),
        (1, 2, [("user", "hi <|end|>"), ("assistant", "high")], ["high"]),
        (2, 1, [("assistant", "alone")], ["alone"])]


def test_long_and_short_threads_come_back_whole(spark):
    lengths = {1: 70, 2: 1, 3: 2, 4: 33}
    rows = [(c, i, "assistant" if i % 2 else "user", f"{c}.{i}") for c, n in lengths.items() for i in range(n)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    written = reply_trees.format_branches(reply_trees.thread_turns(turns))
    read = written.select("tree_id", reply_trees.read_turns(F.col("formatted"))["text"].alias("texts")).collect()
    assert {r.tree_id: r.texts for r in read} == {c: [f"{c}.{i}" for i in range(n)] for c, n in lengths.items()}
    assert reply_trees.format_branches(reply_trees.thread_turns(turns.limit(0))).count() == 0


def test_fingerprints_and_changed_paragraphs(spark):
    old = "\n".join(prose(i, 12) for i in range(40))
    lines = old.split("\n")
    lines[17] = "changed"
    lines.insert(30, "new")
    pair = spark.createDataFrame([(old, "\n".join(lines)), (old, old), (None, "")], "a string, b string")
    tree_a, tree_b = merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b"))
    rows = pair.select(merkle.changed_paragraphs(tree_a, tree_b).alias("changed"),
                       (merkle.fingerprint(F.col("a")) == merkle.fingerprint(F.col("b"))).alias("same"),
                       (merkle.fingerprint(F.col("a")) == tree_a["root"]).alias("root"),
                       merkle.likeness(merkle.pieces(F.col("a")), merkle.pieces(F.col("b"))).alias("like")).collect()
    assert [(r.changed, r.same, r.root) for r in rows] == [([17, 30], False, True), ([], True, True), ([], True, True)]
    assert 0.9 < rows[0].like < 1 and rows[1].like == rows[2].like == 1


def test_likeness_outlives_an_insertion_at_the_front(spark):
    texts = [prose(4, 400), "la " * 2000, "".join(chr(0x4E00 + ord(c) * 7) for c in prose(5, 90))]
    rows = merkle.with_fingerprints(spark.createDataFrame([(t, "new " + t) for t in texts], "text string, edited string"))
    rows = merkle.with_fingerprints(rows.withColumnsRenamed({"pieces": "own", "fingerprint": "root"}), "edited")
    found = rows.select("*", merkle.likeness(F.col("own"), F.col("pieces")).alias("like"),
                        merkle.fingerprint(F.col("edited")).alias("again")).collect()
    assert all(r.root != r.fingerprint == r.again for r in found)
    # The text of one repeated word has few distinct pieces, so its two changed ends weigh more.
    like = {r.text: r.like for r in found}
    assert like[texts[0]] > 0.9 and like[texts[1]] > 0.5 and like[texts[2]] > 0.9, list(like.values())


def test_pipeline_stages_pass_documents_on(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = [prose(i, 80) for i in range(60)] + [prose(0, 80) + " "] + [prose(1, 80) + " end"] + ["JUNK!! " * 60] * 9 + ODD
    docs = table(spark, texts).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"),
                                      F.length("text").cast("bigint").alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 71").select("doc_id", (F.col("doc_id") < 62).cast("int").alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.select("doc_id").collect()}
    assert set(range(2, 60)) <= left and not left & set(range(62, 71)) and len(left & {0, 60}) == len(left & {1, 61}) == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
