"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Each text becomes its set of distinct word shingles.  Equal sets are one
   node from here on, however many copies there are.
2. A node gets MinHash samples.  Runs of them are band keys.
   All samples are folded into an odd sketch, a bitmap of parities: the bits
   in which two sketches differ tell how many samples differ, and for similar
   sets far more exactly than the few samples of a band do.
3. Within each band key, sketches that differ too much are told apart.  What
   remains connects nodes into loose families.
4. Within each family, pairs are confirmed on their full shingle sets.

Two sets that share 75 % of their union meet in a band key and pass the
sketches with a probability above 0.99999: bands miss 7 such pairs in a
million, sketches less than one.  More similar sets are missed less often.

Steps 3 and 4 compare many nodes with each other in one task.  A large group
is cut into blocks and each task gets two of them, so memory stays bounded,
and only one link per connected node leaves the task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.stages import connected_components, small_or_shuffled, write_stage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

BANDS, BAND_SAMPLES = 44, 5
SAMPLES = 512
SKETCH_BITS = 2048
# Sketches estimate a similarity of 0.75 with a standard error of 0.02; pairs
# are looked at down to five errors below.
SKETCH_MARGIN = 0.11
BLOCK_NODES = 512

_random = np.random.default_rng(20240229)
_MULTIPLIERS = (_random.integers(0, 2**31, SAMPLES, dtype=np.uint64) * 2 + 1).astype(np.uint32)[:, None]
_BAND_MIX = _random.integers(0, 2**63, (BANDS, BAND_SAMPLES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = _random.integers(0, 2**63, BANDS, dtype=np.uint64)
_WORD_MIX = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BIT_SALT = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes."""

    def __init__(self, words: int = SHINGLE_WORDS, cached_words: int = 1_000_000):
        self.words, self.cached_words, self.hashes = words, cached_words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        # Bytes lower-case A-Z only and split at the six ASCII blanks only.
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.hashes
        if len(known) > self.cached_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total += hashes[i:i + count] * _WORD_MIX[i]
        return np.unique(_mix(total))


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """For each of the random permutations the smallest image of any shingle."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(least, (_MULTIPLIERS * short[i:i + 256]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    runs = samples[:BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).astype(np.uint64)
    return _mix((runs * _BAND_MIX).sum(axis=1) + _BAND_SALT).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bit k is the parity of the number of samples that hash to k."""
    bits = _mix(samples.astype(np.uint64) + _BIT_SALT) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1)


def largest_distance(similarity: float) -> int:
    """Differing sketch bits that sets of this similarity have on average."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``node`` (a hash of the whole set; null if empty), ``bands`` and ``sketch``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches):
        shingler = Shingler(words)
        for batch in batches:
            sizes, nodes, bands, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingler(text)
                sizes.append(len(shingles))
                if len(shingles):
                    samples = minhash_samples(shingles)
                    nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63)
                    bands.append(band_keys(samples))
                    sketches.append(odd_sketch(samples).tobytes())
                else:
                    nodes.append(None), bands.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "node", "bands", "sketch"])

    return docs.select("doc_id", "row_key", "text").mapInArrow(
        sketched, f"doc_id {id_type}, row_key bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch binary")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` (the set's hashes as bytes) of each document that has words."""
    def sets(batches):
        shingler = Shingler(words)
        for batch in batches:
            found = [s.tobytes() for s in map(shingler, batch.column("text").to_pylist()) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_64_intdigest(s) - 2**63 for s in found], pa.int64()), pa.array(found, pa.binary())],
                ["node", "shingles"])

    return docs.select("text").mapInArrow(sets, "node bigint, shingles binary")


def in_cells(members: DataFrame, key: str, block: int) -> DataFrame:
    """Deal the nodes of each group to cells of at most about two blocks, so that any two meet in one cell.

    ``n`` is the number of members of the row's group.  Returns ``node``,
    ``cell`` and ``block``, the node's own block.
    """
    dealt = (members.withColumn("blocks", F.ceil(F.col("n") / block))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cell = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select("node", cell.alias("cell"), "block")


def _groups(batches, key: str):
    """The rows of each key, from batches sorted by it."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(cuts[-1])
    if held is not None:
        yield held


def _linked(shingles: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share enough shingles with this one."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    places = np.minimum(np.searchsorted(shingles, joined), len(shingles) - 1)
    shared = np.add.reduceat((shingles[places] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(shingles) + sizes - shared)


def _links_in_cell(cell: pa.Table, percent: int, distance: int) -> list[tuple[int, int]]:
    """One link from each connected node of a cell to the first node of its component."""
    nodes, sizes = cell.column("node").to_numpy(), cell.column("n_shingles").to_numpy()
    if len(nodes) < 2:
        return []
    blocks = cell.column("block").to_numpy()
    across = blocks.min() != blocks.max()
    sketches = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
    sets = None
    if "shingles" in cell.column_names:
        sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
    waiting, links = np.ones(len(nodes), bool), []
    for first in range(len(nodes)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        for i in reached:
            near = np.flatnonzero(waiting)
            if across:
                near = near[blocks[near] != blocks[i]]
            small, large = np.minimum(sizes[near], sizes[i]), np.maximum(sizes[near], sizes[i])
            near = near[100 * small >= percent * large]
            near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= distance]
            if sets is not None and len(near):
                near = near[_linked(sets[i], [sets[j] for j in near], percent)]
            waiting[near] = False
            reached.extend(near.tolist())
        links += [(int(nodes[i]), int(nodes[first])) for i in reached[1:]]
    return links


def links_in_cells(members: DataFrame, percent: int, distance: int) -> DataFrame:
    """Links ``(u, v)`` between nodes that meet in a cell; confirmed on full sets where the rows carry them."""
    def found(batches):
        for cell in _groups(batches, "cell"):
            if links := _links_in_cell(cell, percent, distance):
                u, v = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(found, "u bigint, v bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT, block: int = BLOCK_NODES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without ASCII blanks, A-Z lower-cased.  A document is the
    set of its distinct runs of ``words`` words, or all its words as one run
    if it has fewer.  Documents are linked if the sets share ``percent`` of
    their union.  ``component_id`` is the smallest id among all that links
    reach, the document's own included; ``kept`` marks the document with it.

    A null text, or one without words, has no shingles and is linked with
    nothing.  Rows that repeat an id each keep their own text's component.
    Null ids are never the smallest unless a component has no other; those
    rows are kept if they have no group.  An empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    # Finds a node's text again, also where ids are null or repeated.
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    distance = largest_distance(percent / 100 - SKETCH_MARGIN)
    rows = write_stage(sketch_documents(docs, words), "sketches")
    nodes = write_stage(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]), "nodes")

    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = write_stage(keys.join(shared, "band"), "bands")
    sketches = nodes.select("node", "n_shingles", "sketch")
    cells = in_cells(met, "band", block)
    families = connected_components(links_in_cells(cells.join(sketches, "node"), percent, distance))
    families = write_stage(families, "families")

    row_keys = nodes.join(families, "node", "left_semi").select("row_key").distinct()
    suspects = shingle_sets(docs.join(small_or_shuffled(row_keys), "row_key", "left_semi"), words)
    members = families.join(families.groupBy("root").agg(F.count("*").alias("n")), "root")
    cells = in_cells(members, "root", block).join(sketches, "node").join(suspects.dropDuplicates(["node"]), "node")
    confirmed = connected_components(links_in_cells(cells, percent, distance))

    rooted = nodes.select("node", "first_id").join(confirmed, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("node", "component_id")
    result = rows.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
