"""Byte-level BPE vocabularies, read once by the Spark driver and sent to the tasks.

A vocabulary file is a few MB whatever the size of the corpus, so tasks get
its parsed parts by broadcast and need no file of their own.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

# How byte-level BPE cuts a text before merging: contractions, words, numbers,
# other runs (each with one leading space) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DEFAULT_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class ByteBpe:
    """Tokens as bytes with their ids, merges as (left id, right id, merged id) in order, special strings with ids."""

    tokens: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str | None = None) -> ByteBpe:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
    with open(path or default_path(), encoding="utf-8") as file:
        parsed = json.load(file)
    ids = parsed["model"]["vocab"]
    byte_of = _byte_of_character()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    tokens = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
    return ByteBpe(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None):
    return spark.sparkContext.broadcast(read_vocabulary(path))


class WordCache(dict):
    """What a function gives for each distinct blank-separated word, so that it runs once per word and task process.

    A blank between two visible characters always starts a new token, hence a
    text's tokens are those of its words, each with its leading blank.  For
    words where this does not hold (empty ones and ones with white space at
    an end, which stand beside other white space) the value is None, and
    callers take the text as a whole.  The cache empties itself when full.
    """

    def __init__(self, function, limit: int = 1_000_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        if not word or word[0].isspace() or word[-1].isspace():
            value = None
        else:
            value = self.function(" " + word)
        self[word] = value
        return value
