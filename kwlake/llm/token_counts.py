"""How many tokens a byte-level BPE tokenizer makes of each text.

The tokenizer first splits a text into pre-tokens (a word with the space
before it, a number, a run of signs) and encodes each by itself, so a text's
count is the sum over its pre-tokens. Words repeat, so most counts are looked
up in two tiers, both where the text already is: a table of the pre-tokens
that are frequent in a sample, broadcast to all tasks, and behind it a cache
in each Python worker, which encodes what it hasn't met yet. No pre-token is
ever shuffled. Which ones the table holds decides the speed, never a count.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kwlake.llm.sampling import sample_rows

# The table of frequent pre-tokens: from how many texts, how many entries, and how many characters each may have.
SAMPLE_TEXTS = 2000
TABLE_SIZE = 1 << 16
LONGEST_KEPT = 32
# Pre-tokens that a worker's cache holds before it starts anew.
CACHE_SIZE = 1 << 19

_workers: dict[str, _PieceCounts] = {}

# The split of byte-level BPE: endings after an apostrophe, letters, numbers and other signs (each with one space before), white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class _PieceCounts(dict):
    """A worker's token counts by pre-token: the broadcast table, and what the
    worker met beside it, which is encoded once and then kept."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.settled: set[str] = set()

    def __missing__(self, piece: str) -> int:
        count = self.encoded(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= CACHE_SIZE + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def splits_alike(self, text: str) -> bool:
        """Whether PRE_TOKENS splits as the tokenizer does: they may disagree on
        characters younger than Python's Unicode tables, and on added tokens."""
        if not text.isascii() and not self.settled.issuperset(text):
            new = set(text) - self.settled
            if any(unicodedata.category(c) == "Cn" for c in new):
                return False
            self.settled |= new
        return not any(token in text for token in self.added)

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits_alike(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


def _worker_counts(table: str, path: str, frequent: Broadcast) -> _PieceCounts:
    """This worker process's counts for a broadcast table, kept from task to task."""
    if table not in _workers:
        _workers.clear()
        _workers[table] = _PieceCounts(path, frequent.value)
    return _workers[table]


def byte_level_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def frequent_pre_tokens(texts: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a sample of ``texts`` (one text column).

    The sample has ``SAMPLE_TEXTS`` texts at most; they are counted in tasks, and
    ``TABLE_SIZE`` short pre-tokens at most come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(piece for piece in PRE_TOKENS.findall(text.as_py() or "") if len(piece) <= LONGEST_KEPT)
        top = [piece for piece, _ in seen.most_common(TABLE_SIZE)]
        counts = _PieceCounts(tokenizer_path, {})
        yield pa.RecordBatch.from_pydict({"piece": pa.array(top, pa.string()), "tokens": pa.array([counts[p] for p in top], pa.int64())})

    return dict(sample_rows(texts, SAMPLE_TEXTS).coalesce(1).mapInArrow(count, "piece string, tokens long").collect())


def token_count(text: Column | str, texts: DataFrame, tokenizer_path: str) -> Column:
    """The number of tokens of ``text``, a column of ``texts``; 0 for null and empty texts.

    ``tokenizer_path`` is a ``tokenizers`` file of the byte-level kind without a
    prefix space, readable on every worker. Counts are those of its ``encode``
    without added special tokens, truncation or padding; special strings inside
    a text are one token each, as by default.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pre_tokens(texts.select(text), tokenizer_path))
    table = uuid.uuid4().hex

    def count(values: pa.Array) -> pa.Array:
        counts = _worker_counts(table, tokenizer_path, frequent)
        return pa.array((counts.tokens(value.as_py()) for value in values), pa.int64())

    return F.arrow_udf(count, "long").asNondeterministic()(text)
