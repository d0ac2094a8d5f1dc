"""Counts that describe a text's form: its length, symbols, repeats and letters.

They are exact over the whole text and serve as inputs of the quality rules
and the quality classifier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kwlake.llm.words import Words, map_pieces, mix

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_short_words",
    "longest_word",
)
_ARROW = pa.struct([(name, pa.int64()) for name in COUNTS])
_SPARK = StructType([StructField(name, LongType()) for name in COUNTS])


def _flags(data: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table[data]


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that only match inside one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in runs of five that the text has twice or more."""
    start, hashes = words.runs(REPEAT_WORDS)
    text = words.text_of_word()
    _, which, times = np.unique(_within(text[start], hashes), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words.hash) + 1, dtype=np.int32)
    repeated = start[times[which] > 1]
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WORDS, -1)
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=words.texts)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that hold a word, and those of them that equal an earlier line."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end -= words.data[end - 1] == 0x0A
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.offsets, start, side="right") - 1
    lines = np.bincount(text, minlength=words.texts)
    _, first = np.unique(_within(text, words.hash_bytes(start, end)), return_index=True)
    return lines, lines - np.bincount(text[first], minlength=words.texts)


def count_texts(words: Words) -> pa.Array:
    """One struct of ``COUNTS`` per text."""
    text, data = words.text_of_word(), words.data
    leads = (data & 0xC0) != 0x80
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(leads, out=chars[1:])
    size = chars[words.end] - chars[words.start]
    longest = np.zeros(words.texts, dtype=np.int64)
    np.maximum.at(longest, text, size)
    _, first = np.unique(_within(text, words.hash), return_index=True)
    lines, copies = _lines(words)
    total = lambda weights: np.bincount(text, weights=weights, minlength=words.texts).astype(np.int64)
    values = {
        "n_words": words.counts(),
        "word_chars": total(size),
        "n_symbols": words.per_text(_flags(data, SYMBOLS)),
        "n_dup_lines": copies,
        "n_repeat_words": _repeated_words(words),
        "n_distinct_words": np.bincount(text[first], minlength=words.texts),
        "n_lines": lines,
        "n_upper": words.per_text(_flags(data, bytes(range(0x41, 0x5B)))),
        "n_digits": words.per_text(_flags(data, b"0123456789")),
        "n_punctuation": words.per_text(_flags(data, b"!?.,;:")),
        "n_short_words": total(size <= 3),
        "longest_word": longest,
    }
    return pa.StructArray.from_arrays([pa.array(values[name], pa.int64()) for name in COUNTS], fields=list(_ARROW))


def _count_column(texts: pa.Array) -> pa.Array:
    return map_pieces(texts, count_texts, _ARROW)


def text_counts(text: Column | str) -> Column:
    """A struct of ``COUNTS`` over the whole text; null counts as an empty text (all zero).

    Marked nondeterministic so that Spark computes it once where several
    columns or filters use it.
    """
    return F.arrow_udf(_count_column, _SPARK).asNondeterministic()(text)


def shape_features(counts: Column) -> dict[str, Column]:
    """Ratios that describe a text whatever its length; an empty text has zeros."""
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "log_words": F.log1p(counts["n_words"]),
        "mean_word_chars": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "dup_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeat_word_share": counts["n_repeat_words"] / words,
        "distinct_word_share": counts["n_distinct_words"] / words,
        "words_per_line": counts["n_words"] / F.greatest(counts["n_lines"], F.lit(1)),
        "upper_share": counts["n_upper"] / chars,
        "digit_share": counts["n_digits"] / chars,
        "punctuation_per_word": counts["n_punctuation"] / words,
        "short_word_share": counts["n_short_words"] / words,
        "longest_word": F.log1p(counts["longest_word"]),
    }
