"""Long passages that several documents share, by sparse suffix arrays.

Only suffixes at content-selected places are kept: of every ``SPACING`` words
in a row, the one with the smallest hash. A shared passage selects the same
places in all its documents, so sorting these few suffixes and comparing
neighbours finds every shared passage. Around the places found, matches are
extended to the left and right, one word at a time, as long as whole passages
of the least length agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwlake.llm.storage import stored
from kwlake.llm.suffixes import shared_beginnings
from kwlake.llm.words import Words, pieces, split_words

# Words that a passage must have to be reported.
PASSAGE_WORDS = 50
# A place is selected among so many neighbouring words, by the hash of the words that start there.
SPACING = 16
SELECTING_WORDS = 4


def selected_places(words: Words) -> np.ndarray:
    """The words that start the smallest hash among ``SPACING`` in a row of one text."""
    start, hashes = words.runs(SELECTING_WORDS)
    if len(start) < SPACING:
        return np.zeros(0, dtype=np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, SPACING)
    text = words.text_of_word()[start]
    inside = np.flatnonzero(text[: len(rows)] == text[SPACING - 1 :])
    chosen = np.concatenate([rows[part].argmin(axis=1) + part for part in np.array_split(inside, len(inside) // 65536 + 1)])
    return start[np.unique(chosen)]


def _suffix_rows(words: Words, owners: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    text = words.text_of_word()[start]
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(owners[text]), pa.array((start - words.first[text]).astype(np.int32))], names=["beginning", "owner", "place"]
    )


def _sparse_suffixes(depth: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, row = batch.column("owner").to_numpy(), 0
            for data, offsets in pieces(batch.column("text")):
                words = split_words(data, offsets)
                start, hashes = words.runs(depth)
                kept = np.isin(start, selected_places(words), assume_unique=True)
                yield _suffix_rows(words, owners[row:], start[kept], hashes[kept])
                row += words.texts

    return suffixes


def _nearby_passages(length: int, depth: int):
    """All passages of ``length`` words that overlap a found place by enough to hold it."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, row = batch.column("owner").to_numpy(), batch.column("places"), 0
            for data, offsets in pieces(batch.column("text")):
                words = split_words(data, offsets)
                own = places.slice(row, words.texts)
                count = np.diff(own.offsets.to_numpy())
                found = own.flatten().to_numpy() + np.repeat(words.first[:-1], count)
                # A passage starts up to SPACING words before its first place, and ends as much after its last.
                edges = np.zeros(len(words.hash) + length + 1, dtype=np.int64)
                np.add.at(edges, np.maximum(found - SPACING, 0), 1)
                np.add.at(edges, np.minimum(found + depth + SPACING - length, len(words.hash)) + 1, -1)
                start, hashes = words.runs(length)
                near = np.cumsum(edges)[start] > 0
                yield _suffix_rows(words, owners[row:], start[near], hashes[near])
                row += words.texts

    return passages


def _join_places(length: int):
    """Overlapping passages of a document, given by their starts, as longer ones."""

    def join(starts: pa.Array) -> pa.Array:
        joined = []
        for places in starts:
            at = np.sort(places.values.to_numpy())
            breaks = np.flatnonzero(np.diff(at) > length) + 1
            joined.append([{"start_word": int(part[0]), "end_word": int(part[-1]) + length} for part in np.split(at, breaks)])
        return pa.array(joined, pa.list_(pa.struct([("start_word", pa.int64()), ("end_word", pa.int64())])))

    return F.arrow_udf(join, "array<struct<start_word:long,end_word:long>>")


def repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every stretch of a document that other documents also have, in passages of at least ``passage_words`` words.

    ``documents`` has doc_id and text. Returns doc_id, start_word and end_word
    (words between white space, from 0, end excluded), n_words, also_in, the
    id of another document that has a passage of this stretch, and partners,
    the ids of such documents: for every passage one, which is the same for
    all others that have it. Rows equal in id and text count as one document;
    documents without an id take part, and stand in also_in and partners only
    as null. Null and short texts have none.
    """
    depth = passage_words - SPACING + 1
    if depth < SELECTING_WORDS:
        raise ValueError(f"passages must have at least {SPACING + SELECTING_WORDS - 1} words")
    texts = documents.filter("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("owner"))
    suffixes = stored(texts.select("owner", "text").mapInArrow(_sparse_suffixes(depth), "beginning long, owner long, place int"), "suffixes")
    # What is shared is stored, so that joins can split a beginning that very many documents have.
    found = suffixes.join(stored(shared_beginnings(suffixes).select("beginning"), "shared-suffixes"), "beginning").groupBy("owner").agg(F.collect_set("place").alias("places"))
    near = texts.select("owner", "text").join(stored(found, "places"), "owner")
    passages = stored(near.mapInArrow(_nearby_passages(passage_words, depth), "beginning long, owner long, place int"), "passages")
    shared = passages.join(stored(shared_beginnings(passages), "shared-passages"), "beginning")
    other = F.when(F.col("owner") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    # Passages are joined for each pair of documents first, then over all partners of a document.
    pairs = (
        shared.groupBy("owner", other.alias("other")).agg(F.collect_set("place").alias("places"))
        .select("owner", "other", F.explode(_join_places(passage_words)("places")).alias("part")).select("owner", "other", "part.*")
    )
    in_order = Window.partitionBy("owner").orderBy("start_word", "end_word", "other")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = pairs.withColumn("begins", F.when(F.col("start_word") <= reached, 0).otherwise(1))
    parts = begins.withColumn("stretch", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    names = texts.select("owner", "doc_id").distinct()
    stretches = (
        parts.join(names.select(F.col("owner").alias("other"), F.struct("doc_id").alias("partner")), "other")
        .groupBy("owner", "stretch")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min(F.struct("other", "partner")).alias("first"), F.collect_set("partner").alias("partners"))
    )
    n_words = (F.col("end_word") - F.col("start_word")).alias("n_words")
    return stretches.join(names, "owner").select(
        "doc_id", "start_word", "end_word", n_words, F.col("first.partner.doc_id").alias("also_in"), F.col("partners.doc_id").alias("partners")
    )
