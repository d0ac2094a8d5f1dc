"""Judging URLs by rules, and by character models where no rule fits.

Two variable-order Markov models learn how accepted and rejected URLs are
spelled. A URL's score is the difference of its log-likelihoods per character;
the limit between accepting and rejecting is set on labelled URLs that the
models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.storage import stored
from kwlake.llm.words import mix, pieces

ORDER = 5
# One in this many labelled URLs sets the limit instead.
CALIBRATION_SHARE = 4

# Words of host names that mark a site as unwanted in a text corpus.
UNWANTED_HOST_TERMS = (
    "ads", "adult", "bet", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "track", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ``://`` and the path after it; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every character: its URL, itself, and hashes of the 0 to ``ORDER`` characters before it."""
    data, sizes = [], []
    for piece, offsets in pieces(urls):
        data.append(piece)
        sizes.append(np.diff(offsets))
    size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    text = np.concatenate(data) if data else np.zeros(0, np.uint8)
    # Each URL ends with a line break, so that endings are learned too.
    owner = np.repeat(np.arange(len(size)), size + 1)
    last = np.cumsum(size + 1) - 1
    chars = np.full(len(owner), 0x0A, dtype=np.uint64)
    inner = np.ones(len(owner), dtype=bool)
    inner[last] = False
    chars[inner] = text
    place = np.arange(len(owner)) - np.repeat(last - size, size + 1)
    context = np.full(len(owner), 1, dtype=np.uint64)
    contexts = [context]
    for back in range(1, ORDER + 1):
        before = np.where(place >= back, np.roll(chars, back), 0)
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(back))
        contexts.append(context)
    return size, owner, chars, contexts


def _with_next(context: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return mix(context ^ (chars + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows each context, per kind of URL; characters are given by a hash with their context."""
    for batch in batches:
        accepted = batch.column("accepted")
        for kind in (True, False):
            _, _, chars, contexts = _contexts(batch.column("spelling").filter(pc.equal(accepted, kind)))
            for context in contexts:
                context = mix(context)
                pair, first, count = np.unique(_with_next(context, chars), return_index=True, return_counts=True)
                columns = [pa.array(np.full(len(pair), kind)), pa.array(context[first].view(np.int64)), pa.array(pair.view(np.int64)), pa.array(count.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["accepted", "context", "pair", "n"])


class CountTable:
    """Numbers by 64-bit hash; 0 for hashes that are not in it."""

    def __init__(self, hashes: pa.ChunkedArray, *columns: pa.ChunkedArray):
        hashes = hashes.to_numpy()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.columns = [column.to_numpy()[order] for column in columns]

    def __call__(self, hashes: np.ndarray) -> list[np.ndarray]:
        wanted = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return [np.where(self.hashes[at] == wanted, column[at], 0) for column in self.columns]


class CharacterModel:
    """Counts of characters after contexts of up to ``ORDER`` characters.

    Each order's estimate is smoothed with the next shorter one, the more so
    the more different characters followed the context (Witten-Bell). The
    tables have a row for every context, and for every character after it, of
    all URLs counted; tasks get them whole.
    """

    def __init__(self, counts: DataFrame):
        contexts = counts.groupBy("context").agg(F.sum("n").alias("seen"), F.count("*").alias("kinds")).toArrow()
        pairs = counts.select("pair", "n").toArrow()
        self.contexts = CountTable(contexts["context"], contexts["seen"], contexts["kinds"])
        self.next = CountTable(pairs["pair"], pairs["n"])

    def likelihood(self, chars: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each character's probability."""
        chance = np.full(len(chars), 1 / 256)
        for context in contexts:
            context = mix(context)
            seen, kinds = self.contexts(context)
            (follows,) = self.next(_with_next(context, chars))
            total = seen + kinds
            chance = np.where(total > 0, (follows + kinds * chance) / np.maximum(total, 1), chance)
        return np.log(chance)


@dataclass(frozen=True)
class UrlJudge:
    """The two models and the least difference that accepts a URL."""

    accepted: CharacterModel
    rejected: CharacterModel
    limit: float = 0.0

    def differences(self, urls: pa.Array) -> np.ndarray:
        """Per URL, how much likelier the accepted model finds it, per character."""
        size, owner, chars, contexts = _contexts(urls)
        each = self.accepted.likelihood(chars, contexts) - self.rejected.likelihood(chars, contexts)
        return np.bincount(owner, weights=each, minlength=len(size)) / (size + 1)


def best_limit(scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The limit with the fewest errors, each kind weighed by its share; the middle of the gap it lies in.

    Given are different scores in order, and how many URLs of each kind have them.
    """
    limits = np.r_[scores[0] - 1, (scores[1:] + scores[:-1]) / 2]
    below = lambda count: np.r_[0, np.cumsum(count)[:-1]] / max(count.sum(), 1)
    return float(limits[np.argmin(below(accepted) + 1 - below(rejected))])


def learn_judge(labelled: DataFrame) -> UrlJudge | None:
    """Fit on all distinct (spelling, accepted) rows. None if either kind has fewer than two."""
    held_out = F.pmod(F.xxhash64("spelling"), F.lit(CALIBRATION_SHARE)) == 1
    distinct = stored(labelled.filter("spelling is not null and accepted is not null").select("spelling", "accepted").distinct().withColumn("held_out", held_out), "labelled-urls")
    sizes = {(row.accepted, row.held_out): row["count"] for row in distinct.groupBy("accepted", "held_out").count().collect()}
    if any(sizes.get((kind, True), 0) + sizes.get((kind, False), 0) < 2 for kind in (True, False)):
        return None
    # Where a few URLs leave one part without a kind, all of them are in both parts.
    learned, tests = (distinct.filter(~F.col("held_out")), distinct.filter("held_out")) if len(sizes) == 4 else (distinct, distinct)
    counted = learned.select("spelling", "accepted").mapInArrow(_count_characters, "accepted boolean, context long, pair long, n long")
    counts = stored(counted.groupBy("accepted", "context", "pair").agg(F.sum("n").alias("n")), "character-counts")
    judge = UrlJudge(CharacterModel(counts.filter("accepted")), CharacterModel(counts.filter("not accepted")))

    def differences(urls: pa.Array) -> pa.Array:
        return pa.array(judge.differences(urls), pa.float64())

    # Scores are rounded, so that their number does not grow with the URLs.
    score = F.round(F.arrow_udf(differences, "double")("spelling"), 4).alias("score")
    found = tests.select("accepted", score).groupBy("score").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).toPandas().sort_values("score")
    return UrlJudge(judge.accepted, judge.rejected, best_limit(*(found[name].to_numpy() for name in ("score", "good", "bad"))))


def label_by_host_terms(spelling: Column, terms: Sequence[str] = UNWANTED_HOST_TERMS) -> Column:
    """False for hosts with an unwanted term, true for others."""
    return ~F.regexp_extract(spelling, r"^([^/]*)", 1).rlike(rf"(^|[.-])({'|'.join(terms)})([.-]|$)")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", judged: str = "judged", labelled: DataFrame | None = None) -> DataFrame:
    """All rows and columns of ``pages``, with host, path, rule, score and verdict in a struct ``judged``.

    The longest fitting rule decides; other URLs are allowed if their score
    reaches the learned limit. ``labelled`` has the URLs to learn from, as
    (spelling: host and path, accepted); by default they are the pages' own,
    labelled by unwanted host terms. Without URLs of both kinds all are
    allowed. A null URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    spelled = F.concat(host, path)
    if labelled is None:
        labelled = pages.select(spelled.alias("spelling")).filter("spelling != ''").withColumn("accepted", label_by_host_terms(F.col("spelling")))
    judge = learn_judge(labelled)

    def score(urls: pa.Array) -> pa.Array:
        return pa.array(judge.differences(urls) - judge.limit, pa.float64())

    scores = F.arrow_udf(score, "double").asNondeterministic()(spelled) if judge else F.lit(0.0)
    split = pages.withColumn(judged, F.struct(host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("rule"), scores.alias("score")))
    value = F.col(judged)
    verdict = F.coalesce(value["rule"]["verdict"], F.when(value["score"] >= 0, "allow").otherwise("block"))
    return split.withColumn(judged, F.struct(value["host"], value["path"], value["rule"]["name"].alias("rule"), value["score"], verdict.alias("verdict")))
