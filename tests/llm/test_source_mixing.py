"""Targets against repeated sharing out, and exact budgets on skewed and odd sources."""

import random

import pytest

from kwlake.llm.source_mixing import mix_sources, word_count


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share everything by weight; what exceeds a source's limit is shared again among the rest."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", range(3))
def test_every_source_meets_its_target(spark, seed):
    dice = random.Random(seed)
    share = [0.5, 0.3, 0.1, 0.06, 0.03, 0.01]
    names = ["b", None, "é", "a", "z", ""]
    rows = [(i if i % 91 else None, dice.choices(names, share)[0], dice.choice([0, 1, 5, 40, 3000])) for i in range(4000)]
    rows += rows[:20]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(documents).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed.taken <= 3 * mixed["size"]).all() and (mixed.taken >= 0).all()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    expected = plain_targets(sizes)
    for source, part in mixed.groupby(mixed.source.map(lambda s: s if isinstance(s, str) else None), dropna=False):
        source = source if isinstance(source, str) else None
        assert part.source_size.eq(sizes[source]).all()
        assert part.target.iloc[0] == pytest.approx(expected[source])
        assert abs(part.taken.sum() - expected[source]) <= 1
    again = mix_sources(documents.repartition(7)).toPandas()
    key = lambda frame: sorted(map(str, frame.itertuples(index=False)))
    assert key(mixed) == key(again)


def test_word_count_and_empty_sources(spark, documents):
    sized = documents.select("doc_id", "source", word_count("text").alias("size"))
    assert sized.filter("size = 0").count() == 4
    assert mix_sources(sized.limit(0)).count() == 0
    assert {row.taken for row in mix_sources(sized.filter("size = 0")).collect()} == {0}
