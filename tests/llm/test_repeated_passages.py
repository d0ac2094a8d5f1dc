"""Shared passages against a search of every 50-word window."""

import random

from kwlake.llm.repeated_passages import repeated_passages


def plain_passages(texts):
    """Each text's stretches made of 50-word windows that another text also has."""
    seen = {}
    for name, text in texts.items():
        words = text.split(" ")
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at : at + 50]), set()).add(name)
    found = []
    for name, text in texts.items():
        words = text.split(" ")
        covered = set()
        for at in range(len(words) - 49):
            if len(seen[tuple(words[at : at + 50])]) > 1:
                covered.update(range(at, at + 50))
        for at in sorted(covered):
            if at - 1 not in covered:
                start = at
            if at + 1 not in covered:
                found.append((name, start, at + 1))
    return sorted(found)


def test_passages_match_brute_force(spark):
    dice = random.Random(9)
    prose = lambda n: [f"w{dice.randint(0, 400)}" for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 64, 200)]
    texts = {}
    for i in range(150):
        words = prose(dice.randint(0, 80))
        for passage in dice.sample(shared, dice.randint(0, 2)):
            start = dice.choice([0, 0, dice.randint(0, len(passage) - 1)])
            words += passage[start:] + prose(dice.randint(0, 30))
        texts[i] = " ".join(words)
    texts |= {200: texts[5], 201: texts[5] + " end", 202: " ".join(["la"] * 300), 203: " ".join(["la"] * 70)}
    rows = [*texts.items(), (300, None), (301, ""), (302, "  \n "), (7, texts[7])]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 owner", "2 place")).collect()
    assert sorted((row.doc_id, row.start_word, row.end_word) for row in found) == plain_passages(texts)
    assert all(row.also_in != row.doc_id and row.n_words == row.end_word - row.start_word >= 50 for row in found)

    # Each shared passage of a stretch is in one of its partners, and every partner has one of its passages.
    windows = {name: {tuple(words[at : at + 50]) for at in range(len(words) - 49)} for name, words in ((name, text.split(" ")) for name, text in texts.items())}
    for row in found:
        words = texts[row.doc_id].split(" ")[row.start_word : row.end_word]
        inside = {tuple(words[at : at + 50]) for at in range(len(words) - 49)}
        elsewhere = set().union(*(held for name, held in windows.items() if name != row.doc_id))
        assert row.also_in in row.partners and row.doc_id not in row.partners
        assert inside & elsewhere <= set().union(*(windows[partner] for partner in row.partners))
        assert all(inside & windows[partner] for partner in row.partners)


def test_each_stretch_names_its_own_partner(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, f"{first} between {second}"), (2, f"{first} x"), (3, f"y {second}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.start_word, row.also_in, row.partners) for row in found) == [(1, 0, 2, [2]), (1, 61, 3, [3]), (2, 0, 1, [1]), (3, 1, 1, [1])]


def test_documents_without_ids_and_empty_tables(spark, documents):
    text = " ".join(f"x{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (1, text), (2, "short")], "doc_id long, text string")
    assert sorted((str(row.doc_id), str(row.also_in)) for row in repeated_passages(rows).collect()) == [("1", "None"), ("None", "1")]
    assert repeated_passages(documents.limit(0)).count() == 0
