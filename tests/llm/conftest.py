import random

import pytest

WORDS = ["ar", "bo", "çé", "dun", "el", "fa", "gor", "hi", "ix", "ju", "ko", "lam", "#a", "Mo", "9", "ñu"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with repeats, odd white space, empty and null rows, and one very long text."""
    dice = random.Random(5)
    prose = lambda n: "".join(dice.choice(WORDS) + dice.choice([" ", " ", " ", "\n", " \t", ". "]) for _ in range(n))
    texts = [prose(dice.randint(1, 60)) for _ in range(60)]
    copied = [t + " end" for t in texts[:8]] + texts[:5]
    return [*texts, *copied, None, "", "   ", "\n\n", "one", "a b\na b\n a b\n", "x\x1fy z", prose(60_000)]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The texts as a table with ids, sources, a column whose name clashes, and repeated and null ids."""
    rows = [(i if i % 37 else None, text, "s%d" % (i % 3) if i % 5 else None, i) for i, text in enumerate(odd_texts)]
    rows += rows[3:5]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
