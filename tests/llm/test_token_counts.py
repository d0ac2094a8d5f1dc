import pytest
from tokenizers import Tokenizer

from kwlake.llm import token_counts


@pytest.fixture(scope="module")
def tokenizer_path():
    return token_counts.byte_level_tokenizer()


def test_counts_equal_the_tokenizers(spark, odd_texts, tokenizer_path):
    # Made-up texts with what the split depends on: apostrophes, white space of all kinds, joined signs, special strings.
    tricky = [
        "it's we'll 'sound ''s I'M don't'", "a  b   c \n\n d\t\te   f", " <|endoftext|> x<|endoftext|>", "<|endoftext|", "12 345¾ ٣٤ x2y", "naïve 日本語 Ωmega é́",
        "\U0001f600\U0001f600 ok​", "\x1f\x00\x85 |", "new letters Ᲊ꟎ and \U000323b0", "a" * 50000, " " * 5000 + "x", "word " * 20000,
    ]
    texts = odd_texts + tricky
    tokenizer = Tokenizer.from_file(tokenizer_path)
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = dict(frame.select("id", token_counts.token_count("text", frame, tokenizer_path)).collect())
    assert found == {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_a_full_cache_starts_anew(monkeypatch, tokenizer_path):
    monkeypatch.setattr(token_counts, "CACHE_SIZE", 3)
    counts = token_counts._PieceCounts(tokenizer_path, {" frequent": 1})
    words = "one three frequent seventeen nineteen frequent one twentyone"
    assert counts.tokens(words) == counts.encoded(words)
    assert len(counts) <= 5 and counts[" frequent"] == 1


def test_an_empty_table(spark, tokenizer_path):
    frame = spark.createDataFrame([], "text string")
    assert frame.select(token_counts.token_count("text", frame, tokenizer_path)).count() == 0
