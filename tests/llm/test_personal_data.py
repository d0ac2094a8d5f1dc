"""Plain forms against straightforward patterns, and spellings only the tagger finds. All personal data is made up."""

import re

import pytest

from kwlake.llm.personal_data import find_spans, mask, masked_text, passes_luhn, pattern_spans, personal_spans, train_tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "write to a.b+c@mail.example.com, or @x.y@z.example.org and a@b@c.d.e, not to a@b",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 001.002.003.004, 1.2.3",
    "cards 4111 1111 1111 1111, 4111111111111112, 4111-1111-1111-1111-0 9",
    "call +1 (643) 555-5742 or +49 30 1234567; +123 and +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7",
    "é" * 40 + "zoë@example.org",
    "7" * 5000,
    "",
]


def plain_spans(text):
    digits = lambda value: re.sub(r"\D", "", value)
    good = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 16 <= len(digits(v)) <= 19 and passes_luhn(digits(v)),
        "phone": lambda v: 8 <= len(digits(v)) <= 15,
    }
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if good[kind](m.group())]


@pytest.fixture(scope="module")
def tagger(documents):
    return train_tagger(documents)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text", TEXTS)
def test_plain_forms_match_the_patterns(text):
    assert pattern_spans(text) == plain_spans(text)


def test_tagger_adds_other_spellings_and_leaves_other_numbers(tagger):
    text = "please call (643) 555-5742 today. On 2024-05-17 at 12:30 we sold 1,299.00 of them. Card 4111.1111.1111.1111 was used."
    ((base, spans),) = find_spans([text], tagger)
    assert base == []
    assert [text[start:end] for _, start, end in spans] == ["4111.1111.1111.1111", "(643) 555-5742"]
    assert mask(text, spans).startswith("please call [phone] today. On 2024-05-17 at 12:30 we sold 1,299.00 of them. Card [card]")


@pytest.mark.parametrize("address", ["jane (at) example.org", "jane.doe [at] mail.example.org", "j-d(at)dept.physics.university.example.net", "zoë[AT]example.org", "jane at example dot org", "j.d at mail dot example dot com", "jane [at] example [dot] org"])
def test_addresses_with_a_spelled_at_are_masked(tagger, address):
    text = f"please write to {address}. We are (at) home, look at the dot on the i and forward to it"
    ((base, spans),) = find_spans([text], tagger)
    assert base == []
    assert mask(text, spans) == "please write to [email]. We are (at) home, look at the dot on the i and forward to it"


def test_odd_rows(spark, documents, tagger):
    table = documents.select("text").union(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    rows = table.select("text", personal_spans("text", tagger).alias("found"), masked_text("text", tagger).alias("masked")).collect()
    assert len(rows) == table.count()
    for row in rows:
        base = plain_spans(row.text or "")
        assert [row.found[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, _, _ in base) for kind in PATTERNS]
        assert {f"{k}:{s}:{e}" for k, s, e in base} <= set(row.found.spans.split(","))
        assert (row.masked is None) == (row.text is None)
        if row.text and not row.found.spans:
            assert row.masked == row.text
    assert documents.limit(0).select(personal_spans("text", tagger)).count() == 0
