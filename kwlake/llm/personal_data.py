"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms. A character tagger, trained on labelled
spans, adds spellings that the patterns miss, such as phone numbers without a
country code or addresses with spaces or "(at)". It reads overlapping windows
around every digit, @, (at) and [at] of a text and each character's tag comes
from the window that has it in its middle. Text further away is not read, as
``_plausible`` takes no span without one of these signs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.sampling import sample_rows
from kwlake.llm.sequence_tagger import SequenceTagger

KINDS = ("email", "ip", "card", "phone")
# A window's middle half is what it decides about.
WINDOW, STRIDE = 64, 32
# Texts whose words surround the training examples, at most.
CONTEXT_TEXTS = 500
EXAMPLES = 4000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
_SPELLED_AT = re.compile(r"\[at\]|\(at\)", re.IGNORECASE)
_BRACKETED_DOMAIN = r"(?:\[at\]|\(at\))\s?[\w-]+(?:(?:\.|\s?(?:\[dot\]|\(dot\))\s?)[\w-]+)+"
_SPELLED_DOMAIN = re.compile(_BRACKETED_DOMAIN, re.IGNORECASE)
# In words alone ("jane at example dot org"), only common endings tell an address from a sentence. Searched where a text has the word "dot".
_WORDED_DOMAIN = re.compile(
    _BRACKETED_DOMAIN + r"|\sat\s[\w-]+(?:\sdot\s[\w-]+)*?\sdot\s(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)\b",
    re.IGNORECASE,
)
_SPELLED_LOCAL_PART = re.compile(r"[\w.%+-]\Z")
# Windows read on each side of a sign; no fixed pattern of the plain forms holds addresses with a spelled @, and they can be long.
NEAR, NEAR_SPELLED_AT = 1, 4

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, searched from their @ so that long words are read once."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        start = at
        while start > end and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < at:
            yield start, (end := domain.end())


def spelled_addresses(text: str) -> Iterator[Span]:
    """Addresses with (at), [at] or "at" for their @, and dots as they are or spelled alike."""
    end = 0
    for domain in (_WORDED_DOMAIN if " dot " in text.lower() else _SPELLED_DOMAIN).finditer(text):
        stop = domain.start()
        if stop > end and text[stop - 1].isspace():
            stop -= 1
        start = stop
        while start > end and _SPELLED_LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < stop:
            yield "email", start, (end := domain.end())


def pattern_spans(text: str) -> list[Span]:
    """The spans of the plain forms, by kind, then place."""
    if not _SIGNS.search(text):
        return []
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(_digits(m.group())) <= 19 and passes_luhn(_digits(m.group()))]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


def _plausible(kind: str, text: str) -> bool:
    """Whether a span that the tagger found can be what it is taken for."""
    digits = _digits(text)
    if kind == "email":
        return re.fullmatch(r"[\w.%+-]+\s?(@|\[at\]|\(at\))\s?[\w-]+(\s?\.\s?[\w-]+)+", text, re.IGNORECASE) is not None
    if kind == "ip":
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(part and int(part[:4]) <= 255 for part in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and re.fullmatch(r"[+(0-9][0-9 ()./-]*[0-9]", text) is not None and re.search(r"[ ()./-]", text) is not None


# Symbols: each printable ASCII character (letters in lower case, digits alike), other characters, and outside the text.
_SYMBOL = np.zeros(129, dtype=np.int64)
_SYMBOL[32:127] = np.arange(2, 97)
for _code in range(ord("A"), ord("Z") + 1):
    _SYMBOL[_code] = _SYMBOL[_code + 32]
_SYMBOL[ord("0") : ord("9") + 1] = _SYMBOL[ord("0")]
_SYMBOL[9:14] = _SYMBOL[32]
_SYMBOL[128] = 1
SYMBOLS = 97


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _SYMBOL[np.minimum(codes, 128)]


def _tag(kind: str, start: bool) -> int:
    return 2 * KINDS.index(kind) + (1 if start else 2)


def _example_value(random: np.random.Generator) -> tuple[str | None, str]:
    """A made-up value with its kind, or a harmless number."""
    n = lambda low, high: str(random.integers(low, high))
    pick = lambda *options: options[random.integers(len(options))]
    word = lambda: "".join(random.choice(list("abcdefghiklmnoprstuwz"), random.integers(3, 9)))
    kind = pick(*KINDS, None, None)
    if kind == "email":
        name = pick(word(), f"{word()}.{word()}", f"{word()}{n(1, 99)}", f"{word()}.{n(1, 99)}")
        return kind, f"{name}{pick('@', '@', '@', ' @ ', ' @ ', ' @ ', ' (at) ', ' [at] ', '(at)')}{pick('', 'mail.', n(1, 9) + '.')}{word()}.{pick('com', 'org', 'net', 'de')}"
    if kind == "ip":
        return kind, pick(".", ".", " . ").join(n(0, 256) for _ in range(4))
    if kind == "card":
        digits = n(10**14, 10**15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return kind, pick("", " ", "-", ".").join(digits[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        area, first, last = n(200, 999), n(200, 999), n(1000, 9999)
        return kind, pick(f"+{n(1, 99)} ({area}) {first}-{last}", f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area} {first} {last}", f"0{area}/{first}{last}", f"+{n(1, 99)} {area} {first} {last}")
    number = pick(n(0, 3000), n(10**4, 10**12), f"{n(1, 29)}.{n(1, 13)}.{n(1900, 2100)}", f"{n(1900, 2100)}-{n(10, 13)}-{n(10, 29)}", f"{n(0, 24)}:{n(10, 60)}", f"{n(1, 99)},{n(100, 999)}.{n(10, 99)}", f"{n(0, 9)}.{n(0, 20)}.{n(0, 20)}", f"{n(1, 99)}-{n(100, 200)}", f"@{word()}")
    return None, pick(number, number, "".join(random.choice(list("0123456789abcdef"), 40)), "".join(random.choice(list("0123456789abcdef"), 8)))


def labelled_windows(contexts: list[str], examples: int = EXAMPLES, seed: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with labelled spans: made-up values among the words of ``contexts``."""
    random = np.random.default_rng(seed)
    words = np.array([word for text in contexts for word in text.split()[:200]] or ["and", "the", "of"], dtype=object)
    windows, tags = np.zeros((examples, WINDOW), np.int64), np.zeros((examples, WINDOW), np.int64)
    for i in range(examples):
        text, spans = "", []
        while len(text) < 2 * WINDOW:
            text += " ".join(words[random.integers(0, len(words), random.integers(1, 6))]) + (" ", " ", ": ", " (", "\n")[random.integers(5)]
            kind, value = _example_value(random)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + (" ", " ", ". ", ", ", "!! ", ") ")[random.integers(6)]
        labels = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            labels[start:end] = _tag(kind, False)
            labels[start] = _tag(kind, True)
        # Some windows hang over the text's beginning, as they will in use.
        begin = int(random.integers(-STRIDE // 2, len(text) - WINDOW))
        skip = max(0, -begin)
        windows[i, skip:] = _symbols(text)[begin + skip : begin + WINDOW]
        tags[i, skip:] = labels[begin + skip : begin + WINDOW]
    return windows, tags


def train_tagger(documents: DataFrame, text: str = "text") -> SequenceTagger:
    """Train on made-up values among words of up to ``CONTEXT_TEXTS`` texts, chosen by hash.

    Of each of these texts, the first 200 words within its first 2,000 characters serve.
    """
    chosen = sample_rows(documents.filter(F.col(text).isNotNull()), CONTEXT_TEXTS).select(F.substring(text, 1, 2000).alias("t"))
    tagger = SequenceTagger(SYMBOLS, 2 * len(KINDS) + 1)
    tagger.fit(*labelled_windows([row.t for row in chosen.collect()]))
    return tagger


def _tagged_spans(tags: np.ndarray, first: int) -> Iterator[Span]:
    """Runs of one kind's tags; a start tag begins a new span."""
    kind = (tags + 1) // 2
    starts = np.flatnonzero((kind > 0) & ((kind != np.r_[0, kind[:-1]]) | (tags % 2 == 1)))
    for start in starts:
        stop = start + 1
        while stop < len(tags) and kind[stop] == kind[start] and tags[stop] % 2 == 0:
            stop += 1
        yield KINDS[kind[start] - 1], first + int(start), first + int(stop)


def _windows_near(signs: re.Pattern, text: str, reach: int) -> np.ndarray:
    """Numbers of the windows with a sign in their middle, and of ``reach`` more on each side."""
    places = np.fromiter((m.start() for m in signs.finditer(text)), np.int64)
    return np.unique(np.unique(places // STRIDE)[:, None] + np.arange(-reach, reach + 1))


def tagger_spans(texts: list[str], tagger: SequenceTagger) -> list[list[Span]]:
    """The spans that the tagger sees in each text, decoded for all texts together."""
    windows, places = [], []
    for row, text in enumerate(texts):
        near = np.union1d(_windows_near(_SIGNS, text, NEAR), _windows_near(_SPELLED_AT, text, NEAR_SPELLED_AT))
        if not len(near):
            continue
        near = near[(near >= 0) & (near * STRIDE < len(text))]
        margin = (WINDOW - STRIDE) // 2
        padded = np.pad(_symbols(text), (margin, WINDOW))
        windows.append(padded[near[:, None] * STRIDE + np.arange(WINDOW)])
        places += [(row, int(n)) for n in near]
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    windows = np.concatenate(windows)
    margin = (WINDOW - STRIDE) // 2
    tags = np.concatenate([tagger.decode(windows[at : at + 4096])[:, margin : margin + STRIDE] for at in range(0, len(windows), 4096)])
    rows, numbers = np.array(places).T
    breaks = np.flatnonzero((np.diff(rows) != 0) | (np.diff(numbers) != 1)) + 1
    for part in np.split(np.arange(len(rows)), breaks):
        row, first = int(rows[part[0]]), int(numbers[part[0]]) * STRIDE
        found[row] += _tagged_spans(tags[part].ravel()[: len(texts[row]) - first], first)
    return found


def all_spans(base: list[Span], text: str, tagged: Iterable[Span]) -> list[Span]:
    """The pattern's spans, addresses with a spelled @, and those of the tagger that are plausible and overlap none of them."""
    base = base + [span for span in spelled_addresses(text) if all(span[2] <= s or span[1] >= e for _, s, e in base)]
    spans = list(base)
    for kind, start, end in tagged:
        value = text[start:end]
        start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
        if kind == "phone" and ")" in value and "(" not in value and text[:start].endswith("("):
            start -= 1
        if start < end and _plausible(kind, text[start:end]) and all(end <= s or start >= e for _, s, e in base):
            spans.append((kind, start, end))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_spans(texts: list[str], tagger: SequenceTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """The pattern's spans and all spans of each text."""
    for text, tagged in zip(texts, tagger_spans(texts, tagger)):
        base = pattern_spans(text)
        yield base, all_spans(base, text, tagged)


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_FOUND = pa.struct([*[(f"n_{kind}", pa.int64()) for kind in KINDS], ("base_sha256", pa.string()), ("spans", pa.string())])
_FOUND_SPARK = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"


def personal_spans(text: Column | str, tagger: SequenceTagger) -> Column:
    """A struct of the pattern's count per kind and digest, and all spans as kind:start:end (characters, end excluded).

    The whole text is searched. A null text has no spans.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for base, spans in find_spans([t or "" for t in texts.to_pylist()], tagger):
            counts = {f"n_{kind}": sum(k == kind for k, _, _ in base) for kind in KINDS}
            rows.append({**counts, "base_sha256": hashlib.sha256(span_text(base).encode()).hexdigest(), "spans": span_text(spans)})
        return pa.array(rows, _FOUND)

    return F.arrow_udf(find, _FOUND_SPARK).asNondeterministic()(text)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked_text(text: Column | str, tagger: SequenceTagger) -> Column:
    """The text without its personal data; null stays null."""

    def hide(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = find_spans([t or "" for t in values], tagger)
        return pa.array([None if t is None else mask(t, spans) for t, (_, spans) in zip(values, found)], pa.string())

    return F.arrow_udf(hide, "string").asNondeterministic()(text)
