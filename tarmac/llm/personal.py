"""Personal data in text: fixed patterns, and a character tagger for the forms that patterns miss."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.llm import tagger
from tarmac.llm.spans import SPANS, Span, ordered, summarised
from tarmac.llm.tables import Columns, map_rows, read

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

#: Characters tagged at a time, and how far the next window is ahead.
WINDOW, STRIDE = 96, 48
#: Documents whose spans the tagger learns from, and the passes it makes over small batches of them.
SAMPLE, TRAINING_STEPS, HIDDEN = 1500, 200, 16
#: Documents that are searched for these spans, about.
SEARCHED = 16 * SAMPLE
#: Digits that a tagged span of each kind holds at least and at most.
_DIGITS = {"email": (0, 30), "ip": (4, 12), "card": (14, 19), "phone": (10, 15)}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each text: doc_id and ``found``, an array of spans.

    Kinds are email addresses, IP addresses, payment cards and phone numbers.  The
    patterns' matches always stay.  A tagger trained on spans of a bounded sample of
    the documents adds spans elsewhere, never over a pattern's match.  It reads every
    stretch around a digit or an at sign; text without either holds none of these
    kinds.  Null and empty texts have no spans, and repeated rows are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    model = _model(texts)
    schema = StructType([StructField("doc_id", LongType()), StructField("found", SPANS)])

    def build():
        def run(rows: Columns) -> Columns:
            return {"doc_id": rows["doc_id"], "found": tagged_spans([text or "" for text in rows["text"]], model)}

        return run

    return map_rows(texts, build, schema)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind of each piece of personal data, in brackets, in the data's place."""
    model = _model(docs.select(F.col("doc_id").cast("long"), "text"))

    def build():
        def run(rows: Columns) -> Columns:
            found = tagged_spans([text or "" for text in rows["text"]], model)
            return rows | {"text": [text and _masked(text, spans) for text, spans in zip(rows["text"], found, strict=True)]}

        return run

    return map_rows(docs, build, docs.schema)


def _masked(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def _model(texts: DataFrame) -> tagger.Parameters:
    return trained(row.text for row in _examples(texts).collect())


def pattern_matches(text: str) -> Iterator[Span]:
    if "@" in text:
        for match in _EMAIL.finditer(text):
            yield "email", *match.span()
    if not _MARK.search(text):
        return
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *match.span()
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                yield "phone", *match.span()


def _luhn(digits: str) -> bool:
    """The check sum of payment cards: every second digit from the right counts double, as the sum of its digits."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _examples(texts: DataFrame) -> DataFrame:
    """One stretch of text around a digit or an at sign, from each of a bounded number of documents."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])

    def build():
        def run(rows: Columns) -> Columns:
            out: Columns = {"doc_id": [], "text": []}
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                places = [match.start() for match in _MARK.finditer(text)]
                at = places[(doc_id or 0) * 7919 % len(places)]
                out["doc_id"].append(doc_id)
                out["text"].append(text[max(0, at - WINDOW) : at + WINDOW])
            return out

        return run

    # Documents with the lowest hashes, in a number that does not grow with the table.
    highest = (SEARCHED << 64) // max(SEARCHED, texts.count()) - 2**63 - 1
    lowest = texts.where(F.xxhash64("doc_id") <= highest)
    marked = lowest.where(F.col("text").rlike("[0-9@]"))
    return map_rows(marked, build, schema).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE)


def trained(stretches: Iterable[str]) -> tagger.Parameters:
    """A tagger of the spans in ``stretches`` and of other ways to write them."""
    rng, windows, tags = random.Random(0), [], []
    for stretch in [*stretches, *_PLAIN_EXAMPLES]:
        text, labels = _rewritten(stretch, rng)
        start = rng.randrange(max(1, len(text) - WINDOW + 1))
        window = text[start : start + WINDOW].ljust(WINDOW)
        windows.append(tagger.symbols(window))
        tags.append(np.pad(labels[start : start + WINDOW], (0, WINDOW))[:WINDOW])
    return tagger.trained(np.array(windows), np.array(tags), 2 * len(KINDS) + 1, HIDDEN, TRAINING_STEPS)


#: Made-up stretches that show each kind once, so that a corpus without any still gives a tagger.
_PLAIN_EXAMPLES = (
    "write to some.one@mail.example.com today",
    "the host 192.0.2.17 did not answer",
    "paid with 4111 1111 1111 1111 yesterday",
    "call +1 (202) 555-0143 before noon",
)


def _rewritten(text: str, rng: random.Random) -> tuple[str, np.ndarray]:
    """The text and its tags, with half of the phone and card numbers written in ways that no pattern covers."""
    parts, labels, at = [], [], 0
    for kind, start, end in sorted(set(pattern_matches(text)), key=lambda span: span[1:]):
        if start < at:
            continue
        span = text[start:end]
        if rng.random() < 0.5:
            if kind == "phone":
                digits = re.sub("[^0-9]", "", span)[-10:]
                span = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits[:3], digits[3:6], digits[6:])
            elif kind == "card":
                span = rng.choice([".", "/", "  "]).join(re.findall("....?", re.sub("[^0-9]", "", span)))
        tag = 2 * KINDS.index(kind) + 1
        parts += [text[at:start], span]
        labels += [0] * (start - at) + [tag] + [tag + 1] * (len(span) - 1)
        at = end
    return "".join([*parts, text[at:]]), np.array(labels + [0] * (len(text) - at), np.int64)


def tagged_spans(texts: list[str], model: tagger.Parameters) -> list[list[dict]]:
    """The spans of each text; windows of all texts are tagged together."""
    places = [
        (i, start) for i, text in enumerate(texts) for start in sorted({s for m in _MARK.finditer(text) for s in _starts(m.start())})
    ]
    votes: list[Counter] = [Counter() for _ in texts]
    for first in range(0, len(places), 512):
        some = places[first : first + 512]
        windows = np.array([tagger.symbols(texts[i][start : start + WINDOW].ljust(WINDOW)) for i, start in some])
        for (i, start), tags in zip(some, tagger.best_tags(model, windows), strict=True):
            votes[i].update(_spans(tags, start, texts[i]))
    return [_reconciled(text, votes[i]) for i, text in enumerate(texts)]


def _starts(at: int) -> tuple[int, ...]:
    """Starts of the windows that hold the character at ``at``."""
    last = at // STRIDE * STRIDE
    return tuple(start for start in range(last, last - WINDOW, -STRIDE) if start >= 0)


def _spans(tags: np.ndarray, start: int, text: str) -> Iterator[Span]:
    """Whole spans of one window; one that touches the window's edge is left to the next window."""
    begins = np.flatnonzero(tags % 2 == 1)
    for begin in begins:
        end = begin + 1
        while end < len(tags) and tags[end] == tags[begin] + 1:
            end += 1
        cut = begin == 0 and start > 0 or end == len(tags) and start + end < len(text)
        if not cut and start + end <= len(text):
            yield KINDS[tags[begin] // 2], start + int(begin), start + int(end)


def _reconciled(text: str, votes: Counter) -> list[dict]:
    """Pattern matches, then tagged spans by agreeing windows and length, as far as they overlap nothing kept."""
    base, added, taken = set(pattern_matches(text)), [], bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"x" * (end - start)
    for (kind, start, end), _ in sorted(votes.items(), key=lambda vote: (-vote[1], vote[0][1] - vote[0][2], vote[0])):
        low, high = _DIGITS[kind]
        plausible = low <= sum(map(str.isdigit, text[start:end])) <= high and ("@" in text[start:end]) == (kind == "email")
        if plausible and taken.find(b"x", start, end) < 0:
            taken[start:end] = b"x" * (end - start)
            added.append((kind, start, end))
    return ordered(base, added, KINDS)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of the documents table: counts and a digest of the pattern matches, and all spans."""
    return summarised(find_personal_data(read(spark, root, "documents")), KINDS)
