"""Secrets in text, also where they are wrapped in URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.spans import SPANS, Span, ordered, summarised
from tarmac.llm.tables import Columns, map_rows, read

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_RUN = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

#: Lines that may be one base64 text. A line that goes on with other words is not part of it.
_BASE64_LINES = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++(?![ \t]+\w))+={0,2}"
)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")

#: ASCII text in two-byte characters, as it looks when each byte is read as one character.
_WIDE_RUN = re.compile(r"(?:[^\x00]\x00){4,}")

#: Bytes of an unfolded layer that are scanned at a time, and those of the piece before that are scanned again with them.
PIECE, OVERLAP = 16 << 20, 64 << 10


class Places:
    """The span of the document that each character of a layer came from.

    Characters are held in runs.  In a run, each character's span lies ``step``
    places after that of the character before it.
    """

    def __init__(self) -> None:
        self.length = 0
        self._runs: list[tuple[int, int, int, int]] = []  # first character, its start and end, step

    def add(self, count: int, start: int, end: int, step: int) -> None:
        if count and self._runs:
            first, old_start, old_end, old_step = self._runs[-1]
            ahead = (self.length - first) * old_step
            if (old_start + ahead, old_end + ahead) == (start, end) and (old_step == step or count == 1):
                self.length += count
                return
        if count:
            self._runs.append((self.length, start, end, step))
        self.length += count

    def copy(self, other: Places, first: int, end: int) -> None:
        """Add the characters of another layer from ``first`` to ``end``."""
        run = bisect_right(other._runs, first, key=lambda run: run[0]) - 1
        while first < end:
            begin, start, stop, step = other._runs[run]
            run += 1
            last = min(end, other._runs[run][0] if run < len(other._runs) else other.length)
            ahead = (first - begin) * step
            self.add(last - first, start + ahead, stop + ahead, step)
            first = last

    def span(self, first: int, end: int) -> tuple[int, int]:
        """The part of the document that the characters from ``first`` to ``end`` came from."""
        return self._at(first)[0], self._at(end - 1)[1]

    def _at(self, place: int) -> tuple[int, int]:
        begin, start, end, step = self._runs[bisect_right(self._runs, place, key=lambda run: run[0]) - 1]
        return start + (place - begin) * step, end + (place - begin) * step


#: A layer: its text and the places its characters came from.
Layer = tuple[str, Places]


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each text: doc_id and ``found``, an array of spans.

    Kinds are assignments of a password, secret, token or key, cloud access keys
    and long hexadecimal strings.  Every encoded layer is unwrapped and scanned
    again until nothing new appears; what it holds is reported at the place of the
    document that encodes it.  Compressed layers are unfolded and scanned in pieces,
    so they may be of any size; a further layer inside such a large one is found
    where it lies within a piece.  Null and empty texts have no spans, and repeated
    rows are kept.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("found", SPANS)])

    def build():
        return lambda rows: {"doc_id": rows["doc_id"], "found": [secret_spans(text or "") for text in rows["text"]]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def secret_spans(text: str) -> list[dict]:
    base, added = list(pattern_matches(text)), set()
    whole = Places()
    whole.add(len(text), 0, 1, 1)
    open_layers, seen = [_unwrapped(text, whole)], set()
    while open_layers:
        if (layer := next(open_layers[-1], None)) is None:
            open_layers.pop()
            continue
        inner, source = layer
        place = (hashlib.blake2b(inner.encode("utf-8", "surrogatepass")).digest(), *source.span(0, len(inner)))
        if place not in seen:
            seen.add(place)
            added.update((kind, *source.span(start, end)) for kind, start, end in pattern_matches(inner))
            open_layers.append(_unwrapped(inner, source))
    return ordered(base, added, KINDS)


def pattern_matches(text: str) -> Iterator[Span]:
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= 12:
                yield "assign", *match.span()
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            yield "access", *match.span()
    for match in _HEX.finditer(text):
        yield "hex", *match.span()


def _unwrapped(text: str, places: Places) -> Iterator[Layer]:
    """The layers one step below ``text``, each with the places its characters came from."""
    if "%" in text and _URL_RUN.search(text):
        yield _unescaped(text, places, _URL_RUN, 3, lambda run: bytes.fromhex(run.replace("%", "")))
    if "\\u" in text and _UNICODE_RUN.search(text):
        yield _unescaped(text, places, _UNICODE_RUN, 6, _utf16)
    for start, end in dict.fromkeys(_base64_places(text)):
        for inner in _base64_texts(text[start:end]):
            source = Places()
            source.add(len(inner), *places.span(start, end), 0)
            yield inner, source


def _unescaped(text: str, places: Places, runs: re.Pattern, width: int, decode: Callable[[str], bytes]) -> Layer:
    """``text`` with every run of escapes, ``width`` characters each, replaced by what it stands for."""
    out, source, at = [], Places(), 0
    for match in runs.finditer(text):
        start, end = match.span()
        data = decode(match[0])
        inner = next(readable(data), None) or data.decode("latin-1")
        out += [text[at:start], inner]
        source.copy(places, at, start)
        if len(inner) * width == end - start:
            for i in range(start, end, width):
                source.add(1, *places.span(i, i + width), width)
        else:
            source.add(len(inner), *places.span(start, end), 0)
        at = end
    source.copy(places, at, len(text))
    return "".join([*out, text[at:]]), source


def _utf16(run: str) -> bytes:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace").encode()


def _base64_places(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 may stand: each piece without a break, then pieces that go on over several lines.

    Encoders break lines at one width, and only the last line is shorter.  So lines of
    one width are also joined without the lines around them, such as a header, which
    would shift what they decode to.
    """
    for match in _BASE64.finditer(text):
        yield match.span()
    for run in _BASE64_LINES.finditer(text):
        yield run.span()
        lines = [line.span() for line in _BASE64_LINE.finditer(text, *run.span())]
        widths = [end - start for start, end in lines] + [0]
        first = 0
        for i, width in enumerate(widths):
            if width != widths[first]:
                if widths[first] >= 16:
                    yield lines[first][0], lines[i if 0 < width < widths[first] else i - 1][1]
                first = i


def _base64_texts(blob: str) -> Iterator[str]:
    body = "".join(blob.split()).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:  # a character left over holds no whole byte
        body = body[:-1]
    return readable(base64.b64decode(body + "=" * (-len(body) % 4)))


def readable(data: bytes) -> Iterator[str]:
    """``data`` as text, after any compression, in pieces that overlap so that no secret is cut in all of them.

    Bytes in any encoding and binary files count as text too: secrets are ASCII, and
    their patterns tell them from the rest.
    """
    held = bytearray()
    for piece in _unfolded(iter([data]), set()):
        held += piece
        while len(held) > PIECE:
            yield _text(bytes(held[:PIECE]))
            del held[: PIECE - OVERLAP]
    if held:
        yield _text(bytes(held))


def _text(data: bytes) -> str:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return _WIDE_RUN.sub(lambda run: run[0].replace("\x00", ""), text)


def _unfolded(pieces: Iterator[bytes], seen: set[bytes]) -> Iterator[bytes]:
    """The bytes of ``pieces`` without any compression, however often they were compressed.

    Compressed data that unfolds to what was unfolded before is left as it is.
    """
    first = next(pieces, b"")
    if _inflater(first) and first not in seen:
        yield from _unfolded(_inflated(first, pieces), seen | {first})
    else:
        yield first
        yield from pieces


def _inflated(data: bytes, pieces: Iterator[bytes]) -> Iterator[bytes]:
    """All compressed members that ``data`` and the pieces after it begin with, unfolded bit by bit, and what follows them."""
    while inflate := _inflater(data):
        try:
            while not inflate.eof:
                yield inflate.decompress(data, PIECE)
                data = getattr(inflate, "unconsumed_tail", b"")
                if not data and getattr(inflate, "needs_input", True) and not inflate.eof:
                    if (data := next(pieces, None)) is None:
                        yield getattr(inflate, "flush", bytes)()
                        return
            data = inflate.unused_data
        except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
            break
        while len(data) < LONGEST_MARK and (more := next(pieces, None)) is not None:
            data += more
    yield from chain([data], pieces)


#: Bytes that tell a compressed member.
LONGEST_MARK = 6


def _inflater(data: bytes):
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0:
        return zlib.decompressobj(wbits=47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the documents table: counts and a digest of the plain matches, and all spans."""
    return summarised(find_secrets(read(spark, root, "documents")), KINDS)
