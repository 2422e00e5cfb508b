"""Find credentials in texts.

One pass of an Aho-Corasick automaton over the folded text (lower case, every
hexadecimal digit as ``0``) finds the places where a secret can start; an
anchored regular expression is tried only there.  Folding turns a long run of
hexadecimal digits into a keyword like any other.  Tokens that carry a checksum
count only if it is right.

Kinds, in the order in which spans with the same start are listed:

* ``assign``: a value of 6 characters or more assigned to a name such as ``password``
* ``access``: an access key id, ``AKIA`` and 16 characters or more
* ``hex``: 24 hexadecimal digits or more
* ``token``: a GitHub or npm token whose last six characters are the CRC-32 of
  the 30 before, in base 62

Defined results: a null or empty text has no spans; positions are code points;
spans of different kinds may overlap, those of one kind never do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "token")
BASE_KINDS = KINDS[:3]
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_TOKEN = re.compile(r"(?:gh[opusr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("AKIA",),
    "hex": ("0" * 24,),
    "token": ("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"),
}


def _fold_table() -> bytes:
    lowered = bytes(range(256)).lower()
    return bytes(ord("0") if b in b"0123456789abcdef" else b for b in lowered)


_FOLD = _fold_table()


def _folded(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).decode("utf-8", "surrogatepass")


@cache
def _automaton() -> ahocorasick.Automaton:
    found: dict[str, list[tuple[str, int]]] = {}
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.setdefault(_folded(word), []).append((kind, len(word)))
    automaton = ahocorasick.Automaton()
    for word, hits in found.items():
        automaton.add_word(word, hits)
    automaton.make_automaton()
    return automaton


def checksum_base62(body: str) -> str:
    """The CRC-32 of ``body`` as six base-62 digits."""
    rest, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits


def _match(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """End of the match of ``kind`` that starts at ``at``, and whether it is a secret."""
    if kind == "assign":
        m = _ASSIGN.match(text, at)
        return m and (m.end(), m.end(1) - m.start(1) >= 6)
    if kind == "access":
        m = _ACCESS.match(text, at)
        return m and (m.end(), m.end() - at >= 20)
    if kind == "hex":
        m = _HEX.match(text, at)
        return m and (m.end(), m.end() - at >= 24)
    m = _TOKEN.match(text, at)
    return m and (m.end(), checksum_base62(m[1]) == m[2])


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret in ``text``, in order."""
    if not text:
        return []
    spans, free_from = [], dict.fromkeys(KINDS, 0)
    for last, hits in _automaton().iter(_folded(text)):
        for kind, length in hits:
            start = last + 1 - length
            if start >= free_from[kind] and (m := _match(kind, text, start)):
                end, is_secret = m
                free_from[kind] = end
                if is_secret:
                    spans.append((start, KINDS.index(kind), end))
    return sorted(spans)


def mask_spans(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """``text`` with each run of overlapping spans replaced by a mask."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every document and ``spans``, an array of (kind, start, end)."""
    schema = T.StructType([docs.schema[id_column],
                           T.StructField("spans", T.ArrayType(T.StructType([
                               T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                               T.StructField("end", T.LongType())])))])
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type)], names=[id_column, "spans"])

    return docs.select(id_column, text_column).mapInArrow(scanned, schema)


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in its text masked; all other columns stay as they are."""
    at = docs.columns.index(text_column)

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [mask_spans(t := text.as_py(), find_spans(t)) for text in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redacted, docs.schema)
