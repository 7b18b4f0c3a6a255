"""Secret scanning: a keyword automaton first, expressions only where a keyword was hit, then checksums.

One pass of an Aho-Corasick automaton over a text finds the literal parts that
credentials must hold.  The expression of a kind then runs from those hits
only.  Platform tokens that embed a checksum count only when it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.text import free_name, id_and_text

#: Kinds in the order in which spans that start at one place are listed.
KINDS = ("assign", "access", "hex", "token")
MASK = "[SECRET]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
#: Hexadecimal keys have no fixed literal part, so their own long run is the anchor.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Thirty random characters, then six that encode the CRC-32 of those thirty.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

#: Literal parts of each kind, lower case.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(6, "0") == check


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of all secrets in code points, end exclusive, by start and then kind.

    Spans of one kind do not overlap.  An assignment needs a value of six
    characters or more; a shorter one is passed over as a whole.
    """
    hits: dict[str, list[int]] = {"assign": [], "access": [], "token": []}
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lowered; positions must stay
        lowered = text.translate(LOWER)
    for end, (kind, size) in keyword_automaton().iter(lowered):
        hits[kind].append(end - size + 1)
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    for kind, pattern in (("assign", ASSIGN), ("access", ACCESS), ("token", CHECKED)):
        done = 0
        for start in hits[kind]:
            if start < done or not (match := pattern.match(text, start)):
                continue
            if kind == "token" and not checksum_holds(match[1], match[2]):
                continue
            done = match.end()
            if kind != "assign" or len(match[2]) >= 6:
                found.append((start, done, kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[tuple[int, int, str]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every stretch covered by spans replaced by one mask."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its secrets: counts per kind, a digest of the basic kinds, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    those three kinds, as ``spans`` writes them), spans.  Null and empty texts have no spans;
    each row is scanned for itself, so repeated rows repeat; other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text)
                base = [s for s in spans if s[2] != "token"]
                kinds = [s[2] for s in base]
                rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                   "spans string")


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents with every secret in the text replaced by ``[SECRET]``; no row is dropped.

    A null text stays null.  ``length_col``, when given, is set to the new length of masked texts.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else masked(t, find_secrets(t)))

    if length_col is None:
        return docs.withColumn(text_col, mask(F.col(text_col)))
    new = free_name(docs, "masked")
    out = docs.withColumn(new, mask(F.col(text_col)))
    length = F.when(F.col(new).eqNullSafe(F.col(text_col)), F.col(length_col)).otherwise(
        F.length(new).cast(docs.schema[length_col].dataType))
    return out.withColumn(length_col, length).withColumn(text_col, F.col(new)).drop(new)
