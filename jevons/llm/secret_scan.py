"""Find and mask credentials in texts: fixed patterns plus a token-efficiency test.

A tokenizer's vocabulary holds the pieces that ordinary writing is made of, so ordinary words need
few tokens. Random strings (keys, passwords, session tokens) fall apart into very short pieces.
The scan therefore measures characters per token of every long run of key-like characters and
reports runs below ``min_ratio``, after leaving out digests of common lengths, UUIDs and plain
numbers, which look random but are identifiers.
"""

from __future__ import annotations

import re
from functools import partial

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from jevons.llm.rows import map_rows

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hex digests by length (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512) and UUIDs.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
NUMBER = re.compile(r"[0-9+/_=-]+")
MASK = "[secret]"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assigned credentials, access key ids and long hex strings."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def is_identifier(run: str) -> bool:
    """Whether all of a run is a digest of a usual length, a UUID or a number."""
    return bool(HEX_ONLY.fullmatch(run) and len(run) in DIGEST_LENGTHS or UUID.fullmatch(run) or NUMBER.fullmatch(run))


def random_spans(text: str, encoder: tiktoken.Encoding, min_ratio: float,
                 known: list[tuple[int, int, str]] = ()) -> list[tuple[int, int, str]]:
    """Runs of key-like characters with fewer than ``min_ratio`` characters per token.

    Of a run that touches ``known`` spans, sorted by start, the parts outside them are tested.
    """
    found, first = [], 0
    for m in CANDIDATE.finditer(text):
        while first < len(known) and known[first][1] <= m.start():
            first += 1
        at, parts = m.start(), []
        for start, end, _ in known[first:]:
            if start >= m.end():
                break
            parts.append((at, start))
            at = max(at, end)
        for start, end in (*parts, (at, m.end())):
            run = text[start:end]
            if (CANDIDATE.fullmatch(run) and not is_identifier(run)
                    and len(run) < min_ratio * len(encoder.encode_ordinary(run))):
                found.append((start, end, "random"))
    return found


def find_spans(text: str, encoder: tiktoken.Encoding, min_ratio: float) -> list[tuple[int, int, str]]:
    """All spans of a text by start; random ones do not overlap those of patterns."""
    base = pattern_spans(text)
    return sorted(base + random_spans(text, encoder, min_ratio, base), key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span, overlapping ones merged, replaced by a marker."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            if start >= at:
                parts += [text[at:start], MASK]
            at = end
    return "".join([*parts, text[at:]])


def encoder_from(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def scan_secrets(docs: DataFrame, ranks_path: str, min_ratio: float = 2.0) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: spans is an array of (start, end, kind) structs.

    Positions are code points, ends exclusive. A null text counts as empty and has no spans;
    repeated rows are scanned one by one; columns other than doc_id and text are ignored.
    """
    def scan(rows, encoder):
        for doc_id, text in rows:
            yield doc_id, [{"start": a, "end": b, "kind": k} for a, b, k in find_spans(text or "", encoder, min_ratio)]

    return map_rows(docs.select("doc_id", "text"), scan,
                    "doc_id BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>",
                    partial(encoder_from, ranks_path))


def mask_secrets(docs: DataFrame, ranks_path: str, min_ratio: float = 2.0) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; null texts stay null.

    Every row and every other column is kept; ``n_chars``, where present, follows the new text.
    """
    def clean(rows, encoder):
        for row in rows:
            text = row[at]
            spans = find_spans(text, encoder, min_ratio) if text else []
            yield (*row[:at], mask(text, spans) if spans else text, *row[at + 1:])

    at = docs.columns.index("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = map_rows(docs, clean, schema, partial(encoder_from, ranks_path))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out
