"""Fill-in-middle training texts: a span is cut out of a document and moved to the end.

A text is a sequence of units: runs of ASCII letters, and single other characters. One regular
expression matches all of it as a repeated group. The ``regex`` library keeps every repetition of a
group, so the ends of the group's captures are at once the number of units and all places to cut.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jevons.llm.rows import map_rows

#: Possessive, as no unit is ever taken back.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


class Marks(NamedTuple):
    """Strings that precede the three parts of a text; a text that contains one of them stays as it is."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, draws: list[int], marks: Marks, plain_percent: int, suffix_first_percent: int) -> tuple:
    """(units, form, characters of the prefix, of the middle, output) of one text."""
    ends = UNITS.fullmatch(text).ends(1)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in marks):
        return len(ends), "plain", None, None, text
    first, last = sorted(draw % (len(ends) + 1) for draw in draws[:2])
    start, end = ends[first - 1] if first else 0, ends[last - 1] if last else 0
    prefix, middle, suffix = marks.prefix + text[:start], marks.middle + text[start:end], marks.suffix + text[end:]
    if draws[3] % 100 < suffix_first_percent:
        return len(ends), "spm", start, end - start, suffix + prefix + middle
    return len(ends), "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, marks: Marks = Marks(), plain_percent: int = 10, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts the units of the text. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``: unchanged, as about ``plain_percent`` of the texts are, and all that are empty or contain
    a mark. The numbers of characters are null then. Null texts count as empty. The same id is always cut
    at the same share of units, so repeated rows give equal results; rows without id share one draw.
    A text is matched as a whole, which takes about 50 bytes per unit. Other columns are ignored.
    """
    def cut(rows):
        for doc_id, text in rows:
            yield doc_id, *rearrange(text or "", _draws(seed, doc_id), marks, plain_percent, suffix_first_percent)

    return map_rows(docs.select("doc_id", "text"), cut,
                    "doc_id BIGINT, n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, output STRING")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The source text of an output; no mark occurs in its parts."""
    after = lambda mark, text: F.substring_index(text, mark, -1)
    before = lambda mark, text: F.substring_index(text, mark, 1)
    middle, rest = after(marks.middle, output), before(marks.middle, output)
    psm = F.concat(after(marks.prefix, before(marks.suffix, rest)), middle, after(marks.suffix, rest))
    spm = F.concat(after(marks.prefix, rest), middle, after(marks.suffix, before(marks.prefix, rest)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
