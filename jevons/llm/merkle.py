"""Document fingerprints as Merkle trees, built and compared with SQL functions only.

A text is divided into sections (at empty lines), paragraphs (lines) and runs of some 8 to 48
characters. Runs end at white space or punctuation, so a letter put in or taken out changes the runs
around it and leaves those further on as they were. Runs are hashed to 64 bits; a paragraph's digest
is made from those of its runs, a section's from its paragraphs, the root from the sections. Equal
texts have equal roots. Where roots differ, the branches with different digests lead to the edited
paragraphs, and the share of runs in common tells how much of the text is the same.

A fingerprint is written as the root followed by ``S`` section, ``P`` paragraph and ``L`` run digests
in the order of the text; of a run's digest, 32 bits are written, which are enough to count common runs.
Its length and the time to make it grow in proportion to the text, of which nothing is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = r"(?s).{7,47}?[\s\p{P}]|.{1,48}"


def _written(digest: Column) -> Column:
    return F.lpad(F.lower(F.hex(digest)), 16, "0")


def _branch(mark: str, children: Column, digests: Callable[[Column], Column], text: Callable[[Column], Column]) -> Column:
    """(digest, text) of a node above ``children``: the hash of their digests, and how the subtree is written."""
    def node(of: Column) -> Column:
        digest = F.xxhash64(digests(of))
        return F.struct(digest.alias("digest"), F.concat(F.lit(mark), _written(digest), F.array_join(text(of), "")).alias("text"))

    return F.transform(F.array(children), node)[0]  # evaluates the children once


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    def paragraph(line: Column) -> Column:
        runs = F.transform(F.regexp_extract_all(line, F.lit(RUN), F.lit(0)), lambda run: F.xxhash64(run))
        return _branch("P", runs, lambda of: of,
                       lambda of: F.transform(of, lambda d: F.concat(F.lit("L"), F.substring(_written(d), 9, 8))))

    def above(mark: str, nodes: Column) -> Column:
        return _branch(mark, nodes, lambda of: of["digest"], lambda of: of["text"])

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1),
                           lambda part: above("S", F.transform(F.split(part, "\n", -1), paragraph)))
    return above("", sections)["text"]


def root(of: Column) -> Column:
    """The root digest of a fingerprint: equal for equal texts."""
    return F.substring(of, 1, 16)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct runs that two fingerprints have in common, 0 to 1; 1 for equal texts."""
    runs = lambda f: F.array_distinct(F.regexp_extract_all(f, F.lit("L([0-9a-f]{8})"), F.lit(1)))
    total = F.size(runs(a)) + F.size(runs(b))
    return (F.when(root(a) == root(b), F.lit(1.0)).when(total == 0, F.lit(0.0))
            .otherwise(2.0 * F.size(F.array_intersect(runs(a), runs(b))) / total))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` whose digest is not among those of ``b``."""
    digests = lambda f: F.regexp_extract_all(f, F.lit("P([0-9a-f]{16})"), F.lit(1))
    numbered = F.transform(digests(a), lambda d, i: F.when(~F.array_contains(digests(b), d), i))
    return F.when(root(a) == root(b), F.array().cast("array<int>")).otherwise(F.array_compact(numbered))
