"""Chat turns as training text that can be read back exactly.

Every turn is written between an opening and a closing mark of its role. A text may itself hold such
marks. Each turn is therefore rendered, parsed again and compared with its source; where the result
differs, the marks inside the text are escaped with a backslash (one more where there already are
some), which the parser takes out again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from jevons.llm.rows import SLICE, map_rows

#: Opening and closing mark by role; other roles are named inside their marks.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
ROLE_OF = {opening: role for role, (opening, _) in MARKS.items()}
MARK = re.compile(r"<</?SYS>>|\[/?(?:INST|ROLE)\]|</?s>")
#: A mark with any number of backslashes after its bracket.
ESCAPABLE = re.compile(r"(<</?|\[/?|</?)(\\*)(SYS>>|(?:INST|ROLE)\]|s>)")


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPABLE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end enclose the text as it is written.

    Raises ValueError where the input does not follow the grammar.
    """
    at = 0
    while at < len(formatted):
        opening = MARK.match(formatted, at)
        closing = opening and MARK.search(formatted, opening.end())
        role = opening and ROLE_OF.get(opening[0])
        if not closing or closing[0] != (MARKS[role] if role else OTHER)[1] or opening[0] not in {*ROLE_OF, OTHER[0]}:
            raise ValueError(f"no turn at {at}")
        start, end = opening.end(), closing.start()
        if role is None:
            name, line = json.JSONDecoder().raw_decode(unescape(formatted[start:end].split("\n", 1)[0])), "\n"
            role, start = name[0], formatted.index(line, start) + 1
        yield role, unescape(formatted[start:end]), start, end
        at = closing.end()


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as (formatted, start and end of its text); marks in the text are escaped if need be."""
    opening, closing = MARKS.get(role, OTHER)
    if role not in MARKS:
        opening += escape(json.dumps(role)) + "\n"
    for written in (text, escape(text)):
        formatted = opening + written + closing
        try:
            turns = list(parse(formatted))
        except ValueError:
            continue
        if turns == [(role, text, len(opening), len(opening) + len(written))]:
            return formatted, len(opening), len(opening) + len(written)
    raise ValueError("a turn could not be read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row of training text per turn: (conv_id, turn, formatted, loss_start, loss_end).

    The rows of a conversation, by turn, make up its text. The loss covers the code points from
    loss_start up to loss_end: the text of assistant turns, nothing of the others (0, 0). Null roles
    and texts count as empty; repeated rows are repeated turns. Each turn is formatted by itself, so
    a conversation of any length is spread over all tasks.
    """
    def rows_of(rows):
        for conv_id, turn, role, text in rows:
            formatted, start, end = render(role or "", text or "")
            yield conv_id, turn, formatted, *((start, end) if role == "assistant" else (0, 0))

    return map_rows(conversations.select("conv_id", "turn", "role", "text"), rows_of,
                    "conv_id BIGINT, turn BIGINT, formatted STRING, loss_start BIGINT, loss_end BIGINT")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns and sum up each conversation, to compare with its source.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). A digest needs
    a conversation's turns one after the other; they are read as a stream, so memory does not grow
    with their number. Turns with equal numbers are taken in the order of their formatted text.
    """
    schema = ("conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
              "formatted_chars BIGINT")

    def sum_up(batches):
        current, done, turns, loss, sums = None, [], None, None, None

        def finished():
            return current[0], sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]

        def batch_of(rows):
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for conv_id, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv_id,):
                    if current:
                        done.append(finished())
                    current, turns, loss, sums = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said, _, _ in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    sums[0] += 1
                learnt = unescape(text[start:end])
                loss.update(learnt.encode())
                sums[1] += len(learnt)
                sums[2] += len(text)
            if len(done) >= SLICE:
                yield batch_of(done)
                done = []
        if current:
            yield batch_of([*done, finished()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "turn", "formatted", "loss_start", "loss_end").mapInArrow(sum_up, schema)
