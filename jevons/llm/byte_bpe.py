"""Byte-level BPE as a lazily built transducer, and a streaming decoder.

Merging pairs by rank looks at a whole word before it settles on any token. Read from the left, the
same tokens come out of a finite-state transducer: every prefix of a word has exactly one possible
last token, and which one follows from the token before it. A state keeps the bytes at the end that
may still be part of a longer token, with the token that ended at each place where one could
begin. After each byte the transducer puts out the length of the last token there. All that can still
follow continues from one of the open places, so tokens are final up to where the ways back from these
meet: they leave while a long word is still being read. States and transitions are made when a text
first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import regex
from pyspark.sql import DataFrame

from jevons.llm.rows import map_rows

#: How the vocabulary's texts are split before merging; merges never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
BLOCK = 4096  # bytes of a long match after which final tokens are put out
#: A match never spans the place before a blank that a visible character follows.
WORD_START = re.compile(r"(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a file of base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class MergeTransducer:
    """Encodes the bytes of one split match; ``max_states`` bounds the memory for states.

    A state is (open bytes, tokens): ``tokens[i]`` is the token that ended before open byte i, or
    None where no token can begin. The empty token stands for the beginning of the match.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 400_000):
        self.ranks, self.max_states = ranks, max_states
        self.open = {t[:i] for t in ranks for i in range(1, len(t))}
        self.edges: dict[bytes, tuple[tuple, tuple]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.alike: dict[bytes, bytes] = {b"": b""}
        self.first_alike: dict[tuple, bytes] = {}
        self.reset()

    def reset(self) -> None:
        start = (b"", (b"",))
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, int] = {}  # state and byte to next state and length of the last token
        self.neighbours.clear()

    def edge_pieces(self, token: bytes) -> tuple[tuple, tuple]:
        """First and last piece of a token while its bytes merge, each with the rank that ends it."""
        known = self.edges.get(token)
        if known is None:
            never = len(self.ranks)
            parts, first, last = [token[i:i + 1] for i in range(len(token))], [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], never), i) for i in range(len(parts) - 1))
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.edges[token] = ((*first, (parts[0], never)), (*last, (parts[-1], never)))
        return known

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses from one token into the next while both take shape.

        Of equal ranks the merge further left comes first.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            lasts, firsts, i, j, known = self.edge_pieces(left)[1], self.edge_pieces(right)[0], 0, 0, True
            while known:
                (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
                across = self.ranks.get(a + b)
                if across is not None and across < a_ends and across <= b_ends:
                    known = False
                elif i + 1 < len(lasts) and a_ends <= b_ends:
                    i += 1
                elif j + 1 < len(firsts):
                    j += 1
                else:
                    break
            self.neighbours[left, right] = known
        return known

    def representative(self, token: bytes) -> bytes:
        """One token for all that have the same effect on what may follow them.

        Only last pieces that begin some longer token can take part in a merge across the border.
        """
        known = self.alike.get(token)
        if known is None:
            lasts, since, effect = self.edge_pieces(token)[1], -1, []
            for piece, ends in lasts:
                if piece in self.open:
                    effect.append((piece, since, ends))
                since = ends
            known = self.alike[token] = self.first_alike.setdefault(tuple(effect), token)
        return known

    def grow(self, number: int, byte: int) -> int:
        """Make the transition of a state on a byte: the next state, times 65536, plus the length of the last token."""
        text, before = self.states[number]
        text += bytes((byte,))
        last, kept = b"", []
        for i, left in enumerate(before):
            tail = text[i:]
            if left is not None and not last and tail in self.ranks and (not left or self.may_follow(left, tail)):
                last = tail
            if left is not None and tail in self.open:
                kept.append(left)
            elif kept:
                kept.append(None)
        key = (text[len(text) - len(kept):], (*kept, self.representative(last)))
        target = self.numbers.setdefault(key, len(self.states))
        if target == len(self.states):
            self.states.append(key)
        step = self.steps[number << 8 | byte] = target << 16 | len(last)
        return step

    def settled(self, state: int, lengths: list[int]) -> int:
        """Up to which byte the tokens are final: where the ways back from all open places meet."""
        text, before = self.states[state]
        first = len(lengths) - len(text)
        places = {first + i for i, left in enumerate(before) if left is not None}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - lengths[last - 1])
        return places.pop()

    def tokens(self, word: bytes, lengths: list[int], end: int) -> list[int]:
        """Ids of the tokens up to ``end``, read back from there."""
        out = []
        while end:
            start = end - lengths[end - 1]
            out.append(self.ranks[word[start:end]])
            end = start
        return out[::-1]

    def stream(self, blocks: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of one match that comes in blocks; each block brings the tokens that have become final."""
        if len(self.states) > self.max_states:
            self.reset()
        state, steps, word, lengths = 0, self.steps, b"", []
        for block in blocks:
            word += block
            for byte in block:
                step = steps.get(state << 8 | byte) or self.grow(state, byte)
                state = step >> 16
                lengths.append(step & 0xFFFF)
            final = self.settled(state, lengths)
            yield self.tokens(word, lengths, final)
            word, lengths = word[final:], lengths[final:]
        yield self.tokens(word, lengths, len(word))

    def encode(self, word: bytes) -> list[int]:
        if word in self.ranks:
            return [self.ranks[word]]
        if len(word) > BLOCK:
            return list(chain.from_iterable(self.stream(word[i:i + BLOCK] for i in range(0, len(word), BLOCK))))
        if len(self.states) > self.max_states:
            self.reset()
        state, steps, lengths = 0, self.steps, []
        for byte in word:
            step = steps.get(state << 8 | byte) or self.grow(state, byte)
            state = step >> 16
            lengths.append(step & 0xFFFF)
        return self.tokens(word, lengths, len(word))


class WordMemo:
    """Ids of whole texts, remembering the ids of each word that follows a blank as 32-bit bytes.

    ``encode(list of strings)`` returns the ids of each string by itself. Up to ``size`` words are
    kept; beyond that the memo starts anew.
    """

    def __init__(self, encode, size: int = 400_000):
        self.encode, self.size, self.known = encode, size, {}

    def ids(self, text: str) -> bytes:
        words = text.split(" ")
        try:  # every known word begins with a visible character, so the cuts are right
            rest = b"".join(map(self.known.__getitem__, words[1:]))
        except KeyError:
            new = set(words[1:]).difference(self.known)
            if any(not w or w[0].isspace() for w in new):
                words = WORD_START.split(text)
                words[1:] = [w[1:] for w in words[1:]]
                new = set(words[1:]).difference(self.known)
            if len(self.known) > self.size:
                self.known.clear()
                new = set(words[1:])
            new = list(new)
            self.known.update(zip(new, self.packed([" " + w for w in new]), strict=True))
            rest = b"".join(map(self.known.__getitem__, words[1:]))
        return next(self.packed(words[:1])) + rest

    def packed(self, strings: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in self.encode(strings))


@lru_cache(maxsize=1)
def text_encoder(ranks_path: str) -> WordMemo:
    """Encodes whole texts: split matches go through the transducer one by one.

    What it has learnt is kept for the later tasks of the same Python process.
    """
    machine = MergeTransducer(read_ranks(ranks_path))
    match_ids = lru_cache(maxsize=400_000)(lambda match: tuple(machine.encode(match.encode())))
    return WordMemo(lambda words: [[i for m in SPLIT.findall(w) for i in match_ids(m)] for w in words])


def decode_stream(ids: Iterable[int], tokens: list[bytes], block: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, given out as soon as its characters are complete.

    A token may end inside a character; the decoder's state carries the open bytes to the next
    block. Bytes that are not valid UTF-8 become U+FFFD.
    """
    decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
    while held := b"".join(map(tokens.__getitem__, islice(ids, block))):
        yield decoder.decode(held)
    yield decoder.decode(b"", final=True)


def _tools(ranks_path: str) -> tuple[WordMemo, list[bytes], list[str]]:
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return text_encoder(ranks_path), tokens, [str(i) for i in range(len(tokens))]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) for every row; null texts count as empty, repeated rows are encoded each."""
    def encode(rows, encoder):
        for doc_id, text in rows:
            yield doc_id, memoryview(encoder.ids(text or "")).cast("I").tolist()

    return map_rows(docs.select("doc_id", "text"), encode, "doc_id BIGINT, ids ARRAY<INT>",
                    partial(text_encoder, ranks_path))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row: ids in decimal, joined by blanks.

    The second digest is of the text that the streaming decoder makes of the ids, so it equals the
    source's where the round trip is exact. Null texts count as empty.
    """
    def digest(rows, tools):
        encoder, tokens, names = tools
        for doc_id, text in rows:
            ids = memoryview(encoder.ids(text or "")).cast("I").tolist()
            decoded = hashlib.sha256()
            for part in decode_stream(ids, tokens):
                decoded.update(part.encode())
            yield (doc_id, len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                   decoded.hexdigest())

    return map_rows(docs.select("doc_id", "text"), digest,
                    "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING", partial(_tools, ranks_path))
