"""Byte-level BPE encoding and decoding with a vocabulary of ranks.

Texts are cut into pre-tokens (a word, number or run of signs with the space
before it, a run of white space, or an English contraction) by a small
automaton. Each character stands for a function on the automaton's states;
as composing functions is associative, the state before every character
follows from a scan over whole batches, without a regular expression. Pairs
are then merged within each distinct pre-token, and the results are cached.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from pricebars.llm.arrow_text import text_chunks, with_arrow_columns

# Character symbols. An apostrophe that may start a contraction is SHORT ('s) or LONG ('re);
# white space before other text is GLUE (a space, which joins what follows) or LAST.
LETTER, NUMBER, SIGN, SHORT, LONG, GLUE, LAST, SPACE = range(8)
# States: what a character may continue. ONE and TWO are letters that a contraction still needs.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_SIGNS, GLUED, IN_SPACE, ONE, TWO = range(8)

#: For each symbol, the state after it if it starts a pre-token, and the states in which it continues one.
STARTS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, SHORT: ONE, LONG: TWO, GLUE: GLUED, LAST: CLOSED, SPACE: IN_SPACE}
CONTINUES = {
    LETTER: {IN_LETTERS: IN_LETTERS, GLUED: IN_LETTERS, TWO: ONE, ONE: CLOSED},
    NUMBER: {IN_NUMBERS: IN_NUMBERS, GLUED: IN_NUMBERS},
    SIGN: {IN_SIGNS: IN_SIGNS, GLUED: IN_SIGNS},
    SHORT: {IN_SIGNS: IN_SIGNS, GLUED: IN_SIGNS},
    LONG: {IN_SIGNS: IN_SIGNS, GLUED: IN_SIGNS},
    SPACE: {IN_SPACE: IN_SPACE},
}


def characters_like(pattern: str) -> np.ndarray:
    """All code points that one character of a pattern matches in the tokenizer library, whose Unicode version counts.

    With a vocabulary of single bytes, encoding keeps what the pattern matches and drops the rest.
    """
    library = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return np.frombuffer(library.decode_bytes(library.encode_ordinary(everything)).decode().encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=1)
def character_symbols() -> np.ndarray:
    """The symbol of every code point."""
    table = np.full(0x110000, SIGN, np.uint8)
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        table[characters_like(pattern)] = symbol
    return table


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Results, compositions and split flags of the automaton's transition functions.

    Functions 0 to 7 belong to the symbols and 8 to 15 to the same symbols at
    the start of a text. The others are what these compose to.
    """
    after = [tuple(CONTINUES.get(symbol, {}).get(state, STARTS[symbol]) for state in range(8)) for symbol in range(8)]
    after += [(function[CLOSED],) * 8 for function in after]
    splits = np.array([[state not in CONTINUES.get(symbol, {}) for state in range(8)] for symbol in range(8)] + [[True] * 8] * 8)
    number = {}
    for i, function in enumerate(after):
        number.setdefault(function, i)
    for first in after:  # the list grows until it is closed under composition
        for then in after[:16]:
            both = tuple(then[state] for state in first)
            if both not in number:
                number[both] = len(after)
                after.append(both)
    table = np.array([[number[tuple(then[state] for state in first)] for then in after] for first in after], np.uint8)
    return np.array(after, np.uint8), table, splits


def scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """The state after each function when all are applied in turn from ``CLOSED``."""
    after, composed, _ = transition_functions()
    rows = -(-len(functions) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for column in range(1, width):
        grid[column] = composed[grid[column - 1], grid[column]]
    before = np.full(rows, CLOSED, np.uint8)
    if rows > 1:
        before[1:] = scan(grid[-1, :-1])
    return after[grid, before].T.ravel()[: len(functions)]


def split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pre-tokens start, for UTF-8 texts laid end to end."""
    if not len(data):
        return np.zeros(0, np.int64)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    symbols = character_symbols()[points]
    first = np.zeros(len(points) + 2, bool)
    first[np.searchsorted(leads, offsets)] = True
    follows = ~first[1:-1]  # whether the next character belongs to the same text
    space = symbols == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & follows[:-1])
    symbols[last] = np.where(points[last] == 32, GLUE, LAST)
    quotes = np.flatnonzero((points[:-1] == ord("'")) & follows[:-1])
    after = points[quotes + 1]
    symbols[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
    quotes = quotes[quotes + 2 < len(points)]
    after, then, whole = points[quotes + 1], points[quotes + 2], follows[quotes + 1]
    for pair in ("re", "ve", "ll"):
        symbols[quotes[(after == ord(pair[0])) & (then == ord(pair[1])) & whole]] = LONG
    functions = symbols + 8 * first[: len(points)].astype(np.uint8)
    states = np.empty(len(points), np.uint8)
    states[0], states[1:] = CLOSED, scan(functions)[:-1]
    return leads[transition_functions()[2][functions, states]]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair with the lowest rank is merged first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))  # by the start of a part; 0 where a part was merged away
    starts = list(range(-1, len(piece)))  # the start of the part before
    waiting = [(ranks[pair], i, i + 2) for i in range(len(piece) - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            starts[end] = start
            if (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(waiting, (rank, start, ends[end]))
        if start and (rank := ranks.get(piece[starts[start] : end])) is not None:
            heapq.heappush(waiting, (rank, starts[start], end))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Vocabulary(dict):
    """Ranks by token bytes; as a dictionary, packed ids by pre-token, for at most ``cache_size`` of them."""

    def __init__(self, ranks_file: bytes, cache_size: int = 500_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.cache_size = cache_size
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(merge(piece, self.ranks), np.int32).tobytes()
        if len(self) >= self.cache_size:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and the byte positions at which its tokens end."""
        ids, counts = [], []
        for data, offsets in text_chunks(texts):
            cuts, raw = split_points(data, offsets), data.tobytes()
            pieces = [raw[a:b] for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(raw)])]
            rows = np.searchsorted(cuts, offsets).tolist()
            for a, b in zip(rows[:-1], rows[1:]):
                ids.append(b"".join(map(self.__getitem__, pieces[a:b])))
                counts.append(len(ids[-1]) // 4)
        flat = np.frombuffer(b"".join(ids), np.int32)
        rows = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32)
        ends = np.cumsum(self.lengths[flat])
        ends -= np.repeat(np.concatenate([[0], ends])[rows[:-1]], counts)
        return tuple(pa.ListArray.from_arrays(pa.array(rows), pa.array(values)) for values in (flat, ends.astype(np.int32)))

    def decode(self, ids: pa.ListArray, ends: pa.ListArray) -> pa.Array:
        """The bytes of each row's tokens, put in place by their end positions."""
        texts = []
        for row, stops in zip(ids, ends):
            tokens, stops = (np.asarray(part.values if part.is_valid else [], np.int64) for part in (row, stops))
            starts = np.concatenate([[0], stops[:-1]])[: len(stops)]
            place = np.repeat(self.starts[tokens] - starts, stops - starts) + np.arange(stops[-1] if len(stops) else 0)
            texts.append(self.bytes[place].tobytes())
        return pa.array(texts, pa.binary())


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file, shared by the tasks of one worker."""
    return Vocabulary(ranks_file)


def read_ranks(path: str) -> bytes:
    """A file of base64 tokens and their ranks, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends``, the byte position in the text at which each token ends.

    Whole texts are encoded without special tokens. NULL and empty texts have
    no tokens; columns with the new names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield list(vocabulary(ranks).encode(batch.column(text_col)))

    return with_arrow_columns(docs, "token_ids array<int>, token_ends array<int>", run, () if keep_text else (text_col,))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` and ``token_ends`` stand for; NULL ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [vocabulary(ranks).decode(batch.column("token_ids"), batch.column("token_ends"))]

    return with_arrow_columns(encoded, "decoded binary", run, ("token_ends",))
