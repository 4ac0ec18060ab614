"""Byte-level byte-pair encoding of text columns, and decoding.

Encoding doesn't carry out merges one by one. Two tokens stay apart if encoding their bytes
together gives just these two, which the order of the merges behind them decides. A piece (one
match of the split pattern) has exactly one sequence of tokens in which all neighbours stay
apart: its encoding. It is found from the left, longest token first, and no place that leads
nowhere is tried twice. A process remembers pairs of tokens and the words it has seen, both up
to a fixed size, so memory stays bounded however many different words there are.

Decoding turns ids back into text with an incremental UTF-8 decoder: a character whose
bytes are spread over several tokens appears once its last byte has arrived.

NULL and empty texts give an empty id list. Bytes that are not valid UTF-8 become U+FFFD
first. Special tokens are plain text. Rows are independent: repeated rows, empty tables
and further columns pass through unchanged.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# The split pattern that belongs to the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# What a process remembers at most: pairs of neighbouring tokens, and the ids of words (rough sizes).
MAX_PAIRS = 300_000
MAX_WORD_BYTES = 80_000_000
WORD_BYTES, ID_BYTES = 150, 8
USUAL_BYTES = 4  # where the search for the longest token starts
ROWS_PER_BATCH = 500
NEVER = 1 << 62


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file (base64 token and rank per line), by default the 50k
    byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Merges:
    """The merges behind a vocabulary: which two tokens each token is made of."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.beginnings = {t[:k] for t in self.ranks for k in range(1, len(t))}
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None and max(a, b) < rank and self.stay_apart(a, b, rank):
                    self.parts[rank] = (a, b)
                    break

    def stay_apart(self, a: int, b: int, before: int | None = None) -> bool:
        """Whether encoding the bytes of ``a`` and ``b`` together gives exactly these two
        tokens, counting only merges that come earlier than ``before``.

        Goes back in time along the boundary: undo the latest merge on either side, and
        see whether the two tokens that then touch would have merged before it."""
        until_a = until_b = NEVER if before is None else before
        while True:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            # Equal merges run from left to right, so one that starts at the boundary's left wins.
            if joined is not None and joined < until_a and joined <= until_b and joined != before:
                return False
            made_a, made_b = a in self.parts, b in self.parts
            if made_b and (not made_a or b >= a):
                until_b, b = b, self.parts[b][0]
            elif made_a:
                until_a, a = a, self.parts[a][1]
            else:
                return True


class Neighbours(dict):
    """Whether two tokens stay apart, by ``first << 32 | second``; found when first asked for."""

    def __init__(self, merges: Merges):
        self.merges = merges

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        apart = self[pair] = self.merges.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return apart


class PieceEncoder:
    """Finds the one sequence of tokens of a piece in which all neighbours stay apart."""

    def __init__(self, merges: Merges):
        self.ranks, self.apart = merges.ranks, Neighbours(merges)
        # For each token and each beginning of one: the longest token that it starts with, and its length.
        self.longest: dict[bytes, tuple[int, int]] = {}
        for start in sorted(merges.beginnings | merges.ranks.keys()):
            rank = merges.ranks.get(start)
            self.longest[start] = self.longest[start[:-1]] if rank is None else (rank, len(start))

    def _shorter(self, piece: bytes, at: int, end: int) -> tuple[int, int]:
        """The longest token from ``at`` that ends before ``end``, and its length: 0 if there is none."""
        return self.longest[piece[at : end - 1]] if end - 1 > at else (-1, 0)

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest, apart, size = self.longest.get, self.apart, len(piece)
        at, last = 0, -1
        out: list[int] = []
        starts: list[int] = []
        dead_ends: set[int] = set()
        while at < size:
            # Beginnings of a beginning are known too, so the search can start in the middle.
            reach = at + USUAL_BYTES
            found = longest(piece[at:reach])
            if found is None:
                while found is None:
                    reach -= 1
                    found = longest(piece[at:reach])
            else:
                while reach < size and (more := longest(piece[at : reach + 1])) is not None:
                    reach += 1
                    found = more
            token, length = found
            while at + length in dead_ends or (last >= 0 and not apart[last << 32 | token]):
                token, length = self._shorter(piece, at, at + length)
                while not length:
                    # Nothing fits here, so the token before has to be a shorter one.
                    dead_ends.add(at)
                    out.pop()
                    end, at, last = at, starts.pop(), out[-1] if out else -1
                    token, length = self._shorter(piece, at, end)
            out.append(token)
            starts.append(at)
            at, last = at + length, token
        return out


class Encoder:
    """Encodes whole texts: splits them into pieces and remembers the words it has seen."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.merges = Merges(rank_file)
        self.encode_piece = PieceEncoder(self.merges).encode
        self.pieces = regex.compile(pattern).findall
        self.keeps_words = pattern == SPLIT_PATTERN
        self.words: dict[str, tuple[int, ...] | None] = {}
        self.size = 0

    def encode_anew(self, text: str) -> list[int]:
        """The ids of a text, without looking up or remembering its words."""
        if self.keeps_words and text[1:].isalpha() and text[0] == " " and text.isascii():
            return self.encode_piece(text.encode())  # a blank and letters are one piece
        out: list[int] = []
        for piece in self.pieces(text):
            out += self.encode_piece(piece.encode("utf-8", "replace"))
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a text, each match of the split pattern encoded separately.

        A blank with another character than white space on either side always starts a
        new match, so a text is cut at its blanks and each part looked up. Parts that are
        empty or have white space at an end may share a match with their neighbour; such
        a text is encoded in one go."""
        first, *parts = text.split(" ")
        if first != first.strip():
            return self.encode_anew(text)
        known, out = self.words, self.encode_anew(first) if first else []
        for part in parts:
            ids = known.get(part, 0)
            if ids == 0:
                if self.size >= MAX_WORD_BYTES:
                    known.clear()
                    self.size = 0
                ids = known[part] = tuple(self.encode_anew(" " + part)) if part and part == part.strip() else None
                self.size += WORD_BYTES + len(part) + ID_BYTES * len(ids or ())
            if ids is None:
                return self.encode_anew(text)
            out += ids
        return out


class StreamDecoder:
    """Turns ids into text as they arrive, holding back unfinished characters."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], end: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), end)


_ENCODERS: dict[int, Encoder] = {}


def encoder_for(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """This Python process's encoder for a rank file; later tasks find its tables filled."""
    key = hash((rank_file, pattern))
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(rank_file, pattern)
    return _ENCODERS[key]


def _add_column(docs: DataFrame, name: str, kind, source: str, make) -> DataFrame:
    """``docs`` with a column computed from ``source`` in Python, a few hundred rows at a time."""
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(None).alias("none"))
    rows = docs.select(row.alias("row"), source)
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("made", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                yield pa.RecordBatch.from_arrays([part.column(0), make(part.column(1))], ["row", "made"])

    out = rows.mapInArrow(run, schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], F.col("made").alias(name))


def _ids(texts: pa.Array, encoder: Encoder) -> pa.Array:
    run = encoder.encode
    return pa.array((run(t.as_py().decode("utf-8", "replace")) if t.is_valid else [] for t in texts), pa.list_(pa.int32()))


def _texts(lists: pa.Array, encoder: Encoder) -> pa.Array:
    tokens = encoder.merges.tokens
    ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    spans = zip(ends, ends[1:], lists.is_valid().to_pylist())
    return pa.array((StreamDecoder(tokens).feed(ids[a:b].tolist() if known else (), True) for a, b, known in spans), pa.string())


def encode(
    docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the token ids of each text (replacing a column of that name).

    The rank file is sent to the executors once; its size is that of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    text = F.col(f"`{text_col}`").cast("binary").alias("text")
    return _add_column(docs, ids_col, ArrayType(IntegerType()), text, lambda texts: _ids(texts, encoder_for(shared.value, pattern)))


def decode(docs: DataFrame, rank_file: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id list (replacing a column of that name); NULL gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    ids = F.col(f"`{ids_col}`").alias("ids")
    return _add_column(docs, text_col, StringType(), ids, lambda lists: _texts(lists, encoder_for(shared.value)))


def encode_and_decode(docs: DataFrame, rank_file: bytes, text_col: str = "text", name: str = "coded") -> DataFrame:
    """``docs`` with a struct of each text's ``token_ids`` and what these give back, ``decoded``: both
    directions in one pass, with one set of tables in each process."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kind = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def both(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(shared.value)
        ids = _ids(texts, encoder)
        return pa.StructArray.from_arrays([ids, _texts(ids, encoder)], ["token_ids", "decoded"])

    return _add_column(docs, name, kind, F.col(f"`{text_col}`").cast("binary").alias("text"), both)
