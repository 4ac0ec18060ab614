"""Token counts that follow edits without encoding a text again.

A text is cut before every blank that another character than white space follows; no token
crosses such a cut. A tree over these segments keeps the sums of their characters and tokens.
An edit finds its segments by descending the tree, encodes them anew with the one before
them, which may now run on, and updates the sums on the way up. Everything else keeps its
counts.

NULL and empty texts have zero tokens. Edits must not overlap; they refer to positions in
the original text. Repeated rows are counted each by itself; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.bpe import encoder_for

MAX_CACHED_SEGMENTS = 400_000

Edit = tuple[int, int, str]  # from, to (exclusive), new text

CUT = re.compile(r" (?=\S)")
PHONE = re.compile(r"\+?\(?\d[\d ()-]{7,}\d")
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")


def segments(text: str) -> list[str]:
    """The text in parts that are encoded independently of each other."""
    first, *parts = CUT.split(text)
    return [first, *[" " + part for part in parts]]


def contact_edits(text: str) -> list[Edit]:
    """Edits that replace telephone numbers and e-mail addresses by a placeholder."""
    found = [(*m.span(), "[phone]") for m in PHONE.finditer(text)]
    if "@" in text:
        mails = [(*m.span(), "[email]") for m in EMAIL.finditer(text)]
        found = [f for f in found if all(f[1] <= a or f[0] >= b for a, b, _ in mails)] + mails
    return sorted(found)


class TokenCounter(dict):
    """Counts the tokens of segments, remembering those it has seen."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, segment: str) -> int:
        if len(self) >= MAX_CACHED_SEGMENTS:
            self.clear()
        n = self[segment] = len(self.encode(segment)) if segment else 0
        return n

    __call__ = dict.__getitem__


def counter_for(rank_file: bytes) -> TokenCounter:
    """A counter for a rank file. It remembers segments itself, so the encoder needn't."""
    return TokenCounter(encoder_for(rank_file).encode_anew)


class CountTree:
    """Sums of characters and tokens over the segments of one text."""

    def __init__(self, leaves: list[str], count: TokenCounter):
        self.leaves, self.count, self.encoded = leaves, count, 0
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        pad = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(s) for s in leaves] + pad
        self.tokens = [0] * self.width + [*map(count.__getitem__, leaves)] + pad
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.width, at

    def _set(self, leaf: int, text: str) -> None:
        parts = segments(text)
        self.encoded += len(parts) if text else 0
        self.leaves[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), sum(map(self.count.__getitem__, parts))
        while node > 1:
            node //= 2
            self._add_up(node)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``."""
        first, offset = self._find(start)
        last = self._find(max(start, min(end, self.chars[1] - 1)))[0]
        before = first - 1
        while before >= 0 and not self.leaves[before]:
            before -= 1
        if before >= 0:
            first, offset = before, offset + len(self.leaves[before])
        text = "".join(self.leaves[first : last + 1])
        self._set(first, text[:offset] + new + text[offset + end - start :])
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")


def count_edited(text: str, edits: Iterable[Edit], count: TokenCounter) -> tuple[int, int, int, int]:
    """Tokens before and after the edits, segments, and segments encoded again."""
    leaves = segments(text)
    edits = sorted(edits, reverse=True)  # from the end, so that positions stay valid
    if not edits:
        total = sum(map(count.__getitem__, leaves))
        return total, total, len(leaves), 0
    tree = CountTree(leaves, count)
    total, n = tree.total, len(leaves)
    for e in edits:
        tree.edit(*e)
    return total, tree.total, n, tree.encoded


def edited_counts(
    docs: DataFrame,
    rank_file: bytes,
    find_edits: Callable[[str], list[Edit]] = contact_edits,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_tokens, n_edits, n_tokens_after, n_segments, n_encoded_again)`` per row."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_segments", "n_encoded_again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter_for(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                edits = find_edits(text)
                before, after, n, again = count_edited(text, edits, count)
                rows.append((before, len(edits), after, n, again))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))
