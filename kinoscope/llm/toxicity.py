"""Toxicity scores from weak supervision.

Many simple voters look at a text: one per word beginning that toxic training texts use far
more than others, a lexicon of insults, and patterns of shouting. A generative model finds,
without trusting any single one, how often each voter speaks on toxic and on clean texts,
and discounts voters that say the same thing. Human labels are one more, strong voter. Its
posterior labels train a linear classifier over word beginnings, which scores every text.

Beginnings are counted over all labelled training texts, and each that is frequent and
telling enough gets a vote and a weight. The label model and the classifier are fitted on at
most ``FIT_ROWS`` texts. Beginnings that too few of these have get their weight from the counts
over all labelled texts that the fitted ones do not already mark as toxic. NULL and empty texts get the score of a text
without any known beginning. Texts are scored one by one, so repeated rows get equal
scores. Without labelled texts every score is 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000
MIN_TOXIC_TEXTS = 3
PENALTY = 0.1
MAX_CACHED_WORDS = 300_000
PAIRS_AT_ONCE = 4_000_000
EDGES = "\"'([{<*_-.,;:!?)]}>|#%$&"

# Insults that mark a text as toxic in most contexts.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")


def stems(word: str) -> tuple[str, ...]:
    """The beginnings by which a word is known: its first four and five letters, or all of a shorter one."""
    word = word.strip(EDGES)
    return tuple({word[:4], word[:5]}) if word else ()


def text_stems(text: str | None) -> set[str]:
    return {s for w in set((text or "").lower().split()) for s in stems(w)}


def stem_counts(labelled: DataFrame, model: tuple[float, dict[str, float]] | None = None) -> DataFrame:
    """``(stem, toxic, clean)``: in how many labelled texts of either kind each beginning occurs; with
    a model, only in those that it does not mark as toxic."""
    shared = labelled.sparkSession.sparkContext.broadcast(model or (-1.0, {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            intercept, weights = shared.value
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found = text_stems(text.as_py())
                if intercept + sum(weights[s] for s in sorted(found & weights.keys())) < 0:
                    seen[toxic].update(found)
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([seen[k][s] for s in names], pa.int64()) for k in (1, 0)]], ["stem", "toxic", "clean"]
            )

    counts = labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic long, clean long")
    return counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


class Marks:
    """A matrix of 0 and 1, kept as the row and column of each 1, ordered by row."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.shape = rows, columns, shape

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def by_column(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, weights[self.rows], self.shape[1])

    def together(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of columns that share rows, each column with itself included, and how many rows."""
        sizes = np.bincount(self.rows, minlength=self.shape[0])
        ends, partners = np.cumsum(sizes), sizes[self.rows]
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        done, pairs = 0, np.cumsum(partners)
        while done < len(self.rows):
            until = max(done + 1, int(np.searchsorted(pairs, (pairs[done - 1] if done else 0) + PAIRS_AT_ONCE)))
            n = partners[done:until]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            other = self.columns[np.repeat((ends - sizes)[self.rows[done:until]], n) + nth]
            new, m = np.unique(np.repeat(self.columns[done:until], n) * self.shape[1] + other, return_counts=True)
            keys, place = np.unique(np.r_[keys, new], return_inverse=True)
            counts = np.bincount(place, np.r_[counts, m]).astype(np.int64)
            done = until
        return keys // self.shape[1], keys % self.shape[1], counts


def _marks(found: list[list[int]], columns: int) -> Marks:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return Marks(np.repeat(np.arange(len(found)), sizes), np.fromiter((c for x in found for c in x), np.int64, int(sizes.sum())), (len(found), columns))


def posterior_labels(votes: Marks, labels: np.ndarray, share: float, steps: int = 50) -> np.ndarray:
    """The probability that each row is toxic, from the marks of all voters, starting at the labels.

    Expectation maximisation over how often each voter speaks on either kind of text. After
    each step, voters that agree beyond what the labels explain share one vote's weight; the
    last voter, the human labels, keeps its own and counts as almost never wrong."""
    n, m = votes.shape
    first, second, both = votes.together()
    posterior = np.clip(labels * 0.9, 0.05, 0.9)
    for _ in range(steps):
        clean = 1 - posterior
        on = votes.by_column(posterior), votes.by_column(clean)
        a, b = (np.clip((x + 0.5) / (total + 1), 1e-4, 1 - 1e-4) for x, total in zip(on, (posterior.sum(), clean.sum())))
        a[-1], b[-1] = 1 - 1e-4, 1e-4
        squares = posterior @ posterior, posterior @ clean, clean @ clean

        def rest(i, j, shared):
            """The sum over all rows of what voters i and j say beyond what the labels explain."""
            explained = a[j] * on[0][i] + b[j] * on[1][i] + a[i] * on[0][j] + b[i] * on[1][j]
            return shared - explained + a[i] * a[j] * squares[0] + (a[i] * b[j] + a[j] * b[i]) * squares[1] + b[i] * b[j] * squares[2]

        every = np.arange(m)
        spread = np.sqrt(np.maximum(rest(every, every, on[0] + on[1]), 0) / n) + 0.01
        related = np.abs(rest(first, second, both)) / n / (spread[first] * spread[second])
        weight = 1 / np.bincount(first, np.where(related > 0.3, related, 0), m).clip(1)
        weight[-1] = 1
        speaks, silent = weight * np.log(a / b), weight * np.log((1 - a) / (1 - b))
        odds = np.log(share / (1 - share)) + silent.sum() + votes.by_row(speaks - silent)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def _linear(features: Marks, target: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression with an intercept (first weight) by accelerated gradient steps.

    The penalty is one over the variance expected of weights: frequent features explain the texts
    they share with rare ones, and a rare one that stands alone still gets its weight."""
    n = features.shape[0]
    size = np.sqrt(np.maximum(features.by_column(np.ones(n)), 1) / n)
    times = lambda w: w[0] + features.by_row(w[1:] / size)
    back = lambda r: np.r_[r.sum(), features.by_column(r) / size]
    direction = np.ones(features.shape[1] + 1)
    for _ in range(30):  # power iteration: the steepest curvature sets the step
        direction = back(times(direction))
        steepest = np.linalg.norm(direction)
        direction /= steepest
    scale = 3.5 / (steepest / n + 4 * PENALTY)
    drawn = np.r_[0, PENALTY / n / size**2]
    w = ahead = np.zeros(features.shape[1] + 1)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(times(ahead), -30, 30)))
        new = ahead - scale * (back(p - target) / n + drawn * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return np.r_[w[0], w[1:] / size]


def _alone(toxic: np.ndarray, clean: np.ndarray, intercept: float) -> np.ndarray:
    """The weight the same regression gives a feature that nothing else in its texts explains."""
    low, high = np.zeros(len(toxic)), toxic / PENALTY
    for _ in range(40):
        w = (low + high) / 2
        more = toxic - (toxic + clean) / (1 + np.exp(-(intercept + w))) - PENALTY * w > 0
        low, high = np.where(more, w, low), np.where(more, high, w)
    return low


def _unfitted(labelled: DataFrame, model: tuple[float, dict[str, float]], names: list[str]) -> dict[str, float]:
    """Weights of beginnings that too few fitted texts have, from all texts that ``model`` does not mark."""
    counts = stem_counts(labelled, model).where("toxic > 0")
    counts = counts.join(labelled.sparkSession.createDataFrame(pa.table({"stem": names})), "stem").toArrow()
    alone = dict(zip(counts["stem"].to_pylist(), _alone(counts["toxic"].to_numpy(), counts["clean"].to_numpy(), model[0]).tolist()))
    # Words have both beginnings, so the longer one only adds what it says beyond the shorter.
    return {s: w - (alone.get(s[:4], 0.0) if len(s) > 4 else 0.0) for s, w in alone.items()}


def fit(labelled: DataFrame) -> tuple[float, dict[str, float]]:
    """Intercept and weight per beginning, from rows ``(doc_id, text, toxic)`` without NULL labels."""
    share = labelled.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return (30.0 if share else -30.0), {}
    lift = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((1 - share) / share))
    useful = stem_counts(labelled).where(F.col("toxic") >= MIN_TOXIC_TEXTS).withColumn("lift", lift).where("lift > 1.5")
    names = useful.select("stem").orderBy("stem").toArrow()["stem"].to_pylist()

    shared = labelled.sparkSession.sparkContext.broadcast(frozenset(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, patterns = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                found.append(sorted(text_stems(text) & shared.value))
                words = set(text.lower().replace(",", " ").replace(".", " ").split())
                patterns.append([int(not words.isdisjoint(INSULTS)), int(text.count("!") > 3), int(text.isupper())])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), pa.array(patterns, pa.list_(pa.int32())), batch.column(1)], ["found", "patterns", "toxic"])

    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(FIT_ROWS)
    rows = labelled.join(F.broadcast(sample), "doc_id", "left_semi").select("text", "toxic")
    rows = rows.mapInArrow(run, "found array<string>, patterns array<int>, toxic int").toArrow()
    place, labels = {s: i for i, s in enumerate(names)}, rows["toxic"].to_numpy()
    found = [[place[s] for s in x] for x in rows["found"].to_pylist()]
    patterns = [np.flatnonzero(x).tolist() for x in np.c_[np.array(rows["patterns"].to_pylist()), labels]]
    voters = _marks([x + [len(names) + k for k in more] for x, more in zip(found, patterns)], len(names) + 4)
    features = _marks(found, len(names))
    weights = _linear(features, posterior_labels(voters, labels, share))
    fitted = features.by_column(labels) >= MIN_TOXIC_TEXTS
    model = float(weights[0]), {s: w for s, w, known in zip(names, weights[1:].tolist(), fitted) if known}
    if not fitted.all():
        model[1].update(_unfitted(labelled, model, [s for s, known in zip(names, fitted) if not known]))
    return model


def score(docs: DataFrame, model: tuple[float, dict[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` per row: the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intercept, weights = shared.value
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            odds = []
            for text in batch.column(1):
                found: set[str] = set()
                for w in set((text.as_py() or "").lower().split()):
                    hits = known.get(w)
                    if hits is None:
                        if len(known) >= MAX_CACHED_WORDS:
                            known.clear()
                        hits = known[w] = tuple(s for s in stems(w) if s in weights)
                    if hits:
                        found.update(hits)
                odds.append(intercept + sum(weights[s] for s in sorted(found)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
