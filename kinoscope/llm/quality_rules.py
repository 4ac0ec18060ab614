"""Rule-based text quality with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule, so a new policy, or the question what a single rule costs, is answered
from the ledger without reading a text again.

A NULL or empty text has zero words and fails only ``few_words``. Rows are judged one by
one, so repeated rows get equal verdicts and an empty table gives an empty ledger. Columns
of the input other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.text import words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule fails where its SQL condition over the measurements is true."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


# Bits are never reused: stored ledgers stay readable when rules are added.
RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 3 * n_words"),
    Rule(3, "exclamations", "10 * n_exclamations > 3 * n_words"),
    Rule(4, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        masks = {r.name: r.mask for r in RULES}
        return sum(masks[name] for name in set(self.rules))


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once, from the windows' hashes.

    Equal hashes are neighbours once sorted with their positions; each repeated window
    then adds the words that the one before it did not cover."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Wrapped in a one-item array so that the sorted windows are computed once and bound to a name.
    repeated = F.transform(
        F.array(ordered),
        lambda s: F.filter(
            s,
            lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)),
        ),
    )[0]
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the measurements that the rules read."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select(
        id_col,
        words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclamations"),
    )
    n = F.size("words")
    # Words are fetched one by one: slice() would copy the whole array for every window.
    # The last four windows are shorter, each of another length, so they repeat nothing.
    windows = F.transform(
        "words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW_WORDS)])
    )
    rows = rows.select(
        id_col,
        n.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_exclamations",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        windows.alias("windows"),
    )
    rows = rows.withColumn("n_repeat_words", _repeat_words(F.col("windows")))
    return rows.select(id_col, *[F.col(m).cast("long").alias(m) for m in MEASURES])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements and ``failures``: the bits of the rules that the document fails."""
    bits = [F.when(F.expr(r.fails), F.lit(r.mask)).otherwise(F.lit(0)) for r in RULES]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measure(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def passes(policy: Policy, failures: str | Column = "failures") -> Column:
    """True where a ledger row fails none of the policy's rules."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policies: Iterable[Policy] = (BASE, STANDARD)) -> DataFrame:
    """What each rule costs under each policy, from one pass over a ledger.

    ``n_failed`` counts the documents that fail the rule, ``n_only`` those that the policy
    would keep without it. The ledger shrinks to one row per distinct bit pattern first."""
    patterns = rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    choices = F.array(
        *[
            F.struct(F.lit(p.version).alias("policy"), F.lit(p.mask).cast("long").alias("policy_mask"),
                     F.lit(r.name).alias("rule"), F.lit(r.mask).cast("long").alias("rule_mask"))
            for p in policies for r in RULES if r.mask & p.mask
        ]
    )
    each = patterns.select("failures", "n", F.explode(choices).alias("c")).select("failures", "n", "c.*")
    failed = F.col("failures").bitwiseAND(F.col("rule_mask")) != 0
    only = F.col("failures").bitwiseAND(F.col("policy_mask")) == F.col("rule_mask")
    total = lambda hit: F.sum(F.when(hit, F.col("n")).otherwise(0))
    return each.groupBy("policy", "rule").agg(total(failed).alias("n_failed"), total(only).alias("n_only"))


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with their columns unchanged.

    The verdict is computed beside each row, so nothing is shuffled and repeated ids are safe."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    # A filter on the verdict alone would be pushed below the measurements, which then ran once
    # per mention. It cannot pass a row number that it reads itself.
    judged = ledger(row, "row", "text").select("row", passes(policy).alias("kept"), F.monotonically_increasing_id().alias("n"))
    return judged.where("kept AND n >= 0").select("row.*")
