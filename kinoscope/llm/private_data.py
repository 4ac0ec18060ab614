"""Personal identifiers in texts: known formats, and what appears in the same places.

E-mail and IP addresses, card and phone numbers are found by their form. They are the seeds
of a bootstrapped extraction. Every word with a digit in it that could be an identifier is an
instance, and the words beside it are its patterns. In each round a pattern is trusted if
nearly all of its instances are known, and an instance becomes known if a trusted pattern has
it. So a phone number without its country code is found because the others stand in the same
places. Long hexadecimal keys are seeds too; they and all new finds have the kind ``other``.

Everything runs on DataFrame functions. Texts are read once: only the matches, the lengths of
the gaps between them and the words beside them go on, to a table in the session's shared
folder. Patterns and instances meet in joins that spread a frequent one over ``SALTS`` tasks.

NULL and empty texts have no spans. Rows are independent: repeated rows and ids each get their
own result, and copies of a text get equal spans. Other columns are ignored; an empty table
gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.session import checkpoint_root, job_folder

# Possessive, so that long runs need no backtracking. A match starts where a run of its first
# characters does, or where the match before ended.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OTHER = "other"
KINDS = (*FORMATS, OTHER)

# A word with a digit: letters and digits, joined by the signs that identifiers have.
INSTANCE = r"(?<![A-Za-z0-9])(?=[A-Za-z._%+@:/-]*+[0-9])[A-Za-z0-9]++(?:[._%+@:/-]++[A-Za-z0-9]++)*+"
INSTANCE_LENGTH = 6
KEY = r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]{32,}$"

# Two or three words, the nearest of which may touch the instance; first the widest cut.
NEAR_BEFORE = r"(\S*\s*\S*\s*\S*)$"
NEAR_AFTER = r"^(\S*\s*\S*\s*\S*)"
WORDS_BEFORE = (r"(\S+\s+\S*)$", r"(\S+\s+\S+\s+\S*)$")
WORDS_AFTER = (r"^(\S*\s+\S+)", r"^(\S*\s+\S+\s+\S+)")
BESIDE = 40
ROUNDS = 3
TRUST = 0.8
SALTS = 16


def _beside(text: Column, pattern: str) -> Column:
    """The words at the end or start of a gap, in lower case and with every digit as 0."""
    return F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), "[0-9]", "0")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, doc_id, matches)``: per kind, the matches with the gap before each and the words beside it.

    The row number only has to differ between rows; it is stored, so it stays the same."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        gap = lambda g: F.struct(
            F.length(g).alias("length"),
            _beside(F.right(g, F.lit(BESIDE)), NEAR_BEFORE).alias("before"),
            _beside(F.left(g, F.lit(BESIDE)), NEAR_AFTER).alias("after"),
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.transform(F.split(text, pattern, -1), gap).alias("gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("texts"),
        )

    kinds = [found(k, p) for k, p in (*FORMATS.items(), (OTHER, INSTANCE))]
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.filter(F.array(*kinds), lambda k: F.size(k["texts"]) > 0).alias("matches"),
    )


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    return F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def located(scanned: DataFrame) -> DataFrame:
    """``(row, kind, start, end, text, before, after, known)`` for each valid match of a format and
    each word that could be an identifier. ``known`` are the former and keys; ``covered`` are words
    that share a character with a format's match."""
    kinds = scanned.select("row", F.explode("matches").alias("m")).select("row", "m.kind", "m.gaps", "m.texts")
    # The last gap follows the last match; it is only read for the words after that.
    after = F.transform(F.slice("gaps", F.lit(2), F.size("texts")), lambda g: g["after"])
    parts = kinds.select("row", "kind", F.posexplode(F.arrays_zip(F.slice("gaps", F.lit(1), F.size("texts")).alias("gap"), F.col("texts").alias("text"), after.alias("after"))))
    parts = parts.select("row", "kind", "pos", F.col("col.gap.length").alias("gap"), F.col("col.gap.before").alias("before"), "col.text", "col.after")
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("text")).over(so_far)
    spans = parts.select("row", "kind", (end - F.length("text")).alias("start"), end.alias("end"), "text", "before", "after")
    digits = F.regexp_replace("text", "[^0-9]", "")
    small = r"^0*[0-9]{1,2}$|^0*1[0-9]{2}$|^0*2[0-4][0-9]$|^0*25[0-5]$"
    valid = (
        F.when(F.col("kind") == "ip", F.forall(F.split("text", r"\."), lambda part: part.rlike(small)))
        .when(F.col("kind") == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .when(F.col("kind") == OTHER, F.length("text") >= INSTANCE_LENGTH)
        .otherwise(True)
    )
    spans = spans.where(valid)
    seed = F.col("kind") != OTHER
    order = Window.partitionBy("row").orderBy("start")
    covered = F.max(F.when(seed, F.col("end"))).over(order) > F.col("start")
    next_seed = F.min(F.when(seed, F.col("start"))).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    covered = F.coalesce(covered, F.lit(False)) | F.coalesce(next_seed < F.col("end"), F.lit(False))
    return spans.select("*", covered.alias("covered"), (seed | F.col("text").rlike(KEY)).alias("known"))


def _only_with(rows: DataFrame, keys: DataFrame, key: str, spread_by: str) -> DataFrame:
    """The rows whose key is among ``keys``, a frequent key's rows spread over several tasks."""
    salted = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return rows.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALTS))).join(salted, [key, "salt"], "left_semi").drop("salt")


def _instance() -> Column:
    return F.md5(F.lower("text").cast("binary")).alias("instance")


def known_instances(spans: DataFrame, rounds: int = ROUNDS, trust: float = TRUST) -> DataFrame:
    """``(instance)``: digests of the known instances after some rounds of scoring patterns.

    A pattern's score is the share of known ones among its instances, one more counted as
    unknown, so that few instances never make a pattern trusted."""
    checkpoint_root(spans.sparkSession)
    sides = (("before", WORDS_BEFORE), ("after", WORDS_AFTER))
    patterns = F.array(*[
        F.struct(F.lit(f"{side} {n}").alias("place"), F.regexp_extract(side, words, 1).alias("words"))
        for side, choices in sides for n, words in enumerate(choices, 2)
    ])
    instances = spans.where((F.col("kind") != OTHER) | ~F.col("covered"))
    places = instances.select(_instance(), "known", F.explode(patterns).alias("pattern")).where("trim(pattern.words) <> ''")
    places = places.withColumn("pattern", F.concat_ws(" ", "pattern.place", "pattern.words"))
    graph = places.groupBy("pattern", "instance").agg(F.max("known").alias("known")).checkpoint()
    for _ in range(rounds):
        share = F.count_if("known") / (F.count(F.lit(1)) + 1)
        trusted = graph.groupBy("pattern").agg(share.alias("score")).where(F.col("score") >= trust)
        found = _only_with(graph.where("NOT known"), trusted, "pattern", "instance").select("instance").distinct()
        graph = graph.join(found.withColumn("found", F.lit(True)), "instance", "left").select(
            "pattern", "instance", (F.col("known") | F.coalesce("found", F.lit(False))).alias("known")
        ).checkpoint()
    return graph.where("known").select("instance").distinct()


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` per row: spans of ``start``, ``order`` of the kind, ``end`` and ``kind``, in
    code points, by start. Finds of the kind ``other`` never share a character with the formats'."""
    spark = docs.sparkSession
    folder, spans_folder = job_folder(spark, "identifier_matches"), job_folder(spark, "identifier_spans")
    scan(docs, id_col, text_col).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    located(scanned).write.parquet(spans_folder)
    spans = spark.read.parquet(spans_folder)
    others = spans.where((F.col("kind") == OTHER) & ~F.col("covered")).withColumn("instance", _instance())
    kept = ["row", "kind", "start", "end"]
    found = _only_with(others, known_instances(spans), "instance", "row").select(kept)
    found = spans.where(F.col("kind") != OTHER).select(kept).unionByName(found)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("order"), "end", "kind"))).alias("spans"))
    return scanned.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(per_row.schema["spans"].dataType)).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
