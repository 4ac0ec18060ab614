"""Resolution of "not modified" records in web archives.

A crawler that is told that a page has not changed stores a revisit record without a body.
Each such record is given the latest earlier full response for the same canonical URL, if
its validators confirm that the body is still the same. The headers that a "not modified"
answer may renew are then taken from the revisit, all others from the response.

Records are put in order of URL, time and id over all tasks (see ``operators.sequences``),
so a URL with a third of all records is no single task's work. Revisits without a URL or
time stay unresolved. Repeated rows are resolved each by itself. NULL headers count as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.sequences import fill_forward

# Headers that describe the body or the connection, which a "not modified" answer cannot renew.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
)
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, fragment, default port,
    tracking parameters, closing slash or ``.html``; the host in lower case."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"(?i)^https?://", "")
    url = F.regexp_replace(url, rf"(?<=[?&])(?:{TRACKING})=[^&]*&?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*(.*)$", 1), r"[?&]+$", "")
    return F.concat(host, F.regexp_replace(path, r"(?:\.html?|/)(?=$|\?)", ""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["key"] == name), 0)["value"]


def resolve(records: DataFrame) -> DataFrame:
    """``(record_id, url, found_at, response_id, digest, outcome, headers)`` per revisit record.

    ``records`` has record_id, url, fetched_at, is_revisit, digest and headers (a map). The
    outcome is ``resolved``, ``changed`` if a validator contradicts the response, or
    ``no_response``; only resolved rows have a response_id, digest and merged headers. Entity
    tags are compared weakly, then the modification time, then the body's digest; the first
    that both sides have decides, and without any the response is not trusted."""
    lower = F.transform(F.map_entries("headers"), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    rows = records.select(
        "record_id", "url", "fetched_at", "is_revisit", "digest",
        F.coalesce(F.array_sort(lower), F.array().cast("array<struct<key:string,value:string>>")).alias("sent"),
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("page"),
    )
    usable = F.col("url").isNotNull() & F.col("fetched_at").isNotNull() & F.col("record_id").isNotNull()
    full = F.when(~F.col("is_revisit"), F.struct("record_id", "digest", "sent"))
    ordered = fill_forward(rows.where(usable).withColumn("full", full), ["page"], ["fetched_at", "record_id"], "full", "response")
    lost = rows.where(~F.coalesce(usable, F.lit(False))).withColumns({"full": F.lit(None).cast(ordered.schema["full"].dataType), "response": F.lit(None).cast(ordered.schema["response"].dataType)})
    found = ordered.unionByName(lost).where("is_revisit")

    theirs, ours = F.col("response.sent"), F.col("sent")
    tag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    same = F.coalesce(
        tag(ours) == tag(theirs),
        _header(ours, "last-modified") == _header(theirs, "last-modified"),
        F.col("digest") == F.col("response.digest"),
        F.lit(False),
    )
    outcome = F.when(F.col("response").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    renewed = F.filter(ours, lambda h: ~h["key"].isin(*FIXED_HEADERS))
    names = F.transform(renewed, lambda h: h["key"])
    merged = F.concat(F.filter(theirs, lambda h: ~F.array_contains(names, h["key"])), renewed)
    resolved = lambda c: F.when(F.col("outcome") == "resolved", c)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        F.col("fetched_at").alias("found_at"),
        resolved(F.col("response.record_id")).alias("response_id"),
        resolved(F.col("response.digest")).alias("digest"),
        "outcome",
        resolved(F.array_sort(merged)).alias("headers"),
    )
