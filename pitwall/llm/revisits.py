"""Resolves "not modified" captures of a web archive to the response that they stand for.

A crawler that is told a page has not changed writes a revisit record without a body.  Each is
joined to the latest earlier full response of the same canonical address.  Its validators must
agree with that response, and the headers that such an answer may change replace the old ones.

The as-of join works within slices of time, so that an address with very many captures is spread
over many tasks; what a slice inherits from earlier ones comes from one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that an answer without a body may bring up to date.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, default port, fragment, tracking or last slash.

    Query parameters are sorted, and the host is in lower case.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)),
                            r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1),
                            "/+$", "")
    parameters = F.filter(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")),
                          lambda p: (p != "") & ~p.rlike("^utm_"))
    return F.concat(host, path, F.when(F.size(parameters) > 0, F.concat(
        F.lit("?"), F.array_join(parameters, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: record_id, url, refers_to, outcome and headers.

    ``captures`` has record_id, url, captured_at (timestamp), is_revisit, etag, last_modified,
    digest and headers (array of name and value).  ``outcome`` is ``etag``, ``last_modified`` or
    ``digest`` after the first validator that both the revisit and the response have, if it agrees;
    ``changed`` if it differs; ``unchecked`` if they share none; ``missing`` if no earlier response
    exists.  Revisits that come twice are resolved one by one.
    For the last two, ``refers_to`` is null and the headers are the revisit's own.  Responses
    captured at the same moment are not earlier; of several latest ones the largest record_id
    counts.  A revisit without address or time is ``missing``.
    """
    response = F.struct("at", "record_id", "etag", "last_modified", "digest", "headers")
    rows = (captures.select(
        "record_id", "url", canonical_url(F.col("url")).alias("address"),
        F.unix_micros("captured_at").alias("at"), F.coalesce("is_revisit", F.lit(False)).alias("revisit"),
        "etag", "last_modified", "digest", "headers")
        .withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
        .withColumn("response", F.when(~F.col("revisit") & F.col("at").isNotNull(), response)))
    # Revisits that cannot be placed meet in no group.
    placed = F.col("address").isNotNull() & F.col("at").isNotNull()
    before = (Window.partitionBy("address", "slice").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    inside = rows.filter(placed).withColumn("here", F.max("response").over(before)).filter("revisit")
    slices = rows.filter(placed).groupBy("address", "slice").agg(F.max("response").alias("latest"))
    earlier = (Window.partitionBy("address").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    inherited = (slices.withColumn("inherited", F.max("latest").over(earlier))
                 .filter("inherited is not null").select("address", "slice", "inherited"))
    found = (inside.join(inherited, ["address", "slice"], "left")
             .withColumn("old", F.coalesce("here", "inherited"))
             .select("record_id", "url", "etag", "last_modified", "digest", "headers", "old")
             .unionByName(rows.filter(~placed & F.col("revisit")).select(
                 "record_id", "url", "etag", "last_modified", "digest", "headers",
                 F.lit(None).cast(rows.schema["response"].dataType).alias("old"))))
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    outcome = F.when(F.col("old").isNull(), "missing")
    for name, same in (("etag", strong(F.col("etag")) == strong(F.col("old.etag"))),
                       ("last_modified", F.col("last_modified") == F.col("old.last_modified")),
                       ("digest", F.col("digest") == F.col("old.digest"))):
        outcome = outcome.when(F.col(name).isNotNull() & F.col(f"old.{name}").isNotNull(),
                               F.when(F.coalesce(same, F.lit(False)), name).otherwise("changed"))
    found = found.withColumn("outcome", outcome.otherwise("unchecked"))
    none = F.array().cast(captures.schema["headers"].dataType)
    new = F.filter(F.coalesce("headers", none), lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    kept = F.filter(F.coalesce("old.headers", none),
                    lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    resolved = ~F.col("outcome").isin("missing", "changed")
    return found.select("record_id", "url", F.when(resolved, F.col("old.record_id")).alias("refers_to"),
                        "outcome", F.when(resolved, F.concat(kept, new)).otherwise(F.col("headers"))
                        .alias("headers"))
