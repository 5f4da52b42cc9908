"""Resolving not-modified revisits of a web crawl.

A revisit record says that a page had not changed, and holds no body.  It is
joined, as of its capture time, to the latest earlier full response for the
same canonical URL.  If the validators agree, the revisit stands for that
response, with the headers that a 304 answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a 304 answer never replaces them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)
_TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, default port, tracking
    parameter or closing slash; host in lower case, parameters in order."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.array_sort(F.filter(
        F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.concat(host, path, query)


def _lower_names(headers: Column) -> Column:
    """Header entries with lower-case names; the first of equal names stays."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers, brought up to date by those that a 304 answer may change."""
    allowed = F.map_filter(update, lambda k, v: ~k.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def resolve_revisits(captures: DataFrame, slice_of: str = "month") -> DataFrame:
    """One row per revisit record of ``captures``.

    ``captures`` has record_id, url, captured_at, record_type (``response`` or
    ``revisit``), status, and headers (a map).  The result has record_id,
    url_key, captured_at, ``refers_to`` (the response's record_id), ``outcome``
    and the merged ``headers``:

    - ``resolved``: an ETag (compared weakly), or without one the
      Last-Modified date, agrees with the latest earlier 200 response;
    - ``changed``: the validators differ, so the body is not that one;
    - ``unverified``: there is such a response, but no validator on both sides;
    - ``missing``: no earlier response, or no URL or capture time.

    Responses of the same instant are not earlier; of several at one time, the
    greatest record_id counts.  Repeated revisits are resolved each.  The
    history of a URL is cut into ``slice_of`` (a ``date_trunc`` unit), each
    handing its last response to the next, so a hot URL spreads over tasks.
    """
    headers = _lower_names(F.col("headers"))
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    rows = (captures.where(full | (F.col("record_type") == "revisit"))
            .select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", full.alias("is_full"), headers.alias("headers"))
            .withColumn("slice", F.date_trunc(slice_of, "captured_at"))
            .withColumn("stored", F.when(F.col("is_full"), F.struct("record_id", "headers"))))
    dated = rows.where("url_key is not null and captured_at is not null")

    # What each slice of a URL's history inherits from those before it.
    place = F.when(F.col("is_full"), F.struct("captured_at", "record_id"))
    earlier = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (dated.groupBy("url_key", "slice").agg(F.max_by("stored", place).alias("newest"))
                 .select("url_key", "slice", F.last("newest", ignorenulls=True).over(earlier).alias("inherited")))
    in_slice = (Window.partitionBy("url_key", "slice").orderBy("captured_at", "is_full", "record_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    matched = (dated.withColumn("own", F.last("stored", ignorenulls=True).over(in_slice)).where(~F.col("is_full"))
               .join(inherited, ["url_key", "slice"])
               .withColumn("stored", F.coalesce("own", "inherited")).drop("own", "inherited"))
    undated = rows.where(~F.col("is_full") & (F.col("url_key").isNull() | F.col("captured_at").isNull()))
    found = matched.unionByName(undated)

    def agree(name: str) -> Column:
        plain = lambda value: F.regexp_replace(F.trim(value), r"^W/", "")
        return plain(F.col("headers")[name]) == plain(F.col("stored.headers")[name])

    same = F.coalesce(agree("etag"), agree("last-modified"))
    outcome = (F.when(F.col("stored").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    merged = F.when(F.col("outcome") == "resolved", merge_headers(F.col("stored.headers"), F.col("headers")))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.col("stored.record_id").alias("refers_to"), "outcome",
        F.coalesce(merged, F.col("headers")).alias("headers"))
