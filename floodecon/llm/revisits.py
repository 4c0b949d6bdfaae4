"""Give "not modified" web captures the page they stand for.

A crawler that is told a page has not changed stores a revisit: headers, no body. Its page
is that of the latest earlier full response for the same canonical URL, if the validators
of both agree; the revisit's headers then update the stored ones, as a cache would.

The as-of search works in days: a window finds the last response before a capture on its
own day, a second one over a row per URL and day carries responses on to later days. No
task thus holds more than a day of one URL, and bodies move only once, in the last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that never replace stored ones: they describe a message or a connection.
FIXED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]

TRACKING = r"(?:utm_[a-z]+|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page.

    Drops the scheme, user, default port, leading ``www.``, fragment, trailing slashes and
    tracking parameters, lower-cases the host and sorts the other parameters. A null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    useful = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"(?i)^{TRACKING}(?:=|$)")))
    return F.concat(host, path, F.when(F.size(useful) > 0, F.concat(F.lit("?"), F.array_join(useful, "&"))).otherwise(""))


def latest_responses(captures: DataFrame) -> DataFrame:
    """For each revisit with a URL and a time, the id of the latest strictly earlier full response.

    Takes record_id, page (canonical URL), at (timestamp) and full (boolean); of responses
    at one time, the largest id counts. Returns revisit_id and response_id (null: none).
    """
    rows = captures.where("page is not null and at is not null").select(
        "page", F.to_date("at").alias("day"), F.unix_micros("at").alias("at"), "record_id", "full"
    )
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    earlier = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = rows.select("page", "day", "record_id", "full", F.max(response).over(earlier).alias("found")).where(~F.col("full"))
    days = rows.groupBy("page", "day").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("latest").over(before).alias("carried"))
    found = F.coalesce("found", "carried")["record_id"]
    return same_day.join(carried, ["page", "day"]).select(F.col("record_id").alias("revisit_id"), found.alias("response_id"))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def _outcome(new: Column, stored: Column) -> Column:
    """How the validators of a revisit and its response compare."""
    dated = (new["last-modified"].isNotNull()) & (stored["last-modified"].isNotNull())
    bare = F.coalesce(new["etag"], new["last-modified"], stored["etag"], stored["last-modified"]).isNull()
    return (
        F.when(F.col("response_id").isNull(), "no response")
        .when(_tag(new) == _tag(stored), "same tag")
        .when(new["etag"].isNotNull() & stored["etag"].isNotNull(), "changed")
        .when(dated & (new["last-modified"] == stored["last-modified"]), "same date")
        .when(bare, "no validators")
        .otherwise("changed")
    )


def resolve(captures: DataFrame) -> DataFrame:
    """One row per revisit with its outcome and, if it could be resolved, merged headers and body.

    ``captures`` has record_id (unique), url, at, status (200 is a full response, 304 a
    revisit, others are ignored), headers (map with lower-case names) and body. Outcomes:
    ``same tag``, ``same date`` and ``no validators`` (neither side has any) resolve;
    ``changed`` and ``no response`` keep the revisit's own headers and no body. A revisit
    without a URL or time has no response.
    """
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    headers = F.coalesce("headers", none)
    known = captures.where("status in (200, 304)").select("record_id", "url", "at", "status", headers.alias("headers"), "body")
    pages = known.select("record_id", canonical_url(F.col("url")).alias("page"), "at", (F.col("status") == 200).alias("full"))
    revisits = known.where("status = 304").select("record_id", "url", "at", F.col("headers").alias("new"))
    found = latest_responses(pages).dropDuplicates(["revisit_id"])
    responses = known.where("status = 200").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
    joined = (
        revisits.join(found, F.col("record_id") == F.col("revisit_id"), "left")
        .join(responses.dropDuplicates(["response_id"]), "response_id", "left")
        .withColumn("stored", F.coalesce("stored", none))
        .withColumn("outcome", _outcome(F.col("new"), F.col("stored")))
    )
    resolved = F.col("outcome").isin("same tag", "same date", "no validators")
    named = F.split(F.lower(F.coalesce(F.col("new")["connection"], F.lit(""))), r"\s*,\s*")
    fresh = F.map_filter("new", lambda name, _: ~name.isin(FIXED_HEADERS) & ~F.array_contains(named, name))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(fresh), name))
    return joined.select(
        "record_id",
        "url",
        "at",
        "outcome",
        F.when(resolved, F.col("response_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, fresh)).otherwise(F.col("new")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
