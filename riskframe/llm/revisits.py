"""Give not-modified captures of a web archive the response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may renew in the stored response.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Captures of one address are ordered within spans of so many seconds.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One form for addresses that name the same page.

    Drops scheme, fragment, default port, a leading ``www.``, campaign
    parameters and a slash at the end; lower-cases the host.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"(?i)^https?://(www\d*\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(80|443)$", ""))
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[/?&]+$", ""))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of a name given twice, the last one counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(pairs, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(named, F.create_map().cast("map<string,string>"), lambda done, e: F.map_concat(
        F.map_filter(done, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])))


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Every revisit with the latest full response that its address had before.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``revisit``
    (boolean), ``status``, ``headers`` (map) and ``digest`` (of the payload).
    Returns, per revisit, ``source_id``, whether it's ``resolved``, and the
    merged ``status``, ``headers`` and ``digest``.

    The validators must agree: the entity tag where both have one, else the
    time of last change, else the digest. A revisit whose source is missing,
    or has changed, stays unresolved and keeps its own values. Captures at
    the same time don't count as earlier; of several responses at one time
    the largest id is taken. Revisits without address or time stay unresolved.

    Captures of one address are ordered within short spans of time, and the
    last response of each span is carried on to the next ones, so that no
    task has to order all captures of a busy address.
    """
    named = captures.select(
        "capture_id", "revisit", "captured_at", canonical_url(F.col("url")).alias("address"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), "status",
        _lower_names(F.col("headers")).alias("headers"), "digest")
    usable = named.where("address is not null and at is not null").withColumn(
        "span", F.floor(F.col("at") / (span_seconds * 1_000_000)))
    full = F.when(~F.col("revisit") & (F.col("status") == 200), F.struct("capture_id", "status", "headers", "digest"))
    order = F.when(full.isNotNull(), F.struct("at", "capture_id"))

    spans = usable.groupBy("address", "span").agg(F.max_by(full, order).alias("last"), F.max(order).alias("last_at"))
    earlier = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("address", "span", F.max_by("last", "last_at").over(earlier).alias("carried"))
    inside = Window.partitionBy("address", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (usable.withColumn("near", F.max_by(full, order).over(inside)).where("revisit")
             .join(carried, ["address", "span"]).withColumn("source", F.coalesce("near", "carried")))
    lost = named.where("revisit and (address is null or at is null)").withColumn(
        "source", F.lit(None).cast(found.schema["source"].dataType))
    found = found.select(*lost.columns).union(lost)

    def agree(name: str) -> Column:
        return F.col("headers")[name] == F.col("source.headers")[name]

    same = F.coalesce(agree("etag"), agree("last-modified"), F.col("digest") == F.col("source.digest"), F.lit(False))
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("source.headers", lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    pick = lambda name: F.when(F.col("resolved"), F.col(f"source.{name}")).otherwise(F.col(name)).alias(name)
    return found.withColumn("resolved", F.col("source").isNotNull() & same).select(
        "capture_id", "captured_at", "address", F.col("source.capture_id").alias("source_id"), "resolved",
        pick("status"), F.when(F.col("resolved"), merged).otherwise(F.col("headers")).alias("headers"), pick("digest"))
