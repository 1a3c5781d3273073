"""Website enrichment as joins against lookup tables.

Each lookup table is first reduced to one row per lower-cased key with a
fixed tie-break, so a left join keeps exactly one row per website and gives
NULL on a miss. Joins see one row per website (after counting), never one
per link. Spark's adaptive execution picks a broadcast or a sort-merge join
from the measured size of each reduced table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions import ipv4, urls
from linkstats.functions.dates import age_in_years, as_of_literal
from linkstats.operators.sweep import innermost
from linkstats.sources.workspace import checkpoint_root

log = logging.getLogger(__name__)

STEPS = ("country", "category", "age")


# --- addresses -------------------------------------------------------------

def host_addresses(host_ips: DataFrame) -> DataFrame:
    """One row per lower-cased host: the valid address with the lowest pos,
    ties going to the numerically smallest address. Columns host_key, ip,
    ip_value."""
    valid = host_ips.select(
        F.lower("host").alias("host_key"), "pos", "ip", ipv4.ipv4_value("ip").alias("ip_value")
    ).where(F.col("ip_value").isNotNull() & F.col("pos").isNotNull())
    best = valid.groupBy("host_key").agg(F.min(F.struct("pos", "ip_value", "ip")).alias("b"))
    return best.select("host_key", F.col("b.ip").alias("ip"), F.col("b.ip_value").alias("ip_value"))


def website_ip(websites: DataFrame, host_ips: DataFrame) -> DataFrame:
    """Add ``ip`` (and ``ip_value``): the website's address from the host
    table, matched on the lower-cased name; NULL when unresolved."""
    addr = host_addresses(host_ips)
    return websites.join(addr, F.lower(websites["website"]) == addr["host_key"], "left").drop("host_key")


# --- networks --------------------------------------------------------------

def networks(ip_networks: DataFrame) -> DataFrame:
    """One row per (prefix length, network prefix) with a country: the
    smallest trimmed, upper-cased code among rows naming that network.
    Host bits of a CIDR are ignored."""
    n = ip_networks.select(
        ipv4.cidr_prefix_length("cidr").alias("plen"),
        ipv4.cidr_address("cidr").alias("addr"),
        F.upper(F.trim("country")).alias("country"),
    ).where(F.col("plen").isNotNull() & F.col("country").isNotNull())
    n = n.withColumn("prefix", ipv4.network_prefix(F.col("addr"), F.col("plen")))
    return n.groupBy("plen", "prefix").agg(F.min("country").alias("country"))


def address_country(addresses: DataFrame, ip_networks: DataFrame, value_col: str = "ip_value") -> DataFrame:
    """Add ``country`` for each address: the country of the longest network
    prefix that contains it. Networks are ranges of addresses, so one sorted
    sweep over networks and addresses finds the smallest one around each."""
    nets, bits = networks(ip_networks), F.lit(32) - F.col("plen")
    start = F.call_function("shiftleft", F.col("prefix"), bits)
    ranges = nets.select(start.alias("key"), (start + F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)).alias("until"), F.col("country").alias("value"))
    points = addresses.select(F.col(value_col).alias("key"), F.col(value_col).alias("point")).where("key is not null")
    return addresses.join(innermost(ranges, points).toDF(value_col, "country"), value_col, "left")


def website_country(websites: DataFrame, host_ips: DataFrame, ip_networks: DataFrame) -> DataFrame:
    """Add ``country``: registration country of the most specific network
    containing the website's address; NULL without address or network."""
    with_ip = website_ip(websites, host_ips)
    distinct_addr = with_ip.select("ip_value").where(F.col("ip_value").isNotNull()).distinct()
    countries = address_country(distinct_addr, ip_networks)
    return with_ip.join(countries, "ip_value", "left").drop("ip_value", "ip")


# --- categories ------------------------------------------------------------

def reply_reason(status: Column, body: Column) -> Column:
    """Why a reply gives no category, or NULL when it gives one: 'status'
    (not 200), 'not_json', 'no_list' (categories missing, null or not a
    list), 'empty_list', 'empty_name' (first name not a non-empty string)."""
    v = F.try_parse_json(body)
    cats = F.try_variant_get(v, "$.categories", "variant")
    cats_type = F.schema_of_variant(cats)
    name_type = F.schema_of_variant(F.try_variant_get(v, "$.categories[0].name", "variant"))
    name = F.try_variant_get(v, "$.categories[0].name", "string")
    return (
        F.when(F.coalesce(status != 200, F.lit(True)), F.lit("status"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~F.coalesce(cats_type.startswith("ARRAY"), F.lit(False)), F.lit("no_list"))
        .when(F.json_array_length(F.to_json(cats)) == 0, F.lit("empty_list"))
        .when(~F.coalesce((name_type == "STRING") & (F.length(name) > 0), F.lit(False)), F.lit("empty_name"))
    )


def reply_category(status: Column, body: Column) -> Column:
    """Category named by one reply: the first element's name when the status
    is 200 and that name is a non-empty string; else NULL."""
    name = F.try_variant_get(F.try_parse_json(body), "$.categories[0].name", "string")
    return F.when(reply_reason(status, body).isNull(), name)


def latest_replies(site_categories: DataFrame) -> DataFrame:
    """Replies at the latest fetched_at of each lower-cased website, with
    their category. Columns site_key, status, body, fetched_at, category."""
    r = site_categories.select(
        F.lower("website").alias("site_key"), "status", "body", "fetched_at",
        reply_category(F.col("status"), F.col("body")).alias("category"),
    )
    w = Window.partitionBy("site_key")
    return r.withColumn("_latest", F.max("fetched_at").over(w)).where(
        F.col("fetched_at") == F.col("_latest")
    ).drop("_latest")


def site_category(site_categories: DataFrame) -> DataFrame:
    """One row per lower-cased website: the smallest non-NULL category among
    its latest replies (NULL when they give none)."""
    return latest_replies(site_categories).groupBy("site_key").agg(F.min("category").alias("category"))


def website_category(websites: DataFrame, site_categories: DataFrame) -> DataFrame:
    """Add ``category`` from the website's latest categorization reply."""
    cats = site_category(site_categories)
    return websites.join(cats, F.lower(websites["website"]) == cats["site_key"], "left").drop("site_key")


# --- registrations ---------------------------------------------------------

def registered_domains(registrations: DataFrame, dated: bool = True) -> DataFrame:
    """One row per lower-cased registered domain. With ``dated``, only
    domains with a non-NULL creation date, with ``created`` the date listed
    first (lowest pos; ties take the earliest)."""
    r = registrations.select(F.lower("domain").alias("domain_key"), "pos", "created")
    if not dated:
        return r.select("domain_key").distinct()
    r = r.where(F.col("created").isNotNull())
    best = r.groupBy("domain_key").agg(F.min(F.struct("pos", "created")).alias("b"))
    return best.select("domain_key", F.col("b.created").alias("created"))


def matched_domain(websites: DataFrame, domains: DataFrame, keep: list[str]) -> DataFrame:
    """For each website, the longest of its lower-cased name and dot-suffixes
    that is a registered domain. Adds ``domain_key`` and the ``keep``
    columns of ``domains`` (NULL when nothing matches).

    Sorted by reversed labels, a domain comes right before all names under it,
    so one sweep that carries the open domains along finds the longest."""
    key = urls.label_key(F.col("domain_key"))
    ranges = domains.select(key.alias("key"), F.concat(key, F.lit("\x01")).alias("until"), F.col("domain_key").alias("value"))
    points = websites.select(urls.label_key(F.lower("website")).alias("key"), F.col("website").alias("point"))
    found = innermost(ranges, points).toDF("website", "domain_key").join(domains.select("domain_key", *keep), "domain_key")
    return websites.join(found.select("website", "domain_key", *keep), "website", "left")


def website_age(websites: DataFrame, registrations: DataFrame, as_of=None) -> DataFrame:
    """Add ``age``: whole 365-day years from the registered domain's first
    listed creation date to ``as_of``; NULL without a dated record."""
    at = as_of_literal(as_of) if not isinstance(as_of, Column) else as_of
    matched = matched_domain(websites, registered_domains(registrations), ["created"])
    return matched.withColumn("age", age_in_years(at, F.col("created"))).drop("domain_key", "created")


# --- all steps -------------------------------------------------------------

def enrich_websites(
    counts: DataFrame,
    steps=STEPS,
    *,
    host_ips: DataFrame | None = None,
    ip_networks: DataFrame | None = None,
    site_categories: DataFrame | None = None,
    registrations: DataFrame | None = None,
    as_of=None,
) -> DataFrame:
    """Add one column per step, in the order given: 'country', 'category' or
    'age'. Unknown steps are skipped with a warning; a repeated step adds
    nothing. Unselected steps never enter the plan."""
    at = as_of_literal(as_of) if not isinstance(as_of, Column) else as_of
    if set(steps or ()) & {"country", "age"}:  # these sort the websites, which would count all links again
        checkpoint_root(counts.sparkSession)
        counts = counts.checkpoint()
    out = counts
    done: list[str] = []
    for step in steps or ():
        if step in done:
            continue
        if step == "country":
            out = website_country(out, host_ips, ip_networks)
        elif step == "category":
            out = website_category(out, site_categories)
        elif step == "age":
            out = website_age(out, registrations, at)
        else:
            log.warning("unknown enrichment step %r skipped", step)
            continue
        done.append(step)
    return out.select(*counts.columns, *done)
