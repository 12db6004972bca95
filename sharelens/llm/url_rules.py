"""Block and allow rules for urls, carried over to their aliases.

A rule names a host and the start of a path; it fits that host with all its
subdomains, and the longest fitting rule decides. A url that no rule fits takes
over the decisions made for its aliases: the urls that redirect to it, that it
redirects to, or that name the same canonical address, over any number of
steps. An allow rule on any alias outweighs a block rule on another, and a
url's own rule outweighs all aliases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.components import connected_components
from sharelens.llm.distributed import materialised

# Query parameters that say where a visitor came from, not what the page shows.
VISIT_PARAMETERS = r"(?:utm_[a-z]+|ref|fbclid|gclid)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path between the host and the first ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """One spelling for all spellings of an address.

    Scheme, fragment, parameters that track visits and a final slash make no
    difference to what is served.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<![^&]){VISIT_PARAMETERS}=[^&]*(?:&|$)", "")
    query = F.rtrim(query, F.lit("&"))
    page = F.concat(host_of(url), F.rtrim(path_of(url), F.lit("/")))
    return F.when(query == "", page).otherwise(F.concat_ws("?", page, query))


def resolved(target: str, url: str, base: str = "") -> str:
    """The address that ``target`` means on the page ``url``, all as written in html; ``base`` is the page's base address."""
    target, base = (unescape(written).strip(" \t\r\n\"'") for written in (target, base))
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", target):
        return target
    try:
        return urljoin(urljoin(url, base), target)
    except ValueError:  # a malformed host
        return target


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``(url, alias)`` from pages that name a canonical url or redirect by a refresh tag.

    Relative targets are resolved against the page's base address, or else its url.
    """
    link = F.regexp_extract("html", r"(?is)<link\b(?=[^>]*\brel=[\"']?canonical\b)[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        "html", r"(?is)<meta\b(?=[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*\burl=[\"']?([^\"'\s>]+)", 1
    )
    base = F.regexp_extract("html", r"(?is)<base\b[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    found = pages.select("url", base.alias("base"), F.explode(F.array(link, refresh)).alias("target"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, bases, targets = (column.to_pylist() for column in batch.columns)
            aliases = pa.array(map(resolved, targets, urls, bases), pa.string())
            yield pa.record_batch([batch.column(0), aliases], ["url", "alias"])

    found = found.where("url is not null and target <> ''").select("url", "base", "target")
    return found.mapInArrow(per_batch, "url string, alias string").where("alias like '%://%'")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)``: the longest rule that fits each url; urls that none fits are left out.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``.
    Each url looks up its host and the domains above it, so the rules may be a
    table of any size. Of two rules of one length the allowing one wins.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    looked_up = urls.select("url", F.col("path").alias("url_path"), F.explode(domains).alias("host"))
    fitting = looked_up.join(rules.select("host", "path", "verdict"), "host").where("startswith(url_path, path)")
    rule = F.concat("host", "path")
    order = F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"))
    best = fitting.groupBy("url").agg(F.max(F.struct(order.alias("order"), F.col("verdict"))).alias("best"))
    return best.select("url", F.col("best.order.rule").alias("rule"), F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``aliases`` links urls that lead to one another as ``(url, alias)``. Without
    a fitting rule ``rule`` is null and the verdict comes from the aliases;
    urls without any decision are allowed, null urls among them. Repeated rows
    stay repeated; other columns of ``pages`` are ignored.
    """
    url = F.col("url")
    pages = pages.select("page_id", "url")
    known = aliases.select("url").union(aliases.select("alias")).union(pages.select("url"))
    urls = known.where("url is not null").distinct()
    urls = urls.select("url", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    ruled = urls.join(fitting_rules(urls, rules), "url", "left")
    steps = aliases.select(address_of(url).alias("a"), address_of(F.col("alias")).alias("b"))
    groups = connected_components(steps, "a", "b").withColumnRenamed("node", "address")
    grouped = materialised(ruled.join(groups, "address", "left").withColumn("component", F.coalesce("component", "address")))
    decisions = materialised(  # a plain join of two tables: a group of very many aliases is split over tasks
        grouped.where("verdict is not null")
        .groupBy("component")
        .agg(F.min("verdict").alias("inherited"))  # "allow" sorts before "block"
    )
    judged = grouped.join(decisions, "component", "left").select(
        "url", "rule", F.coalesce("verdict", "inherited").alias("verdict")
    )
    return pages.join(judged, "url", "left").select(
        "page_id",
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
