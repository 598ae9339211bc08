"""Allow and block rules for URLs that also catch a blocked page's aliases, in built-in functions.

Redirects and canonical links join addresses into classes of the same page. An address that no rule
fits is blocked if its class holds a blocked address. An explicit allow takes precedence: an allowed
URL is never blocked through an alias, and neither are the unruled members of its class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    right,
    struct,
    when,
)

from tightknit.llm.documents import deduplicate_by_id, lower_ascii, null_to_empty
from tightknit.llm.staging import StagedTable
from tightknit.llm.union_find import UnionFind
from tightknit.llm.urls import address_of, extract_alias_urls, host_of, path_of


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_alias`` for each row of ``page_id, url, html``.

    Args:
        pages: Their html supplies canonical links and refresh redirects.
        rules: ``host, path, verdict``, which is ``allow`` or ``block``. A rule fits its host and
            all subdomains if the URL's path starts with its own. The longest wins, then an allow.
            A null path fits every path; a rule without a host or a known verdict fits nothing.
        redirects: Further links ``url, target``, such as a crawler's HTTP redirects.

    ``rule`` is the winner's host and path, or null. ``blocked_alias`` names the smallest blocked
    address of the class when that decides the verdict. Link targets are judged even if they are not
    among the pages, and cycles do no harm.

    A null url, or one without ``://``, has an empty host and path and is allowed. Null html has no
    links, and long html counts in full. Rows without an id are left out, a repeated id is one
    page, and other columns are ignored.
    """
    url = col("url")
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    aliases = extract_alias_urls(url, col("html")).alias("aliases")
    pages = StagedTable(pages.select("page_id", "url", *_url_parts(url), aliases)).rows
    links = pages.select("url", explode("aliases").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    ends = (address_of(col(end)) for end in ("url", "target"))
    classes = UnionFind().union(links.select(*ends).toDF("a", "b"))

    linked = links.select(explode(array("url", "target")).alias("url")).distinct()
    urls = pages.drop("url", "aliases").unionByName(
        linked.select(*_url_parts(url)), True
    )
    ruled = StagedTable(classes.find(_with_rules(urls, rules), "address", "class")).rows
    blocked = (
        ruled.filter(isnotnull("rule"))
        .groupBy("class")
        .agg(
            bool_or("allowed").alias("has_allow"),
            F.min("address").alias("blocked_alias"),
        )
        .filter(~col("has_allow"))
        .drop("has_allow")
    )
    judged = StagedTable(blocked).lookup(
        ruled.filter(isnotnull("page_id")), "class", "left"
    )
    allowed = coalesce("allowed", isnull("blocked_alias"))
    verdict = when(allowed, "allow").otherwise("block").alias("verdict")
    blocked_alias = when(isnull("rule"), col("blocked_alias")).alias("blocked_alias")
    return judged.select("page_id", "host", "path", "rule", verdict, blocked_alias)


def _url_parts(url: Column) -> list[Column]:
    parts = {"host": host_of, "path": path_of, "address": address_of}
    return [part(url).alias(name) for name, part in parts.items()]


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the winning ``rule`` and whether the URL is ``allowed``, by a join on host suffixes."""
    usable = rules.filter(col("verdict").isin("allow", "block") & (col("host") != ""))
    table = StagedTable(
        usable.select(
            lower_ascii("host").alias("domain"),
            null_to_empty("path").alias("prefix"),
            (col("verdict") == "allow").alias("allowed"),
        )
    )
    # Only suffixes as short as some rule's host are tried, so an endless host name costs little.
    longest = table.rows.agg(F.max(length("domain"))).first()[0] or 0
    dotted = right(concat(lit("."), "host"), lit(longest + 1))
    domains = regexp_extract_all(dotted, lit(r"(?s)\.(?=(.*))"), 1)
    tried = table.lookup(
        urls.withColumn("domain", explode_outer(domains)), "domain", "left"
    )
    rule = concat("domain", "prefix")
    ranked = struct(length(rule), "allowed", rule.alias("rule"))
    winner = F.max(when(col("path").startswith(col("prefix")), ranked)).alias("winner")
    best = tried.groupBy(*urls.columns).agg(winner)
    return best.select(*urls.columns, "winner.rule", "winner.allowed")
