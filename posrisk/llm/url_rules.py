"""Allow and block decisions for page addresses, shared among aliases of a page.

A rule names a host and a path, and fits that host with all its subdomains; the
longest fitting rule decides.  Pages without a rule take over what is decided for
their aliases: addresses are linked to the target of their redirects and canonical
links, in the page or in a table of redirects, and connected components of these links
are the aliases.  Spellings of one address (www. and m. hosts, fragment, closing slash,
.html, tracking parameters) count as one; other queries tell pages apart, as behind
``/out?u=...``.  Any allowed alias outweighs blocked ones.

Defined results: a null address, or one without ``://``, has an empty host and path, no
alias and the verdict allow; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrisk.llm.components import connected_components
from posrisk.llm.tables import Scratch

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def _host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _usual(url: Column) -> Column:
    """The usual spelling of an address, without its scheme; null without a host."""
    host = F.regexp_replace(_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(query, r"(?<=[?&])(utm_[^&=]*|gclid|fbclid)=[^&]*(&|$)", "")
    path = F.regexp_replace(_path(url), r"(\.html?|/)$", "")
    return F.when(_host(url) != "", F.concat(host, path, F.regexp_replace(query, r"[?&]+$", "")))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    step = lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part)))
    )
    return F.array_join(F.aggregate(F.split(path, "/", -1), F.expr("cast(array() as array<string>)"), step), "/")


def _target(url: Column, found: Column) -> Column:
    """The full address that a link ``found`` on the page ``url`` leads to; null where it leads nowhere else."""
    link = F.regexp_replace(found, "&amp;", "&")
    site = F.concat(F.lit("http://"), _host(url))
    parts = lambda pattern: F.regexp_extract(link, pattern, 1)
    own_path, rest = parts(r"(?s)^([^?#]*)"), parts(r"(?s)^[^?#]*(.*)$")
    folder = F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace(_path(url), "^/", "")), "[^/]*$", "")
    return (
        F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), link)
        .when(link.rlike(r"(?i)^(#|$|[a-z][a-z0-9+.-]*:)") | (_host(url) == ""), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("?"), F.concat(site, _path(url), link))
        .when(link.startswith("/"), F.concat(site, _without_dots(own_path), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, own_path)), rest))
    )


def _fitting(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url, html); ``redirects`` has (source, target) addresses."""
    scratch = Scratch(pages.sparkSession)
    url = F.col("url")
    target = lambda tag, pattern: F.regexp_extract(F.regexp_extract(F.coalesce("html", F.lit("")), tag, 0), pattern, 1)
    decided = F.lit(None).cast("string")
    for verdict in set(rules.values()):
        decided = F.when(F.col("rule").isin([r for r, v in rules.items() if v == verdict]), verdict).otherwise(decided)
    judged = scratch.write(
        pages.select(
            "page_id",
            _host(url).alias("host"),
            _path(url).alias("path"),
            _usual(url).alias("address"),
            _usual(_target(url, target(_CANONICAL, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""))).alias("canonical"),
            _usual(_target(url, target(_REFRESH, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""))).alias("moved"),
        )
        .withColumn("rule", _fitting(rules))
        .withColumn("decided", decided)
    )
    links = judged.select(F.col("address").alias("a"), F.explode(F.array("canonical", "moved")).alias("b"))
    if redirects is not None:
        links = links.unionByName(redirects.select(_usual(F.col("source")).alias("a"), _usual(F.col("target")).alias("b")))
    aliases = scratch.write(connected_components(scratch, links.where("a <> b")))
    aliases = aliases.select(F.col("node").alias("address"), "component")
    # One row per address and per component that has a decision; a page needs just that row.
    known = judged.where("decided is not null and address is not null")
    known = scratch.write(known.groupBy("address").agg(F.max(F.col("decided") == "allow").alias("allowed")))
    of_component = known.join(aliases, "address").groupBy("component").agg(F.max("allowed").alias("allowed"))
    shared = aliases.join(of_component, "component").select("address", "allowed")
    shared = scratch.write(shared.unionByName(known.join(aliases, "address", "left_anti")))
    # Only pages without a rule look for one.
    open_ = F.col("decided").isNull() & F.col("address").isNotNull()
    inherited = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block").otherwise("allow")
    out = ["page_id", "host", "path", "rule"]
    return (
        judged.where(open_)
        .join(shared, "address", "left")
        .select(*out, inherited.alias("verdict"))
        .unionByName(judged.where(~open_).select(*out, F.coalesce("decided", F.lit("allow")).alias("verdict")))
    )


def page_verdicts(spark, folder: str) -> DataFrame:
    """Allow or block for every row of ``pages``."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))
