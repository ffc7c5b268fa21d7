"""Judge page addresses by rules and by path templates learnt per host.

Segments of a path that vary on a host become wildcards, which turns its
addresses into a small tree of templates. Sibling templates whose share of
blocked pages does not differ significantly share their counts, and templates
whose smoothed share of blocked labelled pages is high are rejected. Labels come
from the pages' own texts, so that templates also judge pages no rule knows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.quality import text_statistics
from courtcast.llm.storage import stored

# A segment stays literal if at least this share of the host's paths has it at its depth.
LITERAL_SHARE = 0.02
MAX_DEPTH = 8
PRIOR, PRIOR_WEIGHT = 0.1, 5.0
REJECT_AT = 0.8
SIMILAR_Z = 1.96
# Markup, and elements that are no running text; what is never closed ends with the page.
MARKUP = (r"(?is)<(title|script|style|nav|h[1-6])\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
          r"|<[a-z/!?][^>]*(?:>|\z)")
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """After the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule such as ``example.net/en/`` fits its host and all subdomains where
    the path starts with the rule's path. ``rules`` is a short list of
    ``(rule, verdict)``.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _segments(path: Column) -> Column:
    """Non-empty parts of a path; what lies deeper than MAX_DEPTH is one part."""
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    deep = F.array_join(F.slice(parts, MAX_DEPTH, 1 << 20), "/")
    return F.when(F.size(parts) <= MAX_DEPTH, parts).otherwise(F.concat(F.slice(parts, 1, MAX_DEPTH - 1), F.array(deep)))


def reject_templates(pages: DataFrame) -> DataFrame:
    """Literal segments and rejected templates per host.

    ``pages`` has host, path and blocked (1, 0, or null where unlabelled).
    Returns ``(host, literals, rejected)``; literals read ``depth/segment``.
    Every count is summed within tasks before rows move.
    """
    seen = pages.select("host", F.posexplode(_segments(F.col("path"))).alias("depth", "segment"))
    counts = seen.groupBy("host", "depth", "segment").agg(F.count("*").alias("n"))
    totals = counts.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    common = counts.join(stored(totals, "depths"), ["host", "depth"]).where(F.col("n") >= LITERAL_SHARE * F.col("total"))
    # At most 1 / LITERAL_SHARE literals per depth, so a host's list is short.
    literals = stored(common.where("n > 1").groupBy("host").agg(
        F.collect_set(F.concat_ws("/", "depth", "segment")).alias("literals")), "literals")

    tree = (pages.join(literals, "host", "left")
            .groupBy("host", template(F.col("path"), F.col("literals")).alias("template"))
            .agg(F.count("blocked").alias("n"), F.sum("blocked").alias("blocked")).where("n > 0"))
    # Siblings differ in their last literal only.
    siblings = Window.partitionBy("host", "parent")
    pooled = F.sum("blocked").over(siblings) / F.sum("n").over(siblings)
    tree = tree.withColumn("parent", F.regexp_replace("template", r"[^/*]+((?:/\*)*/?)$", "*$1")).withColumn("pooled", pooled)
    rate = F.col("blocked") / F.col("n")
    tree = tree.withColumn("similar", F.abs(rate - F.col("pooled")) <= SIMILAR_Z * F.sqrt(
        F.col("pooled") * (1 - F.col("pooled")) / F.col("n")))
    branch = Window.partitionBy("host", "parent", F.when(F.col("similar"), F.lit("")).otherwise(F.col("template")))
    purity = (F.sum("blocked").over(branch) + PRIOR * PRIOR_WEIGHT) / (F.sum("n").over(branch) + PRIOR_WEIGHT)
    rejected = tree.withColumn("purity", purity).where(F.col("purity") >= REJECT_AT)
    lists = rejected.groupBy("host").agg(F.collect_set("template").alias("rejected"))
    return stored(literals.join(lists, "host", "full"), "url_templates")


def template(path: Column, literals: Column) -> Column:
    """A path with every segment that is not in the host's literals as ``*``."""
    known = F.coalesce(literals, F.array().cast("array<string>"))
    return F.concat(F.lit("/"), F.array_join(F.transform(_segments(path), lambda s, i: F.when(
        F.array_contains(known, F.concat_ws("/", i.cast("string"), s)), s).otherwise(F.lit("*"))), "/"))


def label_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``blocked`` to ``pages``: 1 if the page's text has hardly any words
    or repeats much of itself, else 0; null without a page."""
    texts = pages.withColumn("_text", F.regexp_replace(html, MARKUP, " "))
    label = F.when(F.col(html).isNotNull(), F.col("base_failed").cast("int"))
    return text_statistics(texts, "_text").select(*[pages[c] for c in pages.columns if c != "blocked"], label.alias("blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url",
               html: str | None = None) -> DataFrame:
    """``(key, host, path, rule, verdict, template)`` for every page.

    The longest fitting rule decides; pages without one are judged by their
    template, learnt from the texts of all pages in the column ``html``.
    Without that column no template is rejected. Null and malformed addresses
    have an empty host and path and are allowed; repeated rows are judged
    alike; other columns are ignored.
    """
    parts = [host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")]
    parsed = pages.select(key, *parts)
    if html is None:
        labelled = parsed.withColumn("blocked", F.lit(None).cast("int"))
    else:
        labelled = label_pages(pages.select(*parts, F.col(html).alias("html")))
    # Pages without a host have no site to learn from.
    learnt = reject_templates(labelled.where("host != ''"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.withColumns({"rule": rule, "says": says}).join(learnt, "host", "left").withColumn(
        "template", template(F.col("path"), F.col("literals")))
    bad = F.coalesce(F.array_contains("rejected", F.col("template")), F.lit(False))
    return judged.select(key, "host", "path", "rule", F.coalesce(
        "says", F.when(bad, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), "template")
