"""URL verdicts from rules and, where none fits, from a tree of path templates.

The tree has a branch per host.  A path segment stays in the template if several
paths go on from there, or if it is a folder with labelled urls; any other (an
article number, say) becomes the wildcard ``*``, so ``/en/853`` and ``/en/12``
share the template ``/en/*``.  The verdicts of the rules are the labels: each
node counts how many labelled urls lie below it and how many of them are
blocked.  A branch whose share of blocked urls doesn't differ significantly from
that of its siblings is merged with them and adds no evidence of its own.  From
the host down to the template, every other node moves the share towards its own,
the more labels it has the further; a template is rejected when this smoothed
purity reaches ``REJECT``.

The share never exceeds that of the labels in the template's own section, which
for ``/en/*`` is ``/en`` and for ``/*`` the host.  Sections without labels keep
the share of all labelled urls and are never rejected.  A null
url, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decennial.llm.common import stored

CONSTANT_PATHS = 3      # different paths that make a segment stay
DEPTH = 32              # segments in a template; what follows in a longer path tells no sections apart
SMOOTHING = 5.0         # labels that the share of the parent counts for
DISTINCT = 1.96         # standard errors by which a branch must differ from its siblings
REJECT = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, "(?s)^.*?://" + pattern, 1), F.lit(""))
    return (F.translate(part("([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase),
            part("[^/?#]*([^?#]*)"))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (host and start of the path) that fit, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_templates(urls: DataFrame) -> DataFrame:
    """Adds ``template``: the path's segments, those that name no section as ``*``."""
    paths = urls.groupBy("host", "path").agg(F.max(F.col("rule").isNotNull()).alias("labelled")).withColumn(
        "segments", F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, DEPTH))
    depths = F.explode(F.sequence(F.lit(1), F.size("segments"))).alias("depth")
    starts = stored(paths.where(F.size("segments") > 0).select("*", depths).select(
        "host", "path", "depth", F.element_at("segments", F.col("depth")).alias("segment"),
        F.xxhash64(F.slice("segments", F.lit(1), F.col("depth"))).alias("start"),
        (F.col("labelled") & (F.col("depth") < F.size("segments"))).alias("labelled")), "path-starts")
    sections = (starts.groupBy("host", "start").agg(F.count("*").alias("paths"), F.max("labelled").alias("labelled"))
                .where((F.col("paths") >= CONSTANT_PATHS) | F.col("labelled"))
                .select("host", "start", F.lit(True).alias("stays")))
    named = F.struct("depth", F.when(F.col("stays"), F.col("segment")).otherwise("*").alias("name"))
    templates = (starts.join(stored(sections, "path-sections"), ["host", "start"], "left").groupBy("host", "path")
                 .agg(F.sort_array(F.collect_list(named))["name"].alias("template")))
    return urls.join(stored(templates, "path-templates"), ["host", "path"], "left").withColumn(
        "template", F.coalesce("template", F.array().cast("array<string>")))


def _smoothed(nodes: Column, prior: float) -> Column:
    """Share of blocked urls after all nodes, a list of (depth, labels, blocked) from the host down."""
    def step(state: Column, node: Column) -> Column:
        labels, blocked = node["labels"], node["blocked"]
        others, others_blocked = state["labels"] - labels, state["blocked"] - blocked
        pooled = F.try_divide(state["blocked"], state["labels"])
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), labels) + F.try_divide(F.lit(1.0), others)))
        gap = F.abs(F.try_divide(blocked, labels) - F.try_divide(others_blocked, others))
        distinct = (node["depth"] == 0) | F.coalesce(gap > DISTINCT * error, F.lit(False))
        share = (blocked + SMOOTHING * state["share"]) / (labels + SMOOTHING)
        return F.struct(F.when(distinct, share).otherwise(state["share"]).alias("share"),
                        labels.alias("labels"), blocked.alias("blocked"))

    start = F.struct(F.lit(prior).alias("share"), F.lit(0.0).alias("labels"), F.lit(0.0).alias("blocked"))
    return F.aggregate(nodes, start, step, lambda state: state["share"])


def _own_share(template: Column, nodes: Column) -> Column:
    """Share of blocked urls among the labels of the template's own section, null without labels."""
    size = F.size(template)
    segment = lambda place: F.try_element_at(template, F.greatest(place, F.lit(1)))
    page = (segment(size) == "*") & ((size == 1) | (segment(size - 1) != "*"))
    own = F.try_element_at(nodes, F.when(page, size).otherwise(size + 1))
    return F.try_divide(own["blocked"], own["labels"])


def judge(urls: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """All columns of ``urls``, then ``host``, ``path``, the ``rule`` that fits
    (or null), ``template``, ``blocked_share`` of the template, and ``verdict``."""
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "template", "blocked_share", "verdict")]
    host, path = host_and_path(F.col(url))
    parsed = urls.select(*columns, host.alias("host"), path.alias("path"))
    judged = _with_templates(parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    leaves = stored(judged.groupBy("host", "template").agg(
        F.count("rule").cast("double").alias("labels"),
        F.count_if(by_rule == "block").cast("double").alias("blocked")), "url-templates")
    total = leaves.agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")).first()
    prior = ((total["blocked"] or 0) + 1) / ((total["labels"] or 0) + 2)
    prefixes = leaves.select("*", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth")).withColumn(
        "node", F.slice("template", F.lit(1), F.col("depth")))
    nodes = prefixes.groupBy("host", "node").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"))
    own = _own_share(F.col("template"), F.col("n"))
    shares = (prefixes.select("host", "template", "depth", "node").join(nodes, ["host", "node"])
              .groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "labels", "blocked"))).alias("n"))
              .select("host", "template", F.when(own.isNull(), prior).otherwise(
                  F.least(_smoothed(F.col("n"), prior), own)).alias("blocked_share"),
                      own.isNotNull().alias("_labelled")))
    method = F.when(F.col("_labelled") & (F.col("blocked_share") >= REJECT), "block").otherwise("allow")
    return judged.join(stored(shares, "template-shares"), ["host", "template"], "left").select(
        *columns, "host", "path", "rule", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share", F.coalesce(by_rule, method).alias("verdict"))
