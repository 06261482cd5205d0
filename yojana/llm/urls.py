"""URL filters: host and path rules, and beyond them path templates learnt from labelled pages.

Per host the path segments form a tree. Segments too rare among their siblings are variable and become
the wildcard ``*``; branches whose share of rejected pages does not differ from their parent's by more
than chance are merged into it. A template is rejected when its smoothed share of rejected pages is high.

The tree is as deep as the paths of any host with enough pages; what follows ``MAX_LEVELS`` segments counts as one.
A branch holding all labelled pages of its parent is the same node, so depth alone does not change a verdict.

Everything is DataFrame expressions, grouped counts and joins with the small tables of kept segments.
Null urls and urls without ``://`` have an empty host and path; so judged, they form one template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yojana.sources.tables import materialize

MAX_LEVELS = 12
MIN_SHARE = 0.02
MIN_PAGES = 5
PRIOR_PAGES = 10.0
MAX_DEVIATIONS = 2.0
REJECT_SHARE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url):
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url):
    """Text between the first ``://`` and the next slash, question mark or hash, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url):
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host, path, rules: list[str]):
    """The longest of the rules (``domain/path-start``) that fits, or null.

    A rule fits its domain and all subdomains, if the path starts with the rule's.
    """
    def fits(rule: str):
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def tree_depth(pages: DataFrame) -> int:
    """The largest number of path segments that at least ``MIN_PAGES`` pages of one host reach, up to ``MAX_LEVELS``."""
    reached = F.explode(F.sequence(F.lit(1), F.least(F.size(_segments("path")), F.lit(MAX_LEVELS))))
    counts = pages.where(F.size(_segments("path")) > 0).select("host", reached.alias("depth")).groupBy("host", "depth").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= MIN_PAGES).agg(F.max("depth")).first()[0] or 1


def _segments(path: str):
    """The path's segments; those from number ``MAX_LEVELS`` on are one."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    rest = F.array_join(F.slice(parts, MAX_LEVELS, F.greatest(F.size(parts), F.lit(1))), "/")
    return F.when(F.size(parts) > MAX_LEVELS, F.concat(F.slice(parts, 1, MAX_LEVELS - 1), F.array(rest))).otherwise(parts)


def path_templates(pages: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace ``path`` by the columns t1, t2, ...: its segments, with ``*`` for variable ones; and name the columns of a template.

    A segment is kept where at least ``MIN_PAGES`` pages and a share of ``MIN_SHARE`` of its parent's
    have it. So a parent keeps at most ``1 / MIN_SHARE`` children, and the joined tables stay small. They are
    stored, so that each level reads the pages once and joins them with the tables of the levels above.
    """
    known, depth = ["host"], tree_depth(pages)
    out = pages.withColumn("segments", _segments("path")).drop("path")
    for i in range(1, depth + 1):
        out = out.withColumn("segment", F.coalesce(F.get("segments", F.lit(i - 1)), F.lit("")))
        counts = out.groupBy(*known, "segment").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy(*known).agg(F.sum("n").alias("all"))
        kept = (counts.join(totals, known).where((F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("all")))
                .select(*known, "segment", F.col("segment").alias(f"t{i}")))
        out = (out.join(materialize(kept, "url-segments"), [*known, "segment"], "left")
               .withColumn(f"t{i}", F.coalesce(f"t{i}", F.lit("*"))).drop("segment"))
        known.append(f"t{i}")
    return out.drop("segments"), known


def template_purity(templated: DataFrame, names: list[str]) -> DataFrame:
    """(host, t1, t2, ..., rejected_share): the smoothed share of pages with ``rejected`` true among the labelled.

    From the root down, each branch's share is drawn towards its parent's by ``PRIOR_PAGES`` pages. A
    branch within ``MAX_DEVIATIONS`` standard deviations of its parent takes the parent's share: the two
    are merged. Pages whose ``rejected`` is null are not labelled;
    a template without labelled pages has no share and is not rejected.
    """
    bad = F.sum(F.col("rejected").cast("int"))
    leaves = materialize(templated.groupBy(*names).agg(F.count("rejected").alias("n"), F.coalesce(bad, F.lit(0)).alias("bad")), "url-branches")
    everything = leaves.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share"))
    root = everything.first()["share"]
    tree = leaves.withColumns({"share": F.lit(root), "n_above": F.lit(None).cast("long")})
    for depth in range(1, len(names) + 1):
        branch = leaves.groupBy(*names[:depth]).agg(F.sum("n").alias("n_branch"), F.sum("bad").alias("bad_branch"))
        own = F.try_divide("bad_branch", "n_branch")
        smoothed = (F.col("bad_branch") + PRIOR_PAGES * F.col("share")) / (F.col("n_branch") + PRIOR_PAGES)
        differs = ((F.col("n_branch") > 0) & ~F.col("n_branch").eqNullSafe(F.col("n_above"))
                   & (F.abs(own - F.col("share")) * F.sqrt("n_branch") > MAX_DEVIATIONS * F.sqrt(F.col("share") * (1 - F.col("share")))))
        tree = (tree.join(branch, names[:depth]).withColumns({"share": F.when(differs, smoothed).otherwise(F.col("share")), "n_above": F.col("n_branch")})
                .drop("n_branch", "bad_branch"))
    return tree.select(*names, F.when(F.col("n") > 0, F.col("share")).alias("rejected_share"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``); columns of these names are replaced.

    Pages that a rule decides label the templates of their host; the templates decide the others.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    blocked = reduce(lambda a, b: a | b, [F.col("rule") == r for r in block], F.lit(False))
    ruled = (pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
             .withColumn("rule", first_rule(F.col("host"), F.col("path"), [*allow, *block]))
             .withColumn("rejected", F.when(F.col("rule").isNotNull(), blocked)))
    templated, names = path_templates(ruled.withColumn("full_path", F.col("path")))
    templated = materialize(templated, "url-templates")
    judged = templated.join(template_purity(templated, names), names, "left")
    reject = F.coalesce(F.col("rejected"), F.col("rejected_share") > REJECT_SHARE, F.lit(False))
    return judged.select("page.*", "host", F.col("full_path").alias("path"), "rule",
                         F.when(reject, "block").otherwise("allow").alias("verdict"))
