"""Allowing or blocking web addresses, by rules and by what similar ones get.

Addresses that a rule decides serve as labelled examples. Each host's paths
form a tree. Segments that hardly repeat under their parent become wildcards,
so that many paths share a template. Templates that differ in one segment
only are merged if both have examples and these don't contradict it. A
template is blocked if nearly all of its examples are, after a few examples
of the usual kind have been added to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import saved, sent_if_small

#: A segment is variable where values come up fewer times than this on average, with this many at least.
REPEATS, VALUES = 3, 5
#: Examples that stand in for each template, the share of them that is blocked, and that from which it is blocked.
STRENGTH, PRIOR, PURITY = 5, 0.1, 0.8

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in small letters, and the path of an address; both empty without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _CAPITALS, _SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """`host`, `path`, `rule` and `given` (its verdict) of those `paths` that a rule fits.

    A rule, such as `example.com/en/`, fits its host and all below it, and paths
    that start with its own; the longest one counts. Each path is looked up under
    its host's endings, cut to the lengths that rules of that domain have. So
    the work for a path does not grow with the number of rules.
    """
    slash = F.locate("/", F.concat("rule", F.lit("/")))
    rules = rules.select("rule", "verdict", F.substring("rule", F.lit(1), slash - 1).alias("domain"), F.substring("rule", slash, F.length("rule")).alias("start"))
    rules = saved(rules, "url-rules")
    lengths = rules.groupBy("domain").agg(F.collect_set(F.length("start")).alias("lengths"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    under = paths.select("host", "path", F.explode(endings).alias("domain")).join(sent_if_small(lengths, "url-lengths"), "domain")
    cut = under.select("domain", "host", "path", F.explode("lengths").alias("n")).where(F.col("n") <= F.length("path"))
    found = cut.withColumn("start", F.substring("path", F.lit(1), F.col("n"))).join(sent_if_small(rules, "url-rules"), ["domain", "start"])
    longest = F.max(F.struct(F.length("rule"), "rule", "verdict"))
    return found.groupBy("host", "path").agg(longest.alias("r")).select("host", "path", "r.rule", F.col("r.verdict").alias("given"))


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `template` and `verdict` of every row of
    `pages` (`page_id`, `url`; more columns are ignored). `rules` (`rule`,
    `verdict`, which is `allow` or `block`) may have any number of rows.

    A rule decides the addresses that it fits, and their host's templates the
    others. Null addresses have an empty host and path, like those without `://`, and are judged together.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    paths = saved(urls.groupBy("host", "path").agg(F.count("*").alias("pages")), "url-paths")
    paths = paths.join(saved(matched_rules(paths, rules), "url-matches"), ["host", "path"], "left")
    known, blocked = F.when(F.col("given").isNotNull(), F.col("pages")), F.when(F.col("given") == "block", F.col("pages"))
    zero = F.lit(0)
    templates = _templates(paths.withColumns({"known": F.coalesce(known, zero), "blocked": F.coalesce(blocked, zero)}))
    rejected = _rejected(templates.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked")))
    rejected = sent_if_small(rejected, "url-rejected")
    by_path = templates.select("host", "path", "rule", "given", "template").join(rejected, ["host", "template"], "left")
    verdict = F.coalesce("given", F.when(F.col("is_rejected"), F.lit("block")).otherwise("allow"))
    by_path = saved(by_path.select("host", "path", "rule", "template", verdict.alias("verdict")), "url-verdicts")
    return urls.join(by_path, ["host", "path"]).select("page_id", "host", "path", "rule", "template", "verdict")


def _general(segment: Column) -> Column:
    """A wildcard that keeps a file's ending."""
    return F.regexp_replace(segment, r"^.*?(\.[a-z]{1,5})?$", "*")


def _templates(paths: DataFrame) -> DataFrame:
    """`paths` with `template`, an array of segments in which `*` stands for variable ones.

    The tree is built from its root down. Where fewer than `VALUES` paths still
    share a template, none of their segments can be variable any more, and they
    are done. So the number of rounds is the depth that several paths share.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    fixed = F.transform(parts, lambda s: F.when(s.rlike(r"\d"), _general(s)).otherwise(s))  # numbers are always variable
    open_ = saved(paths.select("*", fixed.alias("parts"), F.array().cast("array<string>").alias("template")), "url-tree")
    done, depth = [], 0
    while True:
        here = F.get("parts", F.lit(depth))
        children = open_.groupBy("host", "template", here.alias("child")).agg(F.count("*").alias("n"), F.sum("pages").alias("pages"))
        nodes = children.groupBy("host", "template").agg(
            F.count("child").alias("values"), F.sum("n").alias("n"), F.sum(F.when(F.col("child").isNotNull(), F.col("pages"))).alias("pages")
        )
        is_wild = (F.col("values") >= VALUES) & (F.col("pages") < REPEATS * F.col("values"))
        # what is joined with a host's many rows is a table of its nodes with enough paths
        nodes = nodes.where((F.col("n") >= VALUES) & (F.col("values") > 0)).select("host", "template", is_wild.alias("is_wild"))
        tree = open_.join(sent_if_small(nodes, "url-nodes"), ["host", "template"], "left")
        goes_on = F.col("is_wild").isNotNull() & here.isNotNull()
        rest = F.concat("template", F.slice("parts", depth + 1, F.greatest(F.size("parts"), F.lit(1))))
        longer = F.concat("template", F.array(F.when(F.col("is_wild"), _general(here)).otherwise(here)))
        tree = saved(tree.withColumns({"goes_on": goes_on, "template": F.when(goes_on, longer).otherwise(rest)}).drop("is_wild"), "url-tree")
        done.append(tree.where("not goes_on").drop("goes_on", "parts"))
        open_, depth = tree.where("goes_on").drop("goes_on"), depth + 1
        if open_.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _rejected(templates: DataFrame) -> DataFrame:
    """`host`, `template` and `is_rejected` of those that are, judged together with the similar templates beside them."""
    templates = templates.where("known > 0")
    # siblings differ in one fixed segment, the last one that they have
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: ~s.startswith("*"))), True)
    beside = F.when(last < F.size("template"), F.transform("template", lambda s, i: F.when(i == last, F.lit("")).otherwise(s)))
    templates = saved(templates.withColumn("beside", F.coalesce(beside, "template")), "url-known")
    pool = templates.groupBy("host", "beside").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
    both = templates.join(sent_if_small(pool, "url-pools"), ["host", "beside"])
    # as many of its examples are blocked as chance allows at the siblings' rate
    rate = (F.col("all_blocked") + STRENGTH * PRIOR) / (F.col("all_known") + STRENGTH)
    gap = F.abs(F.col("blocked") - F.col("known") * rate)
    similar = gap <= 2 * F.sqrt(F.col("known") * rate * (1 - rate)) + 0.5
    known, blocked = (F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("known", "blocked"))
    purity = (blocked + STRENGTH * PRIOR) / (known + STRENGTH)
    return both.where(purity >= PURITY).select("host", "template", F.lit(True).alias("is_rejected"))
