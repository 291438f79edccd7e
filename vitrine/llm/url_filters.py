"""URL filters: hand-written rules, and path templates learned from what the rules judge.

Paths form a tree per host. A branch that few addresses share, on the host and
on all hosts, is a value, not a section, and becomes a wildcard. Every template then has the share of blocked
addresses among those the rules judge. At every level, a branch is merged with
its siblings when both have enough judged addresses to be compared and do not
differ beyond chance. An address without a rule is blocked when its template's
share, smoothed by the same template on all hosts, is over a half; a template
that no rule judges on its host thus goes by what it is elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

#: Path segments that a template tells apart; what lies deeper is one wildcard.
DEPTH = 3
#: A segment is a section when this many addresses share it, and this part of its siblings.
SHARED, SHARE = 3, 0.01
#: Labelled addresses that the smoothing counts as much as.
WEIGHT = 4.0
#: Judged addresses that a branch and its siblings each need to be compared.
ENOUGH = 20
#: Standard errors by which a branch must differ from its siblings to stand alone.
DIFFERS = 2.0

Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; null when none does."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith(f".{r[1]}")) & path.startswith(r[2])
    pick = lambda value: F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in longest], F.lit(None).cast("string"))
    return pick(lambda r: r[1] + r[2]), pick(lambda r: r[0])


def _sections(counts: DataFrame, node: list[str]) -> DataFrame:
    """The segments below each node that many of its addresses share."""
    found = counts.groupBy(*node, "segment").agg(F.sum("n").alias("n")).where(F.col("n") >= SHARED)
    whole = counts.groupBy(*node).agg(F.sum("n").alias("all"))
    return found.join(whole, node).where(F.col("n") >= F.col("all") * SHARE).select(*node, "segment")


def _templates(urls: DataFrame) -> DataFrame:
    """``urls`` with ``template``."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("segments", F.slice(segments, 1, DEPTH)).withColumn("deeper", F.size(segments) > DEPTH).withColumn("template", F.lit(""))
    for k in range(DEPTH):
        urls = urls.withColumn("segment", F.get("segments", F.lit(k)))
        counts = stored(urls.where("segment is not null").groupBy("host", "template", "segment").agg(F.count("*").alias("n")), "url-segments")
        # only sections are kept, so these tables stay small however many values there are
        own = _sections(counts, ["host", "template"]).withColumn("own", F.lit(True))
        usual = _sections(counts, ["template"]).withColumn("usual", F.lit(True))
        step = F.when(F.col("segment").isNull(), "").when(F.col("own") | F.col("usual"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        urls = urls.join(own, ["host", "template", "segment"], "left").join(usual, ["template", "segment"], "left")
        urls = stored(urls.withColumn("template", F.concat("template", step)).drop("own", "usual"), "url-templates")
    return urls.withColumn("template", F.concat("template", F.when(F.col("deeper"), "/**").otherwise(""))).drop("segments", "segment", "deeper")


def _merged(counts: DataFrame) -> DataFrame:
    """``host, template, judged, bad`` of the largest branch that each template is merged into.

    ``counts`` has ``n``, ``judged`` and ``bad`` of every host and template.
    """
    parts = F.split("template", "/")
    # every node from the host down to the template, which ends in a node of its own
    nodes = F.concat(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")), F.array(F.concat("template", F.lit("/"))))
    paths = counts.select("*", F.posexplode(nodes).alias("level", "node")).withColumn("parent", F.get(nodes, F.col("level") - 1))
    tree = stored(
        paths.groupBy("host", "level", "node", "parent").agg(F.sum("n").alias("n"), F.sum("judged").alias("judged"), F.sum("bad").alias("bad")), "url-branches")
    above = tree.select("host", (F.col("level") + 1).alias("level"), F.col("node").alias("parent"), *[F.col(c).alias(f"all_{c}") for c in ("n", "judged", "bad")])
    others, share = F.col("all_judged") - F.col("judged"), F.col("all_bad") / F.col("all_judged")
    gap = F.abs(F.col("bad") / F.col("judged") - (F.col("all_bad") - F.col("bad")) / others)
    alike = gap <= DIFFERS * F.sqrt(share * (1 - share) * (1 / F.col("judged") + 1 / others))
    joins = F.when(F.col("n") == F.col("all_n"), True).when((F.col("judged") >= ENOUGH) & (others >= ENOUGH), alike).otherwise(False)
    alone = tree.join(above, ["host", "level", "parent"], "left").where(~joins).select("host", "level", "node", "judged", "bad")
    return (
        paths.select("host", "template", "level", "node").join(alone, ["host", "level", "node"])
        .groupBy("host", "template").agg(F.max_by(F.struct("judged", "bad"), "level").alias("branch")).select("host", "template", "branch.*"))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for every row.

    ``rules``: verdict (``allow`` or ``block``), host, path; each also fits the
    host's subdomains. The longest fitting rule decides; rows without one are
    judged by their template. A null url, or one without ``://``, has an empty
    host and path, and is judged like any other. Repeated rows count as often
    as they occur. Without a single judged address, everything is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = _templates(parsed.withColumn("rule", rule).withColumn("ruled", verdict))

    blocked = F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled") == "allow", 0.0)
    counts = stored(
        urls.groupBy("host", "template").agg(F.count("*").alias("n"), F.count(blocked).alias("judged"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("bad")), "url-counts")
    whole = counts.agg(((F.coalesce(F.sum("bad"), F.lit(0.0)) + 0.5) / (F.coalesce(F.sum("judged"), F.lit(0)) + 1.5)).alias("base"))
    anywhere = (
        counts.groupBy("template").agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad")).crossJoin(F.broadcast(whole))
        .select("template", ((F.col("bad") + WEIGHT * F.col("base")) / (F.col("judged") + WEIGHT)).alias("usual")))
    scored = (
        _merged(counts).join(anywhere, "template")
        .select("host", "template", ((F.col("bad") + WEIGHT * F.col("usual")) / (F.col("judged") + WEIGHT)).alias("blocked_share")))
    learned = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return (
        urls.join(scored, ["host", "template"], "left")
        .select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share"))
