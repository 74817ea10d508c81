"""Allowing or blocking pages by the path templates of their host.

The paths of each host form a tree of segments.  Segments with a digit are ids and become
wildcards at once.  Then, from one branching to the next, a branch becomes a wildcard too
unless its share of good pages is below its siblings' by more than chance: similar branches
merge.  What stays apart is a template, and a template is blocked if too few of its labelled
pages are good, with a few good ones added so that single labels do not decide.  Explicit
rules come before all this.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.frames import column
from stationstats.session import checkpoint_dir

# Chance that any of a parent's branches is kept apart for its labels by mistake.
CHANCE = 0.01
# Pages added to each template's labels, and how many of them are good.
ADDED, ADDED_GOOD = 4.0, 3.0
MIN_PURITY = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` whose host is the url's or a parent of it and whose path
    begins the url's; null if none fits."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def steps(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: F.concat(F.lit("/"), s)), "")


def similar_branches(paths: DataFrame) -> DataFrame:
    """``paths`` followed past their next branching: what all paths of a ``template`` have in
    common moves from ``left`` to it, and then the segment in which they differ, or a
    wildcard for it.  A path without others like it is followed to its end."""
    parent = ["host", "template"]
    # The least and the greatest of some paths share what all of them do.
    equal = F.zip_with("low", "high", lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)) - 1, F.size("low")).cast("int")
    ends = paths.groupBy(*parent).agg(F.min("left").alias("low"), F.max("left").alias("high")).select(*parent, shared.alias("shared"))
    paths = paths.join(ends, parent).withColumns({
        "template": F.concat("template", steps(F.slice("left", F.lit(1), F.col("shared")))),
        "left": F.slice("left", F.col("shared") + 1, F.size("left"))}).drop("shared").withColumn("segment", F.get("left", F.lit(0))).checkpoint()

    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    branches = paths.where("segment is not null").groupBy(*parent, "segment").agg(*sums)
    parents = branches.groupBy(*parent).agg(F.count("*").alias("branches"), *(F.sum(c).alias(f"all_{c}") for c in ("labelled", "good")))
    # The Chernoff bound holds for few labels too.
    own, rest = F.try_divide("good", "labelled"), (F.col("all_good") - F.col("good") + 1) / (F.col("all_labelled") - F.col("labelled") + 2)
    surprise = (F.when(own > 0, own * F.log(own / rest)).otherwise(0.0)
                + F.when(own < 1, (1 - own) * F.log((1 - own) / (1 - rest))).otherwise(0.0))
    apart = (own < rest) & (F.col("labelled") * surprise >= F.log(F.col("branches") / CHANCE))
    chosen = branches.join(parents, parent).where(apart).select(*parent, "segment", F.lit(True).alias("apart"))
    step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.when(F.col("apart"), F.col("segment")).otherwise("*")))
    return paths.join(chosen, [*parent, "segment"], "left").withColumns({
        "template": F.concat("template", step), "left": F.slice("left", 2, F.size("left"))}).drop("segment", "apart").checkpoint()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id: str = "page_id", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict``, allow or block.

    ``labels`` has ``id`` and ``good``, true or false, for some pages; a page is good if no
    label of it is false.  ``rules`` maps rules like ``example.org/en/`` to verdicts; the
    longest that fits a url decides, else its template does.  A null url or one without
    ``://`` has an empty host and path, which are a template like any other.  Repeated rows
    get the same verdict; an empty table stays empty; input columns named like the results
    are replaced.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = url_parts(column(url))
    shape = F.regexp_replace("path", r"[^/0-9]*+[0-9][^/]*+", "*")
    results = ("host", "path", "rule", "template", "verdict")
    rows = pages.select(F.struct(*(column(c) for c in pages.columns)).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("shape", shape)
    known = labels.where("id is not null and good is not null").groupBy("id").agg(F.min("good").cast("int").alias("good"))
    # One row a host and shape from here on: ids, the bulk of all paths, are gone.
    paths = (rows.select(F.col("row").getField(id).alias("id"), "host", "shape").join(known, "id", "left")
             .groupBy("host", "shape").agg(F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
             .withColumn("left", F.filter(F.split("shape", "/"), lambda s: s != "")).withColumn("template", F.lit("")).checkpoint())
    at_end = F.size("left") == 0
    done = paths.where(at_end)
    while not (paths := paths.where(~at_end)).isEmpty():
        paths = similar_branches(paths)
        done = done.union(paths.where(at_end).select(*done.columns))
    paths = done.checkpoint()
    purity = (F.sum("good") + ADDED_GOOD) / (F.sum("labelled") + ADDED)
    verdicts = paths.groupBy("host", "template").agg(F.when(purity < MIN_PURITY, "block").otherwise("allow").alias("judged"))
    judged = paths.join(verdicts, ["host", "template"]).select("host", "shape", "template", "judged")
    rule = fitting_rule(rules, F.col("host"), F.col("path"))
    ruled = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    out = rows.join(judged, ["host", "shape"]).withColumn("rule", rule)
    verdict = F.coalesce(F.try_element_at(ruled, F.col("rule")) if rules else F.lit(None).cast("string"), F.col("judged"))
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in results]
    return out.withColumn("verdict", verdict).select(*kept, *results)
