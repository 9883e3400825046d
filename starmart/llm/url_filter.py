"""Filtering URLs by a list of rules and by what the listed URLs have in common.

Listed rules name a host and the start of a path; the longest that fits
decides.  URLs that no rule fits are judged by association: Spark's FP-growth
mines combinations of URL tokens from the URLs whose verdict is known, and the
combinations that nearly always go with one verdict become rules.  An inverted
index from a rule's rarest item to the rule brings URLs and rules together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.operators.hot_keys import join_groups
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import checkpoint_root

# Verdicts of listed hosts and paths.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# A mined combination counts when it holds for this share of the different listed URLs ...
MIN_SUPPORT = 0.02
# ... and this share of the URLs that have it carry the same verdict.
MIN_CONFIDENCE = 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest listed rule that fits, else NULL."""
    fitting = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)) if fitting is None else fitting.when(fits, F.lit(rule))
    return F.lit(None).cast("string") if fitting is None else fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path, each marked with where it stands."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(path, "[^A-Za-z0-9]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda t: ~t.endswith(":"))


def group_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``token`` and ``item``: frequent tokens, where those found in exactly the same URLs share an item.

    Such tokens can stand for each other in any combination, so mining one item
    finds the same rules as mining them all, whose combinations double in number
    with each token.  Sets of URLs are compared by their size and sum of hashes.
    """
    least = min_support * labelled.count()
    hashed = labelled.select(F.xxhash64("place").cast("decimal(38,0)").alias("hash"), F.explode("tokens").alias("token"))
    frequent = hashed.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("hash").alias("urls")).where(F.col("n") >= least)
    # There are at most 1 / ``min_support`` times as many frequent tokens as a URL has tokens.
    return frequent.select("token", F.min("token").over(Window.partitionBy("n", "urls")).alias("item"))


def _with_items(urls: DataFrame, groups: DataFrame) -> DataFrame:
    """``urls`` with ``matches``, the items of their tokens."""
    tokens = urls.select(*[c for c in urls.columns if c != "tokens"], F.explode_outer("tokens").alias("token"))
    match = F.when(F.col("item").isNotNull(), F.struct("item", "token"))
    found = tokens.join(F.broadcast(groups), "token", "left").groupBy(*[c for c in urls.columns if c != "tokens"])
    return found.agg(F.array_sort(F.collect_set(match)).alias("matches")).withColumn("items", F.array_distinct("matches.item"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Combinations of items that nearly always go with one verdict.

    ``labelled`` has ``items`` and ``verdict``.  Returns ``anchor`` (the
    combination's rarest item), ``rule_items``, ``mined_verdict``,
    ``confidence`` and ``support``.
    """
    items = labelled.select(F.array_append("items", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
    return (
        rules.select("*", F.explode("antecedent").alias("item"))
        .join(frequency, "item")
        .groupBy(F.array_sort("antecedent").alias("rule_items"), F.col("consequent")[0].alias("consequent"), "confidence", "support")
        .agg(F.min(F.struct("freq", "item"))["item"].alias("anchor"))
        .select("anchor", "rule_items", F.replace("consequent", F.lit(VERDICT)).alias("mined_verdict"), "confidence", "support")
    )


def apply_mined(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule of each of the ``urls`` (``place``, ``matches``, ``items``, ``n``), if it has one.

    Returns ``place``, ``n``, ``mined_verdict`` and ``rule_tokens``, the URL's own
    tokens that the rule speaks of.  Rules are found by their anchor; they are
    broadcast if their measured size allows it.
    """
    index = F.broadcast(rules) if measured_bytes(rules.withColumn("rule_items", F.array_join("rule_items", " "))) <= broadcast_limit(rules) else rules
    fits = F.size(F.array_except("rule_items", "items")) == 0
    best = F.max(F.when(fits, F.struct("confidence", "support", "mined_verdict", "rule_items"))).alias("best")
    found = urls.select("*", F.explode_outer("items").alias("anchor")).join(index, "anchor", "left").groupBy("place", "n", "matches").agg(best)
    spoken_of = F.filter("matches", lambda m: F.array_contains("best.rule_items", m["item"]))
    return found.select("place", "n", "best.mined_verdict", F.when(F.col("best").isNotNull(), spoken_of["token"]).alias("rule_tokens"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, url: str = "url", id_col: str = "page_id") -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``verdict`` and ``rule_tokens`` (of the mined rule).

    The longest listed rule that fits decides, then the surest mined rule; a
    URL that none fits is allowed.  NULL URLs and URLs without ``://`` have an
    empty host and path.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url")).select("*", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("listed", listed)

    rows = rows.withColumn("place", F.struct("host", "path"))

    # Each place counts once, however many pages have it.
    places = rows.groupBy("place", "listed").agg(F.count(F.lit(1)).alias("n"))
    places = places.withColumn("tokens", url_tokens(F.col("place.host"), F.col("place.path"))).checkpoint()
    labelled = places.where("listed is not null").select("place", "tokens", F.col("listed").alias("verdict"))
    groups = group_tokens(labelled).checkpoint()
    mined = mine_rules(_with_items(labelled, groups)).checkpoint()
    unlisted = places.where("listed is null")
    judged = apply_mined(_with_items(unlisted.select("place", "tokens", "n"), groups), mined).checkpoint()

    answers = rows.where("listed is not null").select("id", "host", "path", "rule", F.col("listed").alias("verdict"), F.lit(None).cast("array<string>").alias("rule_tokens"))
    pages_unlisted = unlisted.select(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    others = join_groups(rows.where("listed is null"), judged, "place", pages_unlisted)
    return answers.unionByName(
        others.select("id", "host", "path", "rule", F.coalesce("mined_verdict", F.lit("allow")).alias("verdict"), "rule_tokens")
    ).withColumnRenamed("id", id_col)
