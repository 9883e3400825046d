"""Credentials in texts, judged by who else has them.

A key that stands in the files of many owners is a copied example; one that a
single owner has, and that looks random, may be live.  Candidates are found by
patterns, hashed, and counted over the whole corpus by distinct repository and
owner.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.spans import SPANS
from starmart.operators.hot_keys import join_groups
from starmart.session import checkpoint_root

# Pattern of each kind, the group that holds the value, and the least length of the value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),  # shorter runs would fail the length anyway
}
KINDS = (*PATTERNS, "live")

# A value with at least this many different characters looks random.
RANDOM_CHARACTERS = 8
# A value that this many owners have is an example.
EXAMPLE_OWNERS = 3

# Sorted, these structs are in the order in which spans are listed.
CANDIDATES = "array<struct<start:int,order:int,end:int,value:string>>"


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind with their positions.

    ``\\G`` ties each match to the end of the one before, and the text between
    the two is captured as well: its length gives the position.
    """
    pattern, least = PATTERNS[kind]
    tied = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, tied, F.lit(1)), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, tied, F.lit(2)), F.length).alias("length"),
        F.regexp_extract_all(text, tied, F.lit(3)).alias("value"),
    )
    placed = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(CANDIDATES).alias("found")),
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + m["length"]).alias("at"),
            F.when(F.length(m["value"]) < least, done["found"]).otherwise(
                F.array_append(
                    done["found"],
                    F.struct(
                        (done["at"] + m["gap"]).alias("start"),
                        F.lit(KINDS.index(kind)).alias("order"),
                        (done["at"] + m["gap"] + m["length"]).alias("end"),
                        m["value"].alias("value"),
                    ),
                )
            ).alias("found"),
        ),
        lambda done: done["found"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(CANDIDATES))


def scan_secrets(docs: DataFrame, text: str = "text", id_col: str = "doc_id", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per input row: the id, ``spans``, ``n_live``, ``n_example`` and ``live_repositories``.

    ``spans`` holds the pattern matches and, for each value that one owner
    alone has and that looks random, a span ``live`` over the same characters.
    ``n_example`` counts values that at least three owners have.
    ``live_repositories`` is the largest number of repositories that one of the
    live values stands in: an owner's own example may stand in many.  NULL texts
    have no spans; rows without an owner count as one owner.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[_matches(whole, kind) for kind in PATTERNS])
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.monotonically_increasing_id().alias("row"),
        F.transform(
            found,
            lambda c: c.withField("random", F.size(F.array_distinct(F.split(c["value"], ""))) >= RANDOM_CHARACTERS)
            .withField("value", F.sha2(c["value"], 256)),
        ).alias("found"),
    ).checkpoint()

    candidates = rows.select("row", "repository", "owner", F.inline("found"))
    # In steps, so that copies of one value meet before they are shuffled together.
    owners = (
        candidates.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.sum("copies").alias("copies"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("copies").alias("n"))
    )
    live = F.col("random") & (F.col("owners") == 1)
    example = F.col("owners") >= EXAMPLE_OWNERS
    judged = (
        join_groups(candidates, owners, "value", rows.select(F.coalesce(F.sum(F.size("found")), F.lit(0))).first()[0], width=80)
        .where(live | example)
        .groupBy("row")
        .agg(
            F.collect_set(F.when(live, F.struct("start", F.lit(KINDS.index("live")).alias("order"), "end"))).alias("live"),
            F.count_if(example).alias("n_example"),
            F.max(F.when(live, F.col("repositories"))).alias("live_repositories"),
        )
    )
    plain = F.transform("found", lambda c: F.struct(c["start"], c["order"], c["end"]))
    spans = F.array_sort(F.concat(plain, F.coalesce("live", F.array().cast("array<struct<start:int,order:int,end:int>>"))))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform(spans, lambda s: F.struct(kinds[s["order"]].alias("kind"), s["start"], s["end"])).cast(SPANS).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("bigint").alias("n_live"),
        F.coalesce("n_example", F.lit(0)).cast("bigint").alias("n_example"),
        F.coalesce("live_repositories", F.lit(0)).cast("bigint").alias("live_repositories"),
    )
