"""Find secrets in texts and tell live ones from examples that everybody copies.

Three kinds of secrets are known by their form.  Besides, any long random
looking string is a candidate.  A candidate that one owner alone holds looks
live; one that turns up at many owners is a documentation example.  Candidates
are compared by hash, so no secret leaves the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialize

#: Kind, pattern, the group that holds the secret, and the shortest secret.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    # Found by frequency only: long strings that mix capitals, small letters and digits.
    "unique": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])"
               r"[A-Za-z0-9+/_-]{24,}+", 0, 24),
}
BASE = ("assign", "access", "hex")


def matches(text: Column, kind: str) -> Column:
    """Matches of one kind: an array of (``start``, ``kind_no``, ``end``, ``kind``, ``secret``).

    Positions are in code points, the end exclusive.  They follow from the
    lengths of the matches and of the text between them.
    """
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    item = "struct<start:int,kind_no:int,end:int,kind:string,secret:string>"
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("hit"), secrets.alias("secret"))

    def add(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("kind_no"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["secret"].alias("secret"))
        return F.struct(end.alias("at"), F.when(F.length(part["secret"]) >= least, F.concat(held["spans"], F.array(span)))
                        .otherwise(held["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, add)["spans"]).otherwise(F.array().cast(f"array<{item}>"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 repository: Column | None = None, owner: Column | None = None, copied: int = 2) -> DataFrame:
    """Secrets of every whole text, with the verdict that their frequency gives.

    Returns ``doc_id``, ``base`` (spans of the known forms), ``spans`` (these and
    the long random strings that only one owner holds), each sorted by start,
    and ``n_live`` and ``n_examples``: spans whose secret one owner alone holds,
    and spans whose secret is found at ``copied`` or more owners.

    A null text has no secrets.  Candidates without an owner count as one owner's.
    Rows that repeat an id give a row each.  Other columns are not read.
    """
    owner = F.col("source") if owner is None else owner
    repository = owner if repository is None else repository
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), owner.alias("owner"), repository.alias("repository"),
                        *(matches(text, k).alias(k) for k in KINDS))

    def hashed(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"),
                        s["kind"].alias("kind"), F.sha2(s["secret"], 256).alias("secret"))

    found = materialize(found.select(
        "doc_id", "owner", "repository",
        F.transform(F.array_sort(F.concat(*KINDS)), hashed).alias("all"))
        .withColumn("row", F.monotonically_increasing_id()))
    each = found.where(F.size("all") > 0).select(
        "row", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"),
        F.explode("all").alias("span"))
    places = (each.select(F.col("span.secret").alias("secret"), "owner", "repository").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.withColumn("secret", F.col("span.secret")).join(places, "secret")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind_no").alias("kind_no"),
                  F.col("span.end").alias("end"), F.col("span.kind").alias("kind"), "owners", "repositories")))
                  .alias("judged")))
    known = F.col("judged")
    none = F.array().cast(
        "array<struct<start:int,kind_no:int,end:int,kind:string,owners:bigint,repositories:bigint>>")
    spans = F.filter(known, lambda s: s["kind"].isin(*BASE) | (s["owners"] < copied))
    return (found.join(judged, "row", "left").select(
        "doc_id",
        F.coalesce(F.filter(known, lambda s: s["kind"].isin(*BASE)), none).alias("base"),
        F.coalesce(spans, none).alias("spans"),
        F.coalesce(F.size(F.filter(known, lambda s: s["owners"] < copied)), F.lit(0)).alias("n_live"),
        F.coalesce(F.size(F.filter(known, lambda s: s["owners"] >= copied)), F.lit(0)).alias("n_examples")))
