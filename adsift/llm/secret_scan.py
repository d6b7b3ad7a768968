"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidate credentials in whole texts.  Each candidate's SHA-256
is then counted over the corpus by distinct repositories and distinct owners.
A value that many owners or very many repositories hold is a copied example or
placeholder; one that few hold looks like a live credential.

The three base kinds (``assign``, ``access``, ``hex``) are always reported.
Candidates of the ``token`` kind (known token formats and long mixed strings)
are reported only when their ownership says that they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of

# Kinds in report order: pattern, the group that holds the secret, its least length.
# Runs of one character class need no retries, so their least length is in the pattern.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "token": (
        r"(?<![A-Za-z0-9_-])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"
        r"|(?=[a-z_-]*+[A-Z0-9])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{24,}+)",
        0,
        16,
    ),
}
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """An array with each match of a kind, and the text before it, in order."""
    pattern, group, _ = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # Splitting at the matches gives the texts between them, one more than there are matches.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    zipped = F.arrays_zip(gaps.alias("gap"), found.alias("found"), secrets.alias("secret"))
    parts = F.transform(
        zipped,
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"), m["secret"].alias("secret")
        ),
    )
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), parts.alias("parts")))


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All candidate spans: ``id, row, kind, start, end, secret``; a row without kind for texts that have none.

    ``id`` numbers the input's rows.  Positions count code points, and ``end``
    is exclusive.  Matches of one kind don't overlap, those of different kinds can.
    """
    rest = [c for c in docs.columns if c != text_col]
    text = text_of(F.col("row")[text_col])
    rows = packed(docs).select(
        F.monotonically_increasing_id().alias("id"),
        F.struct(*[F.col("row")[c].alias(c) for c in rest]).alias("row"),
        F.array_compact(F.array(*[_matches(text, kind) for kind in PATTERNS])).alias("kinds"),
    )
    rows = rows.select("id", "row", F.explode_outer("kinds").alias("k"))
    rows = rows.select("id", "row", "k.kind", F.posexplode_outer("k.parts").alias("place", "part"))
    so_far = Window.partitionBy("id", "kind").orderBy("place")
    end = F.sum(F.col("part.gap") + F.col("part.length")).over(so_far)
    spans = rows.select("id", "row", "kind", (end - F.col("part.length")).alias("start"), end.alias("end"), "part.secret")
    long_enough = F.lit(False)
    for kind, (_, _, least) in PATTERNS.items():
        long_enough = long_enough | ((F.col("kind") == kind) & (F.length("secret") >= least))
    # A text whose matches are all too short still needs a row.
    return spans.select(
        "id", "row", *[F.when(long_enough, F.col(c)).alias(c) for c in ("kind", "start", "end", "secret")]
    )


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """``secret_hash, repositories, owners``: how widely each candidate value is held."""
    return (
        found.where("secret_hash IS NOT NULL")
        .groupBy("secret_hash")
        .agg(
            F.count_distinct(F.col("row")[repository]).alias("repositories"),
            F.count_distinct(F.col("row")[owner]).alias("owners"),
        )
    )


def scan(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    text_col: str = "text",
    copied_owners: int = 3,
    copied_repositories: int = 50,
) -> DataFrame:
    """Scan every text and judge each candidate by who else holds it.

    Returns one row per input row: ``row`` (its other columns) and ``spans``,
    an array of ``start, kind_order, kind, end, secret_hash, repositories,
    owners, live`` by start, then kind.  ``live`` is true for values that fewer
    than ``copied_owners`` owners and ``copied_repositories`` repositories hold.  NULL and empty texts have no spans.  NULL
    repositories and owners are not counted.
    """
    found = candidates(docs, text_col)
    found = stored(found.withColumn("secret_hash", F.sha2("secret", 256)).drop("secret"), "secret-candidates")
    counts = ownership(found, repository, owner)
    with_value = found.where("secret_hash IS NOT NULL").join(counts, "secret_hash")
    order = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind"))
    span = F.struct(
        "start", order.alias("kind_order"), "kind", "end", "secret_hash", "repositories", "owners",
        ((F.col("owners") < copied_owners) & (F.col("repositories") < copied_repositories)).alias("live"),
    )
    judged = with_value.select("id", "row", span.alias("span"))
    without = found.where("secret_hash IS NULL").select("id", "row", F.lit(None).cast(judged.schema["span"].dataType).alias("span"))
    per_text = judged.unionByName(without).groupBy("id").agg(
        F.first("row").alias("row"), F.array_sort(F.collect_list("span")).alias("spans")
    )
    return per_text.select("row", "spans")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, judged by how many sources hold the same value.

    One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (digest of the base spans), ``spans`` (base spans and
    live-looking tokens as ``kind:start:end``), ``n_live`` and ``n_copied``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    reported = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) | s["live"])

    def count(test):
        return F.size(F.filter(reported, test)).cast("long")

    def of_kind(kind):
        return count(lambda s: s["kind"] == kind)

    return scan(docs).select(
        "row.doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(reported).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
