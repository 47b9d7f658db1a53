"""Finding credentials in texts, and telling leaked ones from examples that everybody copies.

A pattern cannot tell the key of a tutorial from a live one, but the corpus can: the tutorial's key
turns up with many owners, a live one with the owner who leaked it. So the hashes of all candidates are
counted over the distinct repositories and owners that they occur in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.stored import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind: pattern, the group that holds the credential, its least length.
# Runs of one character class can be asked for at full length at once; a shorter run has no longer one inside.
KINDS = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
LIVE = "live"


def _matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """All matches in order, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # The text after the last match comes last, beside nulls.
    together = F.filter(F.arrays_zip(found, values, F.split(text, pattern, -1)), lambda m: m["0"].isNotNull())
    rows = F.transform(together, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("n"), F.length(m["2"]).alias("gap"), F.length(m["0"]).alias("size"),
        F.length(m["1"]).alias("value_size"), F.sha2(m["1"], 256).alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), rows)


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", examples_from: int = 3) -> DataFrame:
    """Find credentials in the whole ``text`` of each row of ``docs``.

    Returns one row per row of ``docs``: doc_id and ``secrets``, an array of structs ordered by start
    and kind: start, end (code points, end exclusive), kind (assign, access, hex or live),
    repositories and owners (in how many the credential occurs). A credential with fewer than
    ``examples_from`` owners looks live and gets a second entry of kind live, which spans the
    credential alone; one with more is a copied example.

    A null text is empty. Null owners count as one owner, null repositories as one repository.
    Repeated rows give repeated results and count once. An empty table gives an empty result. No
    credential is stored or returned, only its hash is stored on the way.
    """
    text = F.coalesce("text", F.lit(""))
    hits = F.concat(*[F.coalesce(_matches(text, i, pattern, group), F.array())
                      for i, (pattern, group, _) in enumerate(KINDS.values())])
    rows = stored(docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                              F.md5(text).alias("text_key"), hits.alias("hits")), "secret-candidates")
    long_enough = F.col("hit.value_size") >= F.array(*[F.lit(least) for *_, least in KINDS.values()])[F.col("hit.kind")]

    with_hits = rows.where(F.size("hits") > 0)
    owners = stored(with_hits.select("repository", "owner", F.explode("hits").alias("hit")).where(long_enough)
                    .select("hit.value", "owner", "repository").distinct()
                    .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
                    .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")),
                    "secret-owners")

    so_far = Window.partitionBy("text_key", "hit.kind").orderBy("hit.n")
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(so_far)
    spans = (with_hits.select("text_key", "hits").dropDuplicates(["text_key"])
             .select("text_key", F.explode("hits").alias("hit")).withColumn("end", end).where(long_enough)
             .select("text_key", "end", "hit.kind", "hit.size", "hit.value_size", "hit.value"))
    kinds = F.array(*map(F.lit, [*KINDS, LIVE]))

    def entry(size: str, kind: Column) -> Column:
        return F.struct((F.col("end") - F.col(size)).alias("start"), kind.alias("order"), "end", "repositories", "owners")

    live = F.when(F.col("owners") < examples_from, F.array(entry("value_size", F.lit(len(KINDS)))))
    secrets = (stored(spans, "secret-spans").join(owners, "value")
               .select("text_key", F.explode(F.concat(F.array(entry("size", F.col("kind"))), F.coalesce(live, F.array()))).alias("secret"))
               .groupBy("text_key").agg(F.sort_array(F.collect_list("secret")).alias("secrets")))
    named = F.transform("secrets", lambda s: F.struct(s["start"], s["end"], kinds[s["order"]].alias("kind"), s["repositories"], s["owners"]))
    return (rows.select("doc_id", "text_key").join(stored(secrets, "text-secrets"), "text_key", "left")
            .select("doc_id", F.coalesce(named, F.array()).alias("secrets")))
