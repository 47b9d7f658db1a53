"""The corpus operators applied to a folder of tables: documents, pages, labels and benchmark.

Each job takes (spark, data_dir), runs over the whole of its table and returns its result lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.llm.decontamination import find_copies
from candlewick.llm.mixing import plan_mix
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.personal_data import KINDS, examples, find_personal_data, train
from candlewick.llm.phrases import find_phrases
from candlewick.llm.repeats import remove_repeats
from candlewick.llm.secret_scan import LIVE, scan_secrets
from candlewick.llm.shards import even_tree, place_rows, shard_of, with_new_region
from candlewick.llm.token_files import read_token_files, write_token_files
from candlewick.llm.toxicity import Link, score_toxicity, train_chain
from candlewick.llm.url_filter import JUNK_HOST_WORDS, address_rule, host_word_rule, judge_urls
from candlewick.plans.workspace import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return (remove_repeats(_table(spark, data_dir, "documents"), length=200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


URL_RULES = [
    address_rule("allow", "org/"),
    address_rule("block", "example.org/es/"),
    address_rule("block", "example.org/en/1"),
    address_rule("allow", "com/fr/"),
    address_rule("block", "com/de/"),
    *map(host_word_rule, JUNK_HOST_WORDS),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the allow and block list lets each page's URL through, and by which rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that has one and a half times the corpus's words."""
    return (plan_mix(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
            .select("doc_id", "mix.size", "mix.source_size", "mix.target",
                    (F.col("mix.size") * F.col("mix.copies")).alias("taken")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document among eight shards, and its shard if a ninth is added."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    tree = even_tree(regions=2, racks=2, shards=2)
    sizes = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return place_rows(sizes, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "place.shard", "place.slot",
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live or are copied examples."""
    def listed(keep) -> Column:
        return F.array_join(F.transform(F.filter("secrets", keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(lambda s: s["kind"] != LIVE), 256).alias("base_sha256"),
        listed(lambda s: F.lit(True)).alias("spans"), count(LIVE).alias("n_live"),
        F.array_max(F.transform("secrets", lambda s: s["owners"])).alias("most_owners"))


TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and tell from these where each document
    lies and what it holds. The tokenizer comes from the folder that TOKENIZER_DIR names."""
    parts = write_token_files(_table(spark, data_dir, "documents"), new_run_dir(spark, "token-files"),
                              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_files(parts).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, exactly or edited, and the passage that does."""
    return (find_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
            .select("doc_id", "item_id", "similarity", "passage"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal and nearly equal texts that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), similarity=0.8).select("doc_id", "class_id", "class_size")


# The chain goes from how careless a text is to how toxic it is.
TOXICITY_CHAIN = ("junk", "toxic")


def toxicity_models(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[Link]:
    """The chain trained on those of ``docs`` that have labels."""
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return train_chain(docs.select("doc_id", "text").join(labels, "doc_id"), TOXICITY_CHAIN)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_models(spark, docs, data_dir)).select("doc_id", "scores.p_junk", "scores.p_toxic", "scores.toxic")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, by fixed patterns and by a model of what such data looks like."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        order = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("order"), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.patterned", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = _table(spark, data_dir, "documents").select("doc_id", find_personal_data(F.col("text"), train(examples())).alias("found"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("found.patterned")), 256).alias("base_sha256"),
                        listed(F.concat("found.patterned", "found.inferred")).alias("spans"))


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return find_phrases(_table(spark, data_dir, "documents"), most=2000)
