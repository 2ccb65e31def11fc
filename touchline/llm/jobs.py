"""Jobs of ``(spark, root)`` that apply the text operators to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, language, licenses, lines, passages, simhash, topk, toxicity, warc, whitening
from touchline.session import work_dir
from touchline.sources.tables import read_table

#: What the labels table judges, in the order in which the chain predicts it.
CATEGORIES = ("low_quality", "toxic")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte-level vocabulary in the tokenizer folder."""
    return bpe.load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.identify_language("text", model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_chain(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.ToxicityChain:
    """The chain over ``CATEGORIES``, trained on those of ``docs`` that have labels."""
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train_toxicity(docs, labels, CATEGORIES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of low quality and of toxicity for every document, and the verdict."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    chain = toxicity_chain(docs, spark, root)
    return docs.select("doc_id", toxicity.toxicity("text", chain).alias("p")).select(
        "doc_id", F.col("p.low_quality").alias("p_low_quality"), F.col("p.toxic").alias("p_toxic"),
        (F.col("p.toxic") >= 0.5).alias("toxic"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words that also stand in benchmark items, ten in a row."""
    found = decontamination.benchmark_hits(read_table(spark, root, "documents").select("doc_id", "text"),
                                           read_table(spark, root, "benchmark"))
    items = decontamination.hit_items()
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("licenses", lambda x: x["exact"])

    def names(of: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{of}.label"))), ",")

    return found.withColumn("base", exact).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first").cast("bigint").alias("first_word"),
        F.array_max("base.first").cast("bigint").alias("last_word"),
        names("base").alias("base_labels"), names("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that occur in an earlier place, exactly or nearly."""
    return lines.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.group_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the decoded text."""
    ranks = tokenizer_ranks()
    return encoded_digests(read_table(spark, root, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids")),
                           ranks)


def encoded_digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` in place of the column ``ids``."""
    return encoded.withColumn("decoded", bpe.decode("ids", ranks)).select(
        *[c for c in encoded.columns if c != "ids"], bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", topk.whole_components("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    left = passages.drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"), length=50)
    return left.select("doc_id", "n_bytes", passages.removed_bytes().alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the 16 directions of greatest variance, scaled to unit variance."""
    # Whole numbers make sums exact; the offset keeps them positive and cancels out.
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    vectors = read_table(spark, root, "embeddings").where(whitening.usable("embedding")).select("vec_id", whole.alias("vector"))
    return whitening.whiten(vectors, components=16)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and list the records as read back from the archives."""
    folder = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
