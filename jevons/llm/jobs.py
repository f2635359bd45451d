"""One job per operator over the text tables; each takes (spark, folder of Parquet tables).

Tokenizer files come from the folder named by ``tokenizers`` or, by default, the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jevons.llm import (
    byte_bpe,
    centroids,
    chat_format,
    infill,
    main_text,
    merkle,
    mixing,
    near_vectors,
    packing,
    quality,
    secret_scan,
    set_join,
    url_filter,
)
from jevons.llm.url_filter import Rule

RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
ADDRESS_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digest of the pattern matches, counts by kind and all spans of every document."""
    scanned = secret_scan.scan_secrets(table(spark, root, "documents"), tokenizer_file(RANKS, tokenizers))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *(count(k) for k in secret_scan.PATTERN_KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared four-word shingles."""
    return set_join.link_similar(table(spark, root, "documents"), width=4, percent=85)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Conversations formatted as training text and summed up as read back from it."""
    return chat_format.read_back(chat_format.format_turns(conversations))


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(table(spark, root, "documents"), tokenizer_file(RANKS, tokenizers))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file(TOKENIZER, tokenizers), 2048)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of equal label grouped by links of cosine 0.93 or more."""
    return near_vectors.link_vectors(table(spark, root, "embeddings"), 0.93)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels, by doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_AT).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's address, by rule or by the reputation of its host."""
    outcomes = table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_filter.judge_urls(table(spark, root, "pages"), outcomes, ADDRESS_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of (doc_id, text, edited, next) rows, and how alike each text is to the other two."""
    prints = texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                          merkle.fingerprint(F.col("text")).alias("fingerprint"),
                          merkle.fingerprint(F.col("edited")).alias("edited_fingerprint"),
                          merkle.fingerprint(F.col("next")).alias("next_fingerprint"))
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, root, "documents")
    mix = mixing.mix_sources(docs, mixing.repeated_weights(docs, (1, 2, 3)), most=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document as a fill-in-middle text and of the text restored from it."""
    cut = infill.fill_in_middle(table(spark, root, "documents"))
    digest = lambda text: F.sha2(text, 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                      digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of 64 components in eight clusters."""
    return centroids.cluster_vectors(table(spark, root, "embeddings"))
