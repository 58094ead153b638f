"""The corpus operators applied to whole tables under ``<folder>/<table>.parquet``.

Every function takes (spark, folder) and derives compact digests (counts, checksums,
spans) from the operator's own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from . import (
    byte_bpe,
    chat,
    hard_negatives as negatives,
    language,
    nearest,
    ngram_join,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
    vector_join,
)
from .tokens import tokenizer_file

#: Ids that end a document in the written and in the packed corpus.
FILE_END_ID, PACKED_END_ID = 2, 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token blocks and list what the files hold per document."""
    path = scratch_path(spark, "token-blocks")
    docs = table(spark, folder, "documents")
    token_files.write_token_blocks(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=FILE_END_ID)
    read = token_files.read_token_blocks(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and give digests of both."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"), path)
    decoded = byte_bpe.decode_texts(encoded, path)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return decoded.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence of at most 2048 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=PACKED_END_ID).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Content counts, likelihood ratio against trusted text and verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source's prior."""
    docs = table(spark, folder, "documents")
    return language.identify_languages(
        docs, model=language.fit_text_model(docs), declared=F.col("lang"), host=F.col("source")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host's prior."""
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), "<[^>]*>", " ")
    pages = table(spark, folder, "pages").select("page_id", "url", language.markup_language(F.col("html")).alias("lang"), text.alias("text"))
    found = language.identify_languages(
        pages,
        model=language.fit_text_model(pages),
        declared=F.col("lang"),
        address=F.col("url"),
        host=F.try_parse_url("url", F.lit("HOST")),
        id_col="page_id",
    )
    return found.withColumnRenamed("doc_id", "page_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, digest of the patterns' spans, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}")
        for k, name in enumerate(secrets.KINDS[:3])
    ]
    base = secrets.span_text(F.filter(spans, lambda s: s["kind"] < 3))
    n_live = F.size(F.filter(spans, lambda s: s["live"])).cast("bigint")
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.span_text(spans).alias("spans"), n_live.alias("n_live")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return ngram_join.join_similar(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return vector_join.join_vectors(table(spark, folder, "embeddings"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best positives."""
    return negatives.mine_hard_negatives(vectors, anchors=F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    return nearest.search_vectors(table(spark, folder, "embeddings"), queries=F.col("vec_id") % 20 == 0)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read the result back, and give digests of turns and learned text."""
    read = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
