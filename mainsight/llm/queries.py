"""Predefined corpus queries. Each takes a Spark session and the directory of the input tables.

Vocabularies are read from `TOKENIZER_DIR`. Queries that write files use a new directory under
`spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mainsight.llm import (
    bpe,
    language,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from mainsight.llm.corpus import Corpus
from mainsight.llm.minhash import MinHash
from mainsight.llm.near_duplicates import near_duplicates
from mainsight.llm.vocabulary import vocabulary_path
from mainsight.llm.warc import WarcArchive
from mainsight.sources.workspace import make_unique_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# Selects the 20% of documents whose toxicity labels are held out of training to measure accuracy.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        Corpus(spark, sf_dir).documents, vocabulary_path(BYTE_VOCABULARY)
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each row has a `page_id` or a `doc_id`."""
    corpus = Corpus(spark, sf_dir)
    features = language.extract_page_features(corpus.pages).unionByName(
        language.extract_document_features(corpus.documents), allowMissingColumns=True
    )
    model = language.fit_text_model(corpus.documents)
    return language.identify_languages(features, ["doc_id", "page_id"], model)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, and which rule, if any, rejects it."""
    corpus = Corpus(spark, sf_dir)
    rules = quality.learn_quality_rules(corpus.documents, corpus.labels)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified = quality.with_quality(corpus.documents, rules)
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write eight shards clustered by language, source and length, and return the assignments."""
    docs = Corpus(spark, sf_dir).documents
    output_dir = make_unique_path(spark, "shards")
    return sharding.write_shards(
        docs, output_dir, SHARD_DIMENSIONS, N_SHARDS, "rows"
    ).select(
        "doc_id",
        sharding.text_size().alias("size"),
        expr("crc32(nvl(text, '')) AS text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits a 4,096-token context window."""
    docs = Corpus(spark, sf_dir).documents
    return token_counts.with_prefix_counts(
        docs, vocabulary_path(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 85%."""
    return near_duplicates(
        Corpus(spark, sf_dir).documents, MinHash(shingle_words=3, percent=85)
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read each one back through the URL index."""
    pages = Corpus(spark, sf_dir).pages
    archive = WarcArchive(spark, make_unique_path(spark, "archive"))
    archive.write(pages)
    return archive.read(pages).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    docs = Corpus(spark, sf_dir).documents
    return packing.pack_documents(
        docs, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT_ID
    ).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    corpus = Corpus(spark, sf_dir)
    model = toxicity.fit_toxicity(
        corpus.documents, corpus.labels.where(f"NOT {HOLDOUT_PREDICATE}")
    )
    scored = toxicity.with_toxicity(corpus.documents, model)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )
