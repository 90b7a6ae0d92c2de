"""Queries that run each operator on its full input table, as functions of `(spark, data_root)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import bpe, chat, warc
from creditloom.llm.contamination import find_contamination
from creditloom.llm.divergence import audit_sources
from creditloom.llm.language import fit_language_model, identify_language
from creditloom.llm.main_text import extract_main_text
from creditloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from creditloom.llm.neighbours import find_nearest_neighbours
from creditloom.llm.staging import stored
from creditloom.llm.token_counts import TokenCounter, count_tokens
from creditloom.llm.toxicity import fit_toxicity_model, score_toxicity
from creditloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from creditloom.llm.vector_codes import compress
from creditloom.sources.files import temporary_folder
from creditloom.sources.tables import read_table

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Context window of the model to be trained, in tokens.
CONTEXT_TOKENS = 1024


def archive_and_read_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Write all pages to WARC archives, normalise the archives, and read each page's record back via the index."""
    with temporary_folder(spark, "archives") as folder:
        warc.write_archives(read_table(spark, data_root, "pages"), f"{folder}/whole")
        archives = warc.normalise_archives(
            spark, f"{folder}/whole", f"{folder}/seekable"
        )
        if corrupt_archive := archives.where(F.col("error").isNotNull()).first():
            raise OSError(
                f"{corrupt_archive.source} is damaged {corrupt_archive.error}"
            )
        return warc.resolve_revisits(
            warc.read_records(warc.read_index(spark, f"{folder}/seekable"))
        )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows, and report the turns and targets read back from the windows."""
    return chat.compute_conversation_digests(
        chat.format_conversations(turns, bpe.ByteBpe.from_file())
    )


def extract_page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read_table(spark, data_root, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def cluster_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% similarity, and flag the one to keep per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_root, "documents"), SimilarityConfig(percent=85)
    )


def compute_token_digests(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_root, "documents"),
        bpe.ByteBpe.from_file(),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and flagged `held_out`."""
    docs = read_table(spark, data_root, "documents")
    held_out = _is_in_fold(2, folds=4)
    predicted = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_share",
    )


def score_document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Score each document's toxicity. A fifth are flagged `held_out` and their labels excluded from training."""
    docs = read_table(spark, data_root, "documents")
    held_out = _is_in_fold(0, folds=5)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_root, "labels").where(~held_out)
        ),
    )
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def find_similar_vectors(spark: SparkSession, data_root: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_root, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def find_benchmark_leaks(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of matched items, and matching spans."""
    contamination = find_contamination(
        read_table(spark, data_root, "documents"),
        read_table(spark, data_root, "benchmark"),
    )
    n_items = F.size(F.array_distinct("matches.item_id")).cast("bigint")
    return contamination.select(
        "doc_id", "contaminated", n_items.alias("n_items"), "matches"
    )


def classify_page_urls(spark: SparkSession, data_root: str) -> DataFrame:
    """Allow or block each page by `SITE_RULES`, falling back to a keyword blocklist for hosts."""
    classified = classify_urls(read_table(spark, data_root, "pages"), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


def compute_document_sizes(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_root, "documents"),
        TokenCounter.of(bpe.ByteBpe.from_file()),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def compute_source_divergence(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each source's term divergence from other sources in its language, and its 50 most distinctive terms."""
    return audit_sources(read_table(spark, data_root, "documents"))


def compress_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Quantise each embedding to a 16-byte code, and add its error, its label's total error, and the codebook digest."""
    encoded, codebooks = compress(
        read_table(spark, data_root, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    label_errors = stored(
        encoded.groupBy(F.col("label").alias("group")).agg(
            F.try_sum("error").alias("label_error")
        )
    )
    return encoded.join(label_errors, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
