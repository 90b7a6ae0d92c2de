"""Filter raw documents by toxicity, language, duplication and benchmark contamination, then tokenise them.

Each stage takes `(spark, docs, data_root)` and processes the full output of the previous stage. Every stage
returns an empty table for empty input, passes extra columns through unchanged regardless of their names, and
processes texts of any length without truncation.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import bpe
from creditloom.llm.contamination import find_contamination
from creditloom.llm.language import UNDETERMINED, fit_language_model, identify_language
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.staging import stored
from creditloom.llm.toxicity import fit_toxicity_model, score_toxicity
from creditloom.sources.files import temporary_folder
from creditloom.sources.tables import read_table

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents that score at or above `MAX_TOXICITY` on a classifier trained on `labels`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity_model(docs, read_table(spark, data_root, "labels"))
    return _filter_documents(
        docs,
        lambda texts: score_toxicity(texts, model),
        F.col("toxicity") < MAX_TOXICITY,
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_root: str
) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or match no corpus language.

    The `lang` label may be null or wrong. If no document has one, no model can be trained and all are kept.
    A score equal to the threshold is kept, even if languages tie. Duplicate rows are all kept or all dropped.
    """
    model = fit_language_model(docs)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return (
        _filter_documents(docs, lambda texts: identify_language(texts, model), is_known)
        if model.languages
        else docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster; the similarity threshold is inclusive.

    Texts without words and rows without an id are kept. Duplicate rows with an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_root: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` passage within the maximum edit distance (inclusive).

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, data_root, "benchmark")
    return _filter_documents(
        docs, lambda texts: find_contamination(texts, benchmark), ~F.col("contaminated")
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`, which checks that decoding restores the text.

    Null and empty texts have no tokens, equal-rank merges are applied left to right, and duplicate rows are
    preserved. Existing columns with any of the three output names are overwritten.
    """
    encoded = bpe.encode(
        _pack_metadata_columns(docs), bpe.ByteBpe.from_file(), round_trip=True
    )
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    metadata_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("text", *token_columns)
    ]
    return encoded.select(
        *metadata_columns,
        *(column.alias(name) for name, column in token_columns.items()),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table under `sf_dir`.

    Each stage's output is materialized in shared storage and deleted as soon as the next one is written.
    """
    docs, (*filter_stages, (_, last_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = stored(
                    stage(spark, docs, sf_dir),
                    cleanup_stack.enter_context(temporary_folder(spark, name)),
                )
        return stored(last_stage(spark, docs, sf_dir))


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a `row` struct so that operator outputs cannot overwrite them."""
    metadata_columns = (
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    )
    return docs.select("text", F.struct(*metadata_columns).alias("row"))


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    filtered_df = annotate(_pack_metadata_columns(docs)).where(condition)
    return filtered_df.select(
        *(
            name if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )
