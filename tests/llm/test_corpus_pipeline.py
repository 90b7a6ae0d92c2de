import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.llm.staging import stored
from creditloom.session import get_shared_dir
from creditloom.sources.tables import read_table, write_table

CONFLICTING_COLUMNS = [
    "toxicity",
    "lang_pred",
    "row",
    "matches",
    "contaminated",
    "kept",
    "decoded",
    "a.b",
]


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_drops_its_injected_documents_and_keeps_clean_ones(
    spark, medium_root
):
    docs = read_table(spark, medium_root, "documents")
    labels = read_table(spark, medium_root, "labels")
    clean_docs = docs.join(labels.where("toxic = 0"), "doc_id", "left_semi").where(
        "n_chars BETWEEN 2000 AND 3000"
    )
    first_text, second_text = (row.text for row in clean_docs.sort("doc_id").take(2))
    item = read_table(spark, medium_root, "benchmark").first().text
    # Synthetic documents, keyed by the stage that should drop them.
    injected = {
        "toxicity": [(5001, "you stupid idiot, you worthless clown")],
        "language_id": [
            (5002, None),
            (5003, ""),
            (5004, "12 34 ###"),
            (5008, "это совсем другой язык " * 9),
        ],
        "near_dedup": [(5005, first_text), (5006, f"{first_text} and so on")],
        "decontamination": [
            (5007, f"{second_text[:400]} {item.upper()} {first_text[:400]}")
        ],
    }
    rows = [
        (*row, None, None, None)
        for stage_rows in injected.values()
        for row in stage_rows
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema)).union(
        docs.where("doc_id = 17")
    )
    docs = stored(docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS}))

    expected_dtypes, dropped = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = ids(docs)
        docs = stored(stage(spark, docs, medium_root))
        dropped[name] = input_ids - ids(docs)
        assert (
            docs.dtypes == expected_dtypes
            and {doc_id for doc_id in dropped[name] if doc_id > 5000}
            == dict(injected[name]).keys()
        )
    assert not dropped["toxicity"] & ids(labels.where("toxic = 0"))
    assert len(dropped["language_id"]) <= len(injected["language_id"]) + 2
    assert len(dropped["toxicity"] & ids(labels.where("toxic = 1"))) >= 48

    tokens = corpus_pipeline.tokenise(spark, docs, medium_root).toPandas()
    assert sorted(tokens["doc_id"]) == sorted(ids(docs)) and len(tokens) > 750
    assert tokens["round_trips"].all() and (tokens["n_tokens"] > 0).all()
    assert all((tokens[name] == name).all() for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(("kept", "expected"), [("false", 0), ("doc_id = 3", 1)])
def test_run_handles_missing_documents_or_labels(
    spark, small_root, tmp_path, kept, expected
):
    docs = (
        read_table(spark, small_root, "documents")
        .where(kept)
        .withColumn("lang", F.lit(None).cast("string"))
    )
    write_table(docs, str(tmp_path), "documents")
    for name in ("labels", "benchmark"):
        write_table(read_table(spark, small_root, name).limit(0), str(tmp_path), name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_duplicate_and_very_long_rows_with_constant_column(
    spark, small_root, name, stage
):
    # Synthetic texts; the long ones differ only in their second halves.
    prefix = "some plain words " * 20_000
    rows = [(-1, "some words", "en")] * 2 + [
        (-2, prefix + prefix, "en"),
        (-3, prefix + "all others " * 30_000, "en"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    ).withColumn("extra", F.lit(1))
    output_rows = stage(spark, docs, small_root).select("doc_id", "extra").collect()
    assert sorted(map(tuple, output_rows)) == [
        (-3, 1),
        (-2, 1),
        *[(-1, 1)] * (1 if name == "near_dedup" else 2),
    ]


def test_run_retains_only_current_stage_input_and_output(
    spark, small_root, monkeypatch
):
    snapshots = []

    def list_staging_dirs():
        return sorted(
            path.name.partition("-")[0]
            for path in Path(get_shared_dir(spark)).glob("step*")
        )

    def stage(spark, docs, data_root):
        snapshots.append(list_staging_dirs())
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"step{index}", stage) for index in range(4)]
    )
    assert (
        corpus_pipeline.run(spark, small_root).count() == 200
        and not list_staging_dirs()
    )
    assert snapshots == [[], ["step0"], ["step1"], ["step2"]]


def test_score_at_threshold_counts_as_toxic_and_as_known_language(
    spark, small_root, monkeypatch
):
    def make_boundary_docs(threshold):
        """Create synthetic documents whose texts are scores just below, at and just above `threshold`."""
        scores = math.nextafter(threshold, 0), threshold, math.nextafter(threshold, 1)
        return spark.createDataFrame(
            list(enumerate(map(repr, scores), -1)), "doc_id bigint, text string"
        )

    def fake_score(docs, _):
        return docs.selectExpr(
            "*",
            "double(text) AS toxicity",
            "double(text) AS lang_score",
            "'en' AS lang_pred",
        )

    for fit_name, score_name in (
        ("fit_toxicity_model", "score_toxicity"),
        ("fit_language_model", "identify_language"),
    ):
        monkeypatch.setattr(
            corpus_pipeline, fit_name, lambda *_: SimpleNamespace(languages=["en"])
        )
        monkeypatch.setattr(corpus_pipeline, score_name, fake_score)
    toxicity_docs = make_boundary_docs(corpus_pipeline.MAX_TOXICITY)
    language_docs = make_boundary_docs(corpus_pipeline.MIN_LANGUAGE_SCORE)
    assert ids(corpus_pipeline.drop_toxic(spark, toxicity_docs, small_root)) == {-1}
    assert ids(
        corpus_pipeline.drop_unknown_languages(spark, language_docs, small_root)
    ) == {0, 1}
