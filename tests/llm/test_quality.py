import pytest
from pyspark.sql.functions import col, expr

from adloom.llm.quality import (
    QualityModel,
    TrainingConfig,
    filter_by_quality,
    train_classifier,
)
from adloom.llm.queries import quality_scores, read_corpus_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_data_dir, values

FAST_TRAINING = TrainingConfig(min_steps=1500)


def make_corrupted_text(seed, num_words=120):
    """Generate deliberately corrupted synthetic text."""
    text = prose(seed, num_words)
    return text.replace(" ", " | ") if seed % 2 else text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, prose(n) if n % 3 else make_corrupted_text(n)) for n in range(90)
    ] + [(90, None), (None, "x")]
    label_rows = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (90, 1),
        (None, 0),
        (1, None),
        (2, 7),
        (500, 0),
    ]
    return train_classifier(
        documents(spark, doc_rows * 2), labels(spark, label_rows * 2), FAST_TRAINING
    )


def test_predicts_held_out_labels_with_high_recall(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    recall_df = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
    )
    (_, low_quality_recall), (_, high_quality_recall) = values(recall_df)
    assert low_quality_recall > 0.95
    assert high_quality_recall > 0.99


def test_filters_unseen_corrupted_text_even_with_clean_prefix(spark, model):
    texts = [
        prose(200),
        make_corrupted_text(201),
        make_corrupted_text(202),
        f"{prose(203, 800)} {make_corrupted_text(204, 200_000)}",
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, prose(205, 200_000))]
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "score") == [
        (None, "extra"),
        (0, "extra"),
        (0, "extra"),
    ]


def test_scores_every_text_and_treats_null_as_empty(spark, model):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores = dict(docs.select("text", model.score(col("text"))).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]


def test_save_and_load_preserve_model_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    docs = documents(spark, enumerate([prose(1), make_corrupted_text(1), None]))
    scores_df = docs.select(model.score(col("text")), loaded_model.score(col("text")))
    assert all(before == after for before, after in scores_df.collect())


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(QualityModel, "fit", lambda texts, targets, config: texts)
    docs = documents(
        spark, [(0, "x" * 999), *((n, "0123456789") for n in range(1, 50))]
    )
    labels_df = labels(spark, ((n, 1) for n in range(50)))
    assert len(train_classifier(docs, labels_df, TrainingConfig(max_documents=7))) == 7
    assert (
        train_classifier(docs, labels_df, TrainingConfig(max_bytes=35))
        == ["0123456789"] * 3
    )


def test_untrained_model_keeps_all_rows_and_handles_empty_input(spark):
    untrained_model = train_classifier(documents(spark, []), labels(spark, []))
    assert (
        filter_by_quality(
            documents(spark, [(1, make_corrupted_text(1))]), untrained_model
        ).count()
        == 1
    )
    assert filter_by_quality(documents(spark, []), untrained_model).collect() == []
