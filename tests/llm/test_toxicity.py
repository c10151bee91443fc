import random

import pytest
from pyspark.sql import functions as F

from meterfold.llm import queries
from meterfold.llm.factorization import TrainingConfig
from meterfold.llm.toxicity import (
    SamplingConfig,
    ToxicityModel,
    drop_toxic,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# The insults, group names and texts containing them are synthetic test data.
INSULT = "blorf"
OTHER_INSULT = "snarg"
GROUP = "zibs"
OTHER_GROUP = "quons"


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def collect_scores(spark, model, texts) -> list[float]:
    rows = make_documents(spark, texts).select("doc_id", model.score("text")).collect()
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(seed, 30) + f" {INSULT}" * (seed % 5 == 0) for seed in range(300)
    ]
    labels = [(doc_id, int(INSULT in text)) for doc_id, text in enumerate(texts)]
    edge_case_labels = [(None, 1), (1, None), (9999, 1), (0, 1)]
    documents_df = make_documents(spark, texts).union(
        table(spark, [(0, texts[0]), (None, "x"), (1, None)])
    )
    return with_conflicting_columns(documents_df), with_conflicting_columns(
        make_labels_df(spark, labels + edge_case_labels)
    )


@pytest.fixture(scope="module")
def model(examples) -> ToxicityModel:
    return train_toxicity(*examples)


def test_learns_feature_interactions_that_linear_model_cannot(spark):
    rng, texts, labels = random.Random(1), [], []
    for seed in range(2400):
        pair = rng.choice([INSULT, OTHER_INSULT]), rng.choice([GROUP, OTHER_GROUP])
        texts.append(f"{pair[0]} {generate_text(seed, 20, vocabulary=300)} {pair[1]}")
        labels.append(int(pair in [(INSULT, GROUP), (OTHER_INSULT, OTHER_GROUP)]))
    training_data = make_documents(spark, texts), make_labels_df(
        spark, list(enumerate(labels[:2000]))
    )

    def compute_holdout_accuracy(config: TrainingConfig) -> float:
        scores = collect_scores(
            spark, train_toxicity(*training_data, training=config), texts[2000:]
        )
        return (
            sum((score > 0.5) == label for score, label in zip(scores, labels[2000:]))
            / 400
        )

    assert compute_holdout_accuracy(TrainingConfig()) > 0.98
    assert compute_holdout_accuracy(TrainingConfig(factors=0)) < 0.8


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = generate_text(1, 200_000)
    toxic_texts = [f"{long_text} {INSULT}", f"“{INSULT.upper()}”…", f"({INSULT})!"]
    assert min(collect_scores(spark, model, toxic_texts)) > 0.7
    assert all(
        0 < score < 0.1
        for score in collect_scores(spark, model, [long_text, *EDGE_CASE_TEXTS])
    )


def test_learns_that_isolated_mention_in_long_text_is_non_toxic(spark):
    def make_text(seed: int) -> str:
        word_count = 400 if seed % 2 else 40
        return " ".join(["so"] * word_count + [f"n{seed}"] + [INSULT] * (seed % 4 < 2))

    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    model = train_toxicity(
        make_documents(spark, list(map(make_text, range(200)))),
        make_labels_df(spark, labels),
    )
    toxic_score, *non_toxic_scores = collect_scores(
        spark, model, list(map(make_text, range(200, 204)))
    )
    assert toxic_score > 0.9 and max(non_toxic_scores) < 0.1


def test_model_is_unchanged_by_repartitioning_and_save_load(spark, examples, model, at):
    texts = [INSULT, generate_text(1, 30), None]
    train_toxicity(examples[0].repartition(5), examples[1].repartition(3)).save(
        spark, at("model")
    )
    loaded_model = ToxicityModel.load(spark, at("model"))
    assert collect_scores(spark, loaded_model, texts) == collect_scores(
        spark, model, texts
    )


def test_sample_size_limits_learned_terms(spark, examples, model):
    sampled_model = train_toxicity(*examples, SamplingConfig(max_examples=1))
    assert len(sampled_model.terms) == 0 < len(model.terms)


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    documents_df = with_conflicting_columns(
        table(spark, [(1, INSULT), (2, None), (2, None), (None, "fine")])
    )
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[1:]
    assert drop_toxic(table(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(make_documents(spark, [INSULT]), make_labels_df(spark, []))
    assert collect_scores(spark, model, [INSULT, None]) == pytest.approx([0.1, 0.1])


def test_query_is_accurate_on_holdout_set(spark, samples):
    """Use the largest sample, the only one with enough toxic documents in each language."""
    corpus = str(samples / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, corpus).filter("held_out")
    labels_df = queries.read_table(spark, corpus, "labels")
    is_correct = (F.col("predicted") == F.col("toxic")).cast("int")
    accuracy_by_class = (
        predictions_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert len(accuracy_by_class) == 2 and all(
        accuracy >= 0.9 for _, accuracy in accuracy_by_class
    )
