"""Tests for the toxicity and quality classifiers, evaluated on held-out rows."""

import random
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrotide.llm import quality, queries, toxicity
from macrotide.llm.convolution import (
    ConvolutionalNetwork,
    max_pool,
    hash_words_to_buckets,
)
from macrotide.llm.labelled import Sample, build_labelled_examples
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    labels,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    read_table_rows,
)

# Two synthetic languages, each defined by an alphabet and a list of made-up toxic words.
LANGUAGES = [
    ("aeiobdklmnrst", ["grumfle", "snorkwit"]),
    ("аеиобдклмнрст", ["жужжык", "шмыгл"]),
]


def generate_toxicity_sample(seed: int, toxic: bool) -> str:
    alphabet, toxic_words = LANGUAGES[seed % 2]
    words = generate_prose(seed, 80, alphabet).split()
    rng = random.Random(seed)
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose degraded in one of three ways, selected by the seed."""
    words = generate_prose(seed).split()
    return [" ".join(words[:3] * 20), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def test_example_blocks_are_bounded_and_deduplicated(spark):
    rows = [(i, f"text {i % 100:03}") for i in range(300)] + [
        (300, "long " * 100),
        (301, "x"),
    ]
    label_rows = [(i, int(i % 100 < 10)) for i in range(301)] + [
        (301, None),
        (301, 7),
        (None, 1),
    ]
    input_dfs = create_documents_df(spark, rows), labels(spark, label_rows)

    def compute_block_stats(block: Sample) -> np.ndarray:
        sizes = [len(text) for text in block.inputs.to_pylist()]
        is_bounded = (~block.labels).sum() < 60 and block.labels.sum() == 11
        return np.r_[
            block.weights @ np.c_[block.labels, np.ones(len(sizes)), sizes], is_bounded
        ]

    for block_bytes in (10_000, 80):
        examples = build_labelled_examples(
            *input_dfs, block_texts=40, block_bytes=block_bytes
        )
        assert (examples.counts, examples.n_blocks) == ((90, 11), 2)
        assert examples.total(compute_block_stats).tolist() == [11, 101, 1300, 2]


@pytest.mark.parametrize("features", [None, quality.text_features])
def test_examples_are_deduplicated_regardless_of_partitioning(spark, features):
    rows = [(i, f"text {i}") for i in range(400)]
    labels_df = labels(spark, [(i, i % 2) for i in range(300)] * 2)
    expected, actual = (
        sorted(
            build_labelled_examples(
                documents_df, labels_df, features, block_texts=100
            ).blocks.collect()
        )
        for documents_df in (
            create_documents_df(spark, rows),
            create_documents_df(spark, rows[::-1] * 2).repartition(7),
        )
    )
    assert expected == actual and len(expected) == 3
    assert sum(len(block.input) for block in expected) == 300


def test_toxicity_model_trains_on_all_labelled_texts(spark):
    # Each synthetic toxic word appears in only two of the 12,000 toxic examples, so none can be dropped.
    def make_word(seed: int) -> str:
        return "".join(random.Random(seed).choices(string.ascii_lowercase, k=8))

    def make_text(i: int, suffix: str) -> str:
        return f"{make_word(i % 12_000)} {suffix}"

    rows = [
        (i, make_text(i, "today" if i < 12_000 else "again")) for i in range(24_000)
    ]
    held_out_rows = [(i, make_text(i, "indeed")) for i in range(24_000, 36_000)]
    labels_df = labels(spark, [(i, i % 2) for i, _ in rows])
    scores_df = toxicity.score_toxicity(
        create_documents_df(spark, rows + held_out_rows), labels_df, languages=1
    )
    held_out_scores = collect_sorted_rows(
        scores_df.filter("doc_id >= 24000"), "doc_id", "score"
    )
    clean_scores, toxic_scores = (
        [score for i, score in held_out_scores if i % 2 == label] for label in (0, 1)
    )
    assert np.quantile(toxic_scores, 0.01) > np.quantile(clean_scores, 0.99)


def test_quality_model_trains_on_all_labelled_texts(spark):
    # The low-quality texts are deliberately too few for each block to get its own subset.
    rows = [
        (i, generate_prose(i, 12) if i % 500 else generate_low_quality_text(i))
        for i in range(9_000)
    ]
    is_high_quality = np.arange(9_000) % 500 > 0
    labels_df = labels(spark, list(enumerate(is_high_quality.astype(int).tolist())))
    model = quality.fit_quality_model(create_documents_df(spark, rows), labels_df)
    scores = model.merits(pa.array([text for _, text in rows]))
    assert scores[is_high_quality].min() > scores[~is_high_quality].max()
    for threshold in np.unique(np.floor(scores * 8) / 8):
        gain = model.example_gains[model.example_merits >= threshold].sum()
        assert gain == np.where(is_high_quality, 1, -1)[scores >= threshold].sum()


def test_gradients_match_finite_differences():
    texts = hash_words_to_buckets(
        pa.array([generate_toxicity_sample(i, i % 3 == 0) for i in range(6)] + [""])
    )
    targets = np.arange(7) % 2 == 0
    network = ConvolutionalNetwork(texts, ~targets)
    network.embeddings = network.embeddings.astype(np.float64)

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        losses, original = [], weights[index]
        for step in (-1e-4, 1e-4):
            weights[index] = original + step
            losses.append(
                np.logaddexp(0, np.where(targets, -1, 1) * network.logits(texts)).mean()
            )
        weights[index] = original
        return (losses[1] - losses[0]) / 2e-4

    dense_grads, buckets, row_grads = network.gradients(texts, targets)
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, buckets, row_grads[:, None])
    for weights, gradient in zip(
        [*network.dense_weights(), network.embeddings], [*dense_grads, embedding_grad]
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[max_index] == pytest.approx(
            estimate_gradient(weights, max_index), rel=0.02
        )


def test_max_pool_returns_top_k_activations_per_text():
    sizes = np.array([3, 40, 1, 7])
    activations = (
        np.random.default_rng(0).integers(-3, 4, (5, sizes.sum())).astype(float)
    )
    pooled, indices = max_pool(activations.copy(), sizes, 4)
    for text_index, positions in enumerate(
        np.split(np.arange(sizes.sum()), np.cumsum(sizes)[:-1])
    ):
        expected_indices = positions[
            np.argsort(-activations[:, positions], axis=1, kind="stable")[:, :4]
        ].T
        assert (indices[text_index, : len(positions)] == expected_indices).all()
        assert (
            pooled[text_index, : len(positions)]
            == activations[np.arange(5), expected_indices]
        ).all()
        assert (pooled[text_index, len(positions) :] == -np.inf).all()


def test_distinguishes_multiple_toxic_words_from_single_occurrence():
    def make_text(seed: int) -> str:
        words = generate_prose(seed, 80).split()
        rng = random.Random(seed)
        for position in range(10, 80, 25 if seed % 2 else 80):
            words.insert(position, rng.choice(LANGUAGES[0][1]))
        return " ".join(words)

    texts = pa.array(
        [
            make_text(i) if i % 8 in (1, 3, 4) else generate_prose(i, 80)
            for i in range(640)
        ]
    )
    targets = np.isin(np.arange(640) % 8, (1, 3))
    model = toxicity.ToxicityModel.fit(
        Sample(texts[:480], targets[:480], np.ones(480)), languages=1
    )
    assert ((model.margins(texts[480:]) >= 0) == targets[480:]).all()


def test_language_with_higher_logits_gets_higher_threshold():
    targets = np.arange(400) % 2 == 0
    language_ids = np.arange(400) // 200
    logits = np.where(targets, 2.0, -2.0) + 3 * language_ids
    thresholds = toxicity.calibrate_thresholds(
        logits, targets, np.ones(400), language_ids, count=3
    )
    assert thresholds == pytest.approx((0, 3, 1.5), abs=0.2)


def test_detects_language_from_text():
    texts = pa.array([generate_toxicity_sample(i, i % 5 == 0) for i in range(60)])
    targets = np.arange(60) % 5 == 0
    model = toxicity.ToxicityModel.fit(Sample(texts, targets, np.ones(60)), languages=2)
    language_ids = model.languages(
        pa.array([generate_toxicity_sample(i, False) for i in range(100, 110)])
    )
    assert language_ids.tolist() in ([0, 1] * 5, [1, 0] * 5)


def test_detects_toxicity_in_both_languages_and_at_end_of_long_text(spark):
    rows = [(i, generate_toxicity_sample(i, i % 5 == 0)) for i in range(400)]
    rows += [
        (400, generate_prose(400, 20_000) + " Grumfle, snorkwit!"),
        *make_edge_case_rows(),
    ]
    labels_df = labels(spark, [(i, int(i % 5 == 0)) for i in range(300)])
    result = collect_sorted_rows(
        toxicity.score_toxicity(create_documents_df(spark, rows), labels_df)
    )
    assert [row[:1] for row in result] == sort_rows(row[:1] for row in rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in result
    )
    assert {doc_id for doc_id, _, predicted in result if predicted} == set(
        range(0, 401, 5)
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    a, b = rng.integers(0, 500, (2, 20_000))
    a_wins = rng.logistic(size=20_000) < (features[a] - features[b]) @ true_weights
    weights = quality.fit_bradley_terry(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    assert weights == pytest.approx(true_weights, abs=0.08)


def test_rejects_low_quality_text_and_keeps_clean_text(spark):
    rows = [
        (i, generate_low_quality_text(i) if i % 5 == 0 else generate_prose(i))
        for i in range(300)
    ]
    documents_df = create_documents_df(spark, rows + make_edge_case_rows())
    clean_rows = [row for row in rows if row[0] % 5]
    labels_df = labels(spark, [(i, int(i % 5 > 0)) for i in range(200)])
    model = quality.fit_quality_model(documents_df, labels_df)

    scores = collect_sorted_rows(quality.score_quality(documents_df, model))
    assert len(scores) == documents_df.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [i for i, _, predicted in scores if predicted and i in range(300)] == [
        i for i, _ in clean_rows
    ]
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, clean_rows), model
    )
    assert (
        filtered_df.columns == documents_df.columns
        and collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows
    )
    top_half_df = quality.drop_low_quality(
        create_documents_df(spark, rows), model, reject_share=0.5
    )
    assert top_half_df.count() == pytest.approx(150, abs=15)


def test_rejects_nothing_when_trained_on_single_class(spark):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    labels_df = labels(spark, [(9004, 1), (9007, 1), (5, 0)])
    model = quality.fit_quality_model(documents_df, labels_df)
    assert set(
        collect_sorted_rows(
            quality.score_quality(documents_df, model), "score", "predicted"
        )
    ) == {(1, 1)}
    assert set(
        collect_sorted_rows(
            toxicity.score_toxicity(documents_df, labels_df), "score", "predicted"
        )
    ) == {(0, 0)}


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "least_accuracy"),
    [
        (queries.toxicity_predictions, "toxic", 3, 1, 0.93),
        (queries.quality_predictions, "quality", 4, 2, 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path, query, column, folds, fold, least_accuracy
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    true_labels = dict(read_table_rows(sample_folder, "labels", "doc_id", column))
    result = collect_sorted_rows(query(spark, sample_folder))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in result)
    is_correct = [
        true_labels[i] == predicted
        for i, held_out, _, predicted in result
        if held_out and i in true_labels
    ]
    assert sum(is_correct) / len(is_correct) >= least_accuracy

    flipped_labels = [
        1 - label if is_held_out(doc_id) else label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), column: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    documents = pq.read_table(
        Path(sample_folder) / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents.sort_by("text"), tmp_path / "documents.parquet")
    flipped_result = collect_sorted_rows(query(spark, str(tmp_path)))
    assert [row[2] for row in flipped_result] == pytest.approx(
        [row[2] for row in result], abs=1e-6
    )
