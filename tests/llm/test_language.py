"""Test Kneser-Ney models against the reference formula, and language ID on held-out text."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from skyfurrow.llm import kneser_ney
from skyfurrow.llm.language import UNDETERMINED, train_identifier
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def generate_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(["en", "de"], k=count)
    return [
        make_document(n, generate_text(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


TRAINING_DOCUMENTS = generate_labelled_documents(13, 300) + [
    row for row in make_edge_case_documents() if len(row[1] or "") < 1000
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        add_conflicting_columns(
            create_df(spark, TRAINING_DOCUMENTS), "language", "calibrates", "count"
        )
    )


def extract_four_grams(text: str | None) -> list[str]:
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    padded = "   " + re.sub(" +", " ", letters + " ").lstrip()
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def compute_reference_entropy(training_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            gram
            for training_text in training_texts
            for gram in extract_four_grams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def compute_probability(gram: str) -> float:
        if not gram:
            return 2**-15
        order_counts = counts[len(gram)]
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return compute_probability(gram[1:])
        backoff_term = discount * len(context_counts) * compute_probability(gram[1:])
        return (max(order_counts[gram] - discount, 0) + backoff_term) / sum(
            context_counts
        )

    return -sum(
        math.log2(compute_probability(gram)) for gram in extract_four_grams(text)
    ) / len(extract_four_grams(text))


def test_cross_entropies_match_reference_across_windows(identifier, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SYMBOLS_AT_ONCE", 8)
    texts = ["Theron, and 12 ingtion!", "a", "schöung der XYZ"]
    symbols = kneser_ney.SymbolBatch(pa.array(texts), kneser_ney.symbol_table())
    actual = kneser_ney.cross_entropies(symbols, list(identifier.models.values()))
    training_corpora = [
        [row[1] for row in TRAINING_DOCUMENTS if row[2] == lang]
        for lang in identifier.models
    ]
    assert actual == pytest.approx(
        np.array(
            [
                [compute_reference_entropy(corpus, text) for corpus in training_corpora]
                for text in texts
            ]
        )
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    unknown_language_texts = [
        "Пчёлы собирают мёд на дальнем поле. " * 5,
        "kuku pippuri jyvä wuwu qux " * 9,
    ]
    rows = (
        generate_labelled_documents(14, 200)
        + [make_document(-99, text, None) for text in unknown_language_texts]
        + make_edge_case_documents()
    )
    predictions = identifier.identify(
        add_conflicting_columns(create_df(spark, rows), "Score", "rejected")
    ).collect()
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and not row.rejected for row in predictions[:200]
    )
    assert all(row.rejected and row.score < 0.5 for row in predictions[200:202])
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != UNDETERMINED) == has_letter and 0 <= row.score <= 1
        assert has_letter or (row.rejected and row.score == 0)


def test_mislabelled_noise_does_not_relax_rejection_threshold(spark):
    rng = random.Random(18)
    # Synthetic documents of random letters, mislabelled as English.
    noise_rows = [
        make_document(-1, "".join(rng.choices(ascii_lowercase + "    ", k=300)))
        for _ in range(200)
    ]
    noisy_identifier = train_identifier(
        create_df(spark, generate_labelled_documents(19, 2000) + noise_rows[:100])
    )
    predictions = noisy_identifier.identify(
        create_df(spark, generate_labelled_documents(20, 200) + noise_rows[100:])
    ).collect()
    assert [row.rejected for row in predictions] == [False] * 200 + [True] * 100


def test_pruned_model_respects_max_ngrams_and_sums_to_one(spark):
    models = train_identifier(
        create_df(spark, generate_labelled_documents(15, 40)), max_ngrams=600
    ).models
    assert (
        sum(len(level.grams) for m in models.values() for level in m.levels.values())
        <= 600
    )
    context = models["en"].levels[2].grams[-1] >> 15 << 15
    assert np.exp2(
        -models["en"].bits(context + np.arange(2**15))
    ).sum() == pytest.approx(1)


def test_texts_with_letters_are_not_rejected_without_training_labels(spark):
    docs = create_df(
        spark, [make_document(1, "some words", None), make_document(2, "1 2 3", "en")]
    )
    predictions_df = (
        train_identifier(docs).identify(docs).select("lang_pred", "score", "rejected")
    )
    assert predictions_df.collect() == [
        (UNDETERMINED, 0.0, False),
        (UNDETERMINED, 0.0, True),
    ]
