"""Test quality signals against reference counts, and the label model against ground truth."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyfurrow.llm import quality
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts_on_edge_cases(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \r\n", "<\U0001f681\t"]
    rows = make_edge_case_documents() + [
        make_document(n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows), "votes", "count", "N_WORDS", "quality"
    )
    scored_rows = quality.score_quality(docs).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (
            actual == compute_expected_counts(row.text)
            and row.votes == "mine"
            and 0 <= row.quality <= 1
        )
        assert row.n_words or not row.passed


def test_low_quality_text_fails_and_prose_with_one_negative_vote_passes(spark):
    rng = random.Random(7)
    # The low-quality texts are synthetic.
    corruptions = [
        lambda words: " | ".join(word for word in words if len(word) > 3),
        lambda words: " ".join(f"{word}###" for word in words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(words[:1] * 99),
    ]
    good_texts = [
        generate_text(rng, rng.randint(25, 200), rng.choice(["en", "de"]))
        for _ in range(150)
    ]
    good_texts.append(generate_text(rng, 200) + "\nNext page." * 4)
    bad_texts = [
        corrupt(generate_text(rng, 120).split()) for corrupt in corruptions * 6
    ]
    docs = create_df(
        spark, [make_document(n, text) for n, text in enumerate(good_texts + bad_texts)]
    )
    scored_rows = sorted(quality.score_quality(docs, keep_text=False).collect())
    assert [row.passed for row in scored_rows] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert scored_rows[len(good_texts) - 1].objections == ["repeated_lines"]


def test_label_model_recovers_accuracies_without_labels(spark):
    true_accuracies = {
        "sharp": 0.95,
        "fair": 0.8,
        "weak": 0.65,
        "poor": 0.6,
        "coin": 0.5,
    }
    df = spark.range(40_000, numPartitions=4).withColumn("good", F.rand(0) < 0.6)
    for n, (name, accuracy) in enumerate(true_accuracies.items()):
        predicts_good = F.col("good") == (F.rand(100 * n + 10) < accuracy)
        df = df.withColumn(name, F.when(F.rand(100 * n + 50) < 0.8, predicts_good))
    rules = {
        name: quality.labeling_rule(F.col(name), ~F.col(name))
        for name in true_accuracies
    }

    model = quality.fit_label_model(df, rules)
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.025)
    assert model.good_share == pytest.approx(0.6, abs=0.02)
    predictions = model.probability(rules) > 0.5, sum(rules.values()) >= 0
    accuracy_exprs = (
        F.avg((prediction == F.col("good")).cast("int")) for prediction in predictions
    )
    posterior_accuracy, majority_vote_accuracy = df.agg(*accuracy_exprs).first()
    assert posterior_accuracy > majority_vote_accuracy + 0.05


def test_label_model_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        quality.fit_label_model(spark.range(1), {str(n): F.lit(1) for n in range(13)})
