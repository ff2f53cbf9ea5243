"""Test the ordinal severity model on held-out text. The toxic words are synthetic test data."""

import random

import numpy as np
import pytest

from skyfurrow.llm.ordinal import fit_cumulative_link
from skyfurrow.llm.toxicity import train_severity_model
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

TOXIC_WORDS_BY_GRADE = {
    0: [],
    1: ["fiddlesticks", "dingbat"],
    4: ["Grobnak", "vörmling"],
}


def generate_graded_documents(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    grades = list(
        enumerate(rng.choices(list(TOXIC_WORDS_BY_GRADE), [6, 2, 2], k=count))
    )
    texts = [
        f"{generate_text(rng, 40)} “{rng.choice(TOXIC_WORDS_BY_GRADE[grade] or ['fine'])}”"
        for _, grade in grades
    ]
    return [make_document(n, text) for n, text in enumerate(texts)], grades


def create_grades_df(spark, grades):
    return spark.createDataFrame(grades, "doc_id bigint, grade int").coalesce(1)


def test_cumulative_link_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 4)) < 0.3
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(features), features[features], levels, np.full(4, 10.0)
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.1
    )


def test_model_trained_on_capped_sample_predicts_held_out_grades(spark):
    rows, grades = generate_graded_documents(18, 600)
    train_df = add_conflicting_columns(
        create_df(spark, rows + make_edge_case_documents()), "id", "grade", "word"
    )
    edge_case_grades = [(None, 4), (-1, 0), (-2, None), (-5, 0), (-5, 0), (10**9, 4)]
    model = train_severity_model(
        train_df,
        create_grades_df(spark, grades + edge_case_grades),
        max_training_rows=400,
    )

    rows, grades = generate_graded_documents(19, 100)
    long_toxic_doc = make_document(
        0, generate_text(random.Random(20), 50_000) + " GROBNAK"
    )
    test_df = add_conflicting_columns(
        create_df(spark, [*rows, long_toxic_doc, *make_edge_case_documents()]),
        "Severity",
        "toxic",
    )
    scored_rows = model.score(test_df).collect()
    expected = (
        [grade for _, grade in grades] + [4] + [0] * len(make_edge_case_documents())
    )
    assert [row.toxic for row in scored_rows] == [grade > 0 for grade in expected]
    assert [row.grade for row in scored_rows[:100]] == expected[:100]
    assert [row.severity for row in scored_rows[:100]] == pytest.approx(
        expected[:100], abs=0.3
    )


@pytest.mark.parametrize(
    ("grades", "verdict"), [([], (0.0, 0, False)), ([(1, 2)], (2.0, 2, True))]
)
def test_too_few_grades_produce_constant_model(spark, grades, verdict):
    docs = create_df(spark, [make_document(1, "some text")])
    scored_df = train_severity_model(docs, create_grades_df(spark, grades)).score(docs)
    assert scored_df.select("severity", "grade", "toxic").collect() == [verdict]
