"""Tests checking the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from skyfurrow.llm import jaccard
from skyfurrow.llm.prefixes import choose_match_count
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def shingles(text: str | None, width: int = 5) -> frozenset[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: list[frozenset], percent: int = 75
) -> list[tuple[int, int]]:
    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    ]


def compute_expected_classes(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in find_similar_pairs(sets):
        if components[i] is not components[j]:
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    member_ids = [
        [rows[i][0] for i in group if rows[i][0] is not None] for group in components
    ]
    return [
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, sets, member_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["x", "y", str(rng.random())])
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate documents.

    It includes template variants near the similarity threshold, a chain of successive edits,
    texts that share a passage, and pairs at and just below 75% similarity.
    """
    rng = random.Random(10)
    template = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [
        apply_random_edits(rng, template, rng.randrange(7)) for _ in range(150)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)]
    for length in (19, 18):
        words = generate_text(rng, 24).split()
        texts += [" ".join(words), " ".join(words[:length])]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "one two three",
        "É a",
        "é a",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    docs = [make_document(i, text) for i, text in enumerate(texts)]
    return [*make_edge_case_documents(), *docs, make_document(None, template)]


def test_connected_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    docs = add_conflicting_columns(
        create_df(spark, rows), "size", "node", "wanted", "component_id"
    )
    members = jaccard.jaccard_join(docs).members
    assert_rows(
        members.select("doc_id", "n_shingles", "component_id"),
        compute_expected_classes(rows),
    )


def test_finds_all_similar_pairs_with_small_vocabulary(spark, as_if_huge):
    rng = random.Random(11)
    letters = "abcdefghijkl"
    weights = [2**-i for i in range(12)]
    texts = (
        " ".join(rng.choices(letters, weights, k=rng.randint(1, 150)))
        for _ in range(150)
    )
    text_by_shingles = {shingles(text, 2): text for text in texts}
    docs = create_df(
        spark,
        [make_document(i, text) for i, text in enumerate(text_by_shingles.values())],
    )
    links = jaccard.jaccard_join(docs, width=2, percent=55, every_link=True).links
    sets = list(text_by_shingles)
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in find_similar_pairs(sets, 55)
    ]
    assert len(expected) > 100
    assert_rows(links, expected)


def test_deduplicates_large_cluster_with_few_verifications(spark, as_if_huge):
    rng = random.Random(12)
    template = generate_text(rng, 150)
    pair_counts = []
    original_verify = jaccard._verified
    duplicates = [
        make_document(i, apply_random_edits(rng, template, i % 3)) for i in range(900)
    ]
    docs = add_conflicting_columns(
        create_df(spark, make_edge_case_documents() + duplicates), "text_key", "leads"
    )

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with mock.patch.object(jaccard, "_verified", count_and_verify):
        deduplicated = jaccard.drop_near_duplicates(docs)
    assert sum(pair_counts) < len(duplicates) and deduplicated.columns == docs.columns
    assert_rows(
        deduplicated,
        [(*row, *["mine"] * 3) for row in {*make_edge_case_documents(), duplicates[0]}],
    )


@pytest.mark.parametrize(
    ("frequencies", "shortest", "matches"),
    [
        ([2] * 40, 30, 1),
        ([3, 6, 12, 20, 40, 900, 900], 4, 2),
        ([3, 3, 12, 12, 20, 40, 900], 4, 3),
        ([3, 6, 12, 20, 90_000, 90_000, 90_000], 4, 1),
    ],
)
def test_prefix_is_extended_only_while_it_reduces_verifications(
    frequencies, shortest, matches
):
    assert (
        choose_match_count(np.array(frequencies), shortest, most=4, size=200) == matches
    )
