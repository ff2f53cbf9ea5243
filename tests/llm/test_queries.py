"""Test the corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyfurrow.llm import queries
from tests.llm.corpus import (
    SCHEMAS,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
    write_tables,
)
from tests.llm.test_bpe import get_tokenizer_path
from tests.llm.test_jaccard import compute_expected_classes
from tests.llm.test_quality import compute_expected_counts
from tests.support import assert_rows, get_query_plan

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.toxicity_severity,
    queries.hilbert_shards,
    queries.url_verdicts,
    queries.source_mix,
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.language_predictions,
    queries.secret_spans,
]


def run_queries_concurrently(spark, data_dir: str, selected_queries: list) -> dict:
    """Return a future per query with its rows or error. On data this small, each needs one core."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda q: q(spark, data_dir).collect(), query)
            for query in selected_queries
        }


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    futures = run_queries_concurrently(spark, sample_dir, QUERIES[1:])
    return lambda query: sorted(futures[query].result())


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("no_corpus"), **dict.fromkeys(SCHEMAS, [])
    )
    return run_queries_concurrently(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root, tmp_path):
    label_rows = [
        tuple(row.values())
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    ]
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    data_dir = write_tables(tmp_path, labels=[row for row in label_rows if row[0] % 4])
    predictions = dict(
        queries.toxicity_severity(spark, data_dir).select("doc_id", "toxic").collect()
    )
    confusion_matrix = Counter(
        (toxic, predictions[doc_id])
        for doc_id, _, toxic in label_rows
        if doc_id % 4 == 0
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 99 * confusion_matrix[0, True]


def test_every_document_gets_a_severity(on_sample, docs):
    scored_rows = on_sample(queries.toxicity_severity)
    assert [row.doc_id for row in scored_rows] == [doc["doc_id"] for doc in docs]


def test_shards_are_balanced_with_contiguous_slots(on_sample, docs):
    sharded_rows = on_sample(queries.hilbert_shards)
    texts = [doc["text"].encode() for doc in docs]
    assert [row[1:3] for row in sharded_rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
    expected_slots = [divmod(n, len(docs) // queries.SHARDS) for n in range(len(docs))]
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected_slots


def test_site_rules_match_reference_sql_and_override_patterns(on_sample, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.SITE_RULE_MATCHES_SQL).fetchall()
    verdict_rows = on_sample(queries.url_verdicts)
    assert_rows([row[:4] for row in verdict_rows], expected)
    for row in verdict_rows:
        assert row.verdict == queries.SITE_RULES.get(
            row.rule, "block" if row.pattern else "allow"
        )
    assert any(row.pattern for row in verdict_rows)


def test_source_mix_meets_redistributed_targets(on_sample, docs):
    rows_by_source = defaultdict(list)
    for doc, row in zip(docs, on_sample(queries.source_mix), strict=True):
        assert row.size == len(split_words(doc["text"])) and row.taken <= 2 * row.size
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    remaining_budget = 1.5 * sum(sizes.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        target = min(
            2 * sizes[source],
            remaining_budget * weights[source] / sum(weights.values()),
        )
        remaining_budget, rows = remaining_budget - target, rows_by_source[source]
        del weights[source]
        assert rows[0].source_size == sizes[source] and rows[0].target == pytest.approx(
            target
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_quality_verdicts_agree_with_unseen_labels(on_sample, docs, labels):
    verdict_rows = on_sample(queries.quality_verdicts)
    assert [row[1:6] for row in verdict_rows] == [
        compute_expected_counts(doc["text"]) for doc in docs
    ]
    assert not any(row.kept and row.base_failed for row in verdict_rows)
    evaluation_rows = [
        row for row in verdict_rows if row.doc_id in labels and not row.base_failed
    ]
    correct_count = sum(
        row.kept == labels[row.doc_id]["quality"] for row in evaluation_rows
    )
    assert correct_count > 0.98 * len(evaluation_rows)


def test_token_digests_match_reference_tokenizer(on_sample, docs):
    texts = [doc["text"] for doc in docs]
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (len(e), sha256(",".join(map(str, e.ids))), sha256(t))
        for e, t in zip(encodings, texts)
    ]
    assert [row[1:] for row in on_sample(queries.token_round_trip)] == expected


def test_near_duplicate_classes_match_all_pairs_comparison(on_sample, docs):
    actual = [row[:3] for row in on_sample(queries.near_duplicate_classes)]
    assert actual == compute_expected_classes(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )


def test_language_predictions_are_accurate_on_held_out_documents(on_sample, docs):
    predictions = on_sample(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, docs, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct) and sum(
        row.rejected for row in predictions
    ) < 0.02 * len(docs)


def test_known_secret_patterns_are_counted_and_hashed(on_sample, docs):
    scanned_rows = on_sample(queries.secret_spans)
    for row, doc in zip(scanned_rows, docs, strict=True):
        assert row.n_hex == len(re.findall("[0-9a-f]{24,}", doc["text"]))
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans))
        assert row.n_assign + row.n_access + row.n_hex == len(pattern_spans)
    assert any(row.n_assign for row in scanned_rows) and not any(
        row.n_random for row in scanned_rows
    )


def test_reported_assignment_span_covers_full_match(spark, tmp_path):
    # The passwords and keys are fake test values.
    expected = {
        '\U0001f681 PassWord" : "hunter22" apikey=short': (1, 0, 0, "assign:2:23"),
        f"token={'ab' * 12}": (1, 0, 1, "assign:0:30,hex:6:30"),
        f"my_secret: AKIA{'B' * 16}": (1, 1, 0, "assign:3:31,access:11:31"),
        "password = short": (0, 0, 0, ""),
    }
    docs = create_df(spark, [make_document(n, text) for n, text in enumerate(expected)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = queries.secret_spans(spark, str(tmp_path))
    assert_rows(
        scanned_df.select(
            "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
        ),
        [
            (n, *values, sha256(values[-1]))
            for n, values in enumerate(expected.values())
        ],
    )


def test_secret_scan_runs_in_one_pass_without_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(queries.secret_spans(spark, sample_dir), capsys)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(21)
    clean_rows = [
        make_document(n, generate_text(rng, 80), source=f"site {n % 2}")
        for n in range(100)
    ]
    # The password is a fake test value.
    injected_rows = [
        make_document(100, "Пчёлы собирают мёд на дальнем поле. " * 9, lang=None),
        make_document(101, clean_rows[7][1] + " the end"),
        make_document(
            102, generate_text(rng, 80) + " password=hunter22", source="site 0"
        ),
    ]
    edge_case_rows = [
        row for row in make_edge_case_documents() if row[0] not in (-7, -9)
    ]
    docs = add_conflicting_columns(
        create_df(spark, clean_rows + injected_rows + edge_case_rows),
        "rejected",
        "n_secrets",
        "copies",
        "size",
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, str(tmp_path))
        assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }

    expected_id_counts = Counter(
        [*range(100), 101, 102, None, -4, -5, -5, -5, -6, -6, -8]
    )
    assert id_counts["language_id"] == expected_id_counts
    assert (
        id_counts["jaccard_join"]
        == id_counts["secret_scan"]
        == expected_id_counts - Counter([101, -5, -5])
    )
    (redacted_row,) = (row for row in rows_by_stage["secret_scan"] if row.doc_id == 102)
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        id_counts["source_mix"] == id_counts["bpe_encoding"]
        and max(id_counts["source_mix"].values()) > 1
    )
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    decoded = reference_tokenizer.decode_batch(
        [row.token_ids for row in rows_by_stage["bpe_encoding"]]
    )
    assert sorted(decoded) == sorted(row.text for row in rows_by_stage["source_mix"])
    assert all(row.lossless for row in rows_by_stage["bpe_encoding"])
