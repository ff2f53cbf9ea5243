"""Queries that apply the corpus operators to a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.llm import bpe, mixing, secret_scan, url_rules
from skyfurrow.llm.columns import text_or_empty
from skyfurrow.llm.jaccard import jaccard_join
from skyfurrow.llm.language import train_identifier
from skyfurrow.llm.quality import score_quality
from skyfurrow.llm.sharding import assign_shards
from skyfurrow.llm.toxicity import train_severity_model
from skyfurrow.llm.url_rules import ALLOW, BLOCK
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import resolve_table_path

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "size")

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Blocked when no site rule matches: gambling, adult, drug, spam and ad hosts, and service pages.
BLOCKED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx pills spam ads adserver".split()
)
BLOCKED_PATHS = (
    "*/wp-admin/",
    "*/wp-login.php^",
    "*/cgi-bin/",
    "*/cart/",
    "*/checkout/",
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_copies": 2}

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
HELD_OUT_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labeled documents.

    Labels map to three grades: not toxic, toxic but garbled, and toxic in readable prose.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    grade = F.col("toxic") * (2 - null_to_zero((F.col("quality") == 0).cast("int")))
    grades = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return train_severity_model(docs, grades).score(docs).drop("text")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    text = text_or_empty("text")
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(metadata), SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to a ``pattern``."""
    patterns = [*(f"*^{word}^*" for word in BLOCKED_HOST_WORDS), *BLOCKED_PATHS]
    rules = [(*site, 1) for site in SITE_RULES.items()] + [
        (p, BLOCK, 0) for p in patterns
    ]
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(
        pages, url_rules.create_rule_table(spark, rules)
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("priority") == 1, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("priority") == 0, F.col("rule")).alias("pattern"),
    )


SITE_RULE_MATCHES_SQL = """
    WITH places AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT *, CASE
        WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
    FROM places
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "inclusion"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass quality scoring, length and repetition checks."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return score_quality(docs, keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("passed")).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    vocabulary = bpe.load_vocabulary(spark)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest ID in its connected component of near-duplicates."""
    members = jaccard_join(read_corpus_table(spark, data_dir)).members
    return members.select("doc_id", "n_shingles", "component_id", "representative_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold == 0)
    predictions = train_identifier(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scanned = secret_scan.scan_secrets(docs, whole_matches=True)

    def filter_spans(*kinds: str):
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str):
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        F.sha2(
            secret_scan.format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans("secrets").alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )
