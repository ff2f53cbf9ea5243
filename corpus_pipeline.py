"""Corpus pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including any extras. Texts are never truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.llm import bpe, mixing
from skyfurrow.llm.columns import pack_columns, text_or_empty, unpack_columns
from skyfurrow.llm.jaccard import drop_near_duplicates
from skyfurrow.llm.language import train_identifier
from skyfurrow.llm.queries import MIX_OPTIONS, SOURCE_WEIGHTS, read_corpus_table
from skyfurrow.llm.secret_scan import redact_secrets
from skyfurrow.sources.scratch import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the texts it rejects.

    Null texts and texts with no letters are also dropped. Duplicates and null ``lang`` are allowed.
    """
    identified = train_identifier(docs).identify(pack_columns(docs, text=F.col("text")))
    return unpack_columns(identified.filter(~F.col("rejected")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last. Texts without words match nothing and are kept. Identical rows are
    deduplicated.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted documents.

    No rows are dropped. Rows without secrets are unchanged, including any null values.
    """
    redacted = redact_secrets(
        pack_columns(docs, text=F.col("text"), n_chars=F.col("n_chars"))
    )
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return unpack_columns(
        redacted.withColumn("n_chars", n_chars), "text", "n_chars"
    ).to(docs.schema)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    A document sampled twice produces two identical rows. The null source sorts last, and texts
    without words are repeated only once per full pass over their source.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they decode back to the original text."""
    selected = docs.select("doc_id", "lang", "source", "text")
    return bpe.round_trip(selected, bpe.load_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty("text")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope() as keep:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
