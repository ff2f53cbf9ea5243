"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ble ly".split(),
    "de": "sch ung keit ach ber ver ge lich tz pf ein ü ö ä".split(),
}
STOP_WORDS = {"en": "the of and to is".split(), "de": "der die und mit ist".split()}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = [
        (
            rng.choice(STOP_WORDS[lang])
            if i % 4 == 1
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for i in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank and very long texts, duplicate rows and duplicate IDs."""
    rng = random.Random(0)
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\r\n\v\f"),
        make_document(-4, generate_text(rng, 30), lang=None, source=None),
        make_document(None, generate_text(rng, 30)),
        make_document(None, None, None, None),
        *[make_document(-5, generate_text(rng, 40))] * 3,
        make_document(-6, generate_text(rng, 25)),
        make_document(-6, generate_text(rng, 26)),
        make_document(-7, "Ünï\u00a0cödé 漢字 \U0001f681\0 İß\u2028\x1f\x85 end"),
        make_document(-8, generate_text(rng, 60_000)),
        make_document(-9, "ab" * 20_000),
        make_document(2**62, "12 345 !?"),
    ]


def make_arrow_table(rows: Iterable[Sequence], name: str = "documents") -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, name)).coalesce(3)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's temporary and output columns."""
    return df.withColumns({name: F.lit("mine") for name in ("row", *column_names)})
