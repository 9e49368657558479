"""Corpus table schemas, readers and deduplication by document ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int",
}

WHITE_SPACE = " \t\n\v\f\r"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def verbatim(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``content_col`` for each ID.

    The duplicate check shuffles only the IDs, so a table with unique IDs avoids a full shuffle.
    """
    df = df.filter(F.isnotnull(id_col))
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct(*map(verbatim, df.columns))
    sort_key = F.struct(content_col, F.xxhash64(F.to_json(row_struct)))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(row_struct, sort_key).alias("chosen"))
        .select("chosen.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ID. Null IDs are dropped and null text becomes empty."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
