"""Build packed training sequences from raw documents: filter, deduplicate, tokenise and pack.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages
except the last preserve their input columns. Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.llm import jaccard, line_dedup, packing, quality, substrings
from modelkeel.llm.corpus import WHITE_SPACE, read_corpus, verbatim
from modelkeel.llm.execution import freeing_shuffles
from modelkeel.llm.queries import WORD_TOKENIZER_FILE
from modelkeel.llm.token_ids import tokenizer_file
from modelkeel.session import build_session, new_scratch_path, temporary_steps
from modelkeel.sources.folders import Location


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table; keep all if there are no labels."""
    stats_df = docs.select("doc_id", quality.text_statistics().alias("statistics"))
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(stats_df, read_corpus(spark, data_dir, "labels")),
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping the copy with the lowest ``doc_id``; drop documents left blank."""
    deduped_df = line_dedup.drop_duplicate_lines(_pack_extra_columns(docs))
    return _restore_columns(deduped_df, F.size("dropped_lines") > 0, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs).select(*map(verbatim, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate shared 50-byte substrings, keeping the copy with the lowest ``doc_id``; drop documents left blank."""
    deduped_df = substrings.remove_duplicate_substrings(_pack_extra_columns(docs))
    return _restore_columns(deduped_df, F.size("spans") > 0, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    chunks_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(docs, tokenizer_file(WORD_TOKENIZER_FILE))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet under ``output_dir`` (default: a new path in the shared scratch directory),
    which the next stage reads. An interrupted run resumes after the last published stage. From the second
    stage on, null text is treated as empty, rows with a null id are dropped and ids are deduplicated.
    """
    output = Location(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        stage_dir = output / name
        if not stage_dir.exists():
            with stage_dir.publishing() as temp_dir, temporary_steps(
                spark
            ), freeing_shuffles(spark):
                stage(spark, docs, data_dir).write.parquet(temp_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all non-text columns, so operators cannot overwrite them."""
    extra_columns = F.struct(
        *(verbatim(name) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", extra_columns.alias("rest"))


def _restore_columns(
    edited_df: DataFrame, was_edited: Column, columns: list[str]
) -> DataFrame:
    """Restore the original columns with the updated text and length, dropping documents that editing left blank."""
    # Using a generator evaluates the new text once instead of recomputing it in the filter.
    edited_df = edited_df.select(
        "rest", was_edited.alias("was_edited"), F.explode(F.array("text")).alias("text")
    )
    filtered_df = edited_df.filter(
        ~F.col("was_edited") | F.col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in columns
        )
    )


def main() -> None:
    """Run the pipeline and write the assembled sequences alongside the stage outputs."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="where each stage and the finished sequences are published"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    sequences = packing.assemble_sequences(
        run(spark, options.data_dir, options.output_dir)
    )
    (Location(spark, options.output_dir) / "sequences").publish_once(
        lambda temp_dir: sequences.write.parquet(temp_dir.path)
    )


if __name__ == "__main__":
    main()
