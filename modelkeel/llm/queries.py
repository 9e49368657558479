"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table and hash large output values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.llm import (
    bpe,
    exact_dedup,
    jaccard,
    licenses,
    line_dedup,
    packing,
    quality,
    substrings,
    top_k,
    warc,
)
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.execution import stored
from modelkeel.llm.token_ids import TOKEN_ID_DTYPE, tokenizer_file
from modelkeel.session import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning the token count and digests of both outputs."""
    tokens = bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE))
    return bpe.decode(bpe.encode(read_corpus(spark, data_dir), tokens), tokens).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by quantised inner product for each embedding whose id is divisible by 100."""
    vectors = top_k.quantize(read_corpus(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document and return all matching licences along with the best match."""
    best_match = F.get("matches", 0)
    return licenses.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["containment"].alias("containment"),
        F.sort_array(F.col("matches.license")).alias("licenses"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.tokenize_and_chunk(
        read_corpus(spark, data_dir), tokenizer_file(WORD_TOKENIZER_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document; return removal counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text"), whole_characters=False
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.length("text") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalising whitespace."""
    return exact_dedup.find_copies(read_corpus(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_corpus(spark, data_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_content=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 over 4-word shingles."""
    return jaccard.find_near_copies(
        read_corpus(spark, data_dir), shingle_words=4, similarity=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the documents held out, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    doc_statistics = stored(
        read_corpus(spark, data_dir).select(
            "doc_id", quality.text_statistics().alias("statistics")
        )
    )
    model = quality.fit_quality_model(
        doc_statistics, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = doc_statistics.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in an earlier document; return total and dropped line counts and a digest of the remaining text."""
    return line_dedup.drop_duplicate_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
