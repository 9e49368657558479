"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined word boundaries, and each distinct chunk gets an ID that is
verified against its bytes. A document's recipe is its ordered list of chunk IDs, so two texts are equal
if and only if their recipes are, even when hashes collide. Text is shuffled once, as chunks already
deduplicated map-side. Later stages shuffle only recipes, which are about 1% of the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.llm.corpus import select_document_texts
from modelkeel.llm.execution import salted_join, stored, stores_only_its_result

# Matches whitespace runs except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# Maximum chunk length as a multiple of the mean, for text with no boundaries (e.g. one repeated word).
_MAX_CHUNK_FACTOR = 8


@stores_only_its_result
def find_copies(
    docs: DataFrame, chunk_words: int = 128, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents that are exact duplicates after collapsing each run of ASCII whitespace to one space.

    Returns one row per document with ``keep_id`` (the group's minimum ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalized text. Null and empty texts form one group. Rows with a null ID are
    dropped and duplicate IDs count once. ``chunk_words`` (the mean chunk length) and ``fingerprint_bits``
    affect only performance.
    """
    recipes = _build_chunk_recipes(
        stored(chunk_texts(docs, chunk_words, fingerprint_bits))
    )
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = stored(groups.filter("group_size > 1"))
    return salted_join(
        recipes, duplicate_groups, "recipe", uses="group_size", by="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
    )


def chunk_texts(
    docs: DataFrame, chunk_words: int = 128, fingerprint_bits: int = 64
) -> DataFrame:
    """Split each document into content-defined ``chunks`` and compute their ``fingerprints``.

    A boundary falls between two words whose combined hash is divisible by ``chunk_words``, so an edit affects
    only nearby chunks. Joining the chunks with spaces reproduces the normalized text.
    """
    words = F.col("words")
    n_words = F.size("words")
    max_words = F.lit(_MAX_CHUNK_FACTOR * chunk_words)

    def is_boundary(i: Column) -> Column:
        return (
            (i == 0)
            | (i == n_words)
            | (F.hash(F.get(words, i - 1), F.get(words, i)) % chunk_words == 0)
        )

    def build_chunks(boundary: Column, index: Column) -> Column:
        end = F.get("cuts", index + 1)
        starts = F.sequence(boundary, end - 1, max_words)
        return F.transform(
            starts,
            lambda i: F.concat_ws(
                " ", F.slice(words, i + 1, F.least(end - i, max_words))
            ),
        )

    def hash_chunk(text: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(text), 64 - fingerprint_bits)

    return (
        select_document_texts(docs)
        .withColumn("text", F.regexp_replace("text", _IRREGULAR_SPACE, " "))
        .select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.split("text", " ").alias("words"),
        )
        .withColumn("cuts", F.filter(F.sequence(F.lit(0), n_words), is_boundary))
        .withColumn(
            "chunks",
            F.flatten(
                F.transform(F.slice("cuts", 1, F.size("cuts") - 1), build_chunks)
            ),
        )
        .select(
            "doc_id",
            "text_sha256",
            "chunks",
            F.transform("chunks", hash_chunk).alias("fingerprints"),
        )
    )


def _build_chunk_recipes(chunked_docs: DataFrame) -> DataFrame:
    """Build each document's ``recipe`` from its fingerprints, adding variant numbers to resolve hash collisions."""
    chunks = chunked_docs.select(
        "doc_id", F.posexplode(F.arrays_zip("fingerprints", "chunks"))
    ).select(
        "doc_id",
        "pos",
        F.col("col.fingerprints").alias("fingerprint"),
        F.col("col.chunks").alias("chunk"),
    )
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = stored(
        distinct_chunks.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    if collisions.isEmpty():
        return chunked_docs.select(
            "doc_id", "text_sha256", F.col("fingerprints").alias("recipe")
        )

    colliding_chunks = stored(chunks.join(collisions, "fingerprint", "left_semi"))
    variant = (
        F.row_number()
        .over(Window.partitionBy("fingerprint").orderBy("chunk"))
        .alias("variant")
    )
    variants = stored(
        colliding_chunks.groupBy("fingerprint", "chunk")
        .count()
        .select("chunk", "count", variant)
    )
    resolved = salted_join(
        colliding_chunks, variants, "chunk", uses="count", by="doc_id"
    )
    by_doc = resolved.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "variant"))).alias("variants")
    )
    recipe = F.struct("fingerprints", "variants").alias("recipe")
    return stored(
        chunked_docs.join(by_doc, "doc_id", "left").select(
            "doc_id", "text_sha256", recipe
        )
    )
