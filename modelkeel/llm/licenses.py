"""Detect license notices anywhere in a document, using only DataFrame functions and without shuffling text.

Documents and templates are tokenized into word trigrams. Documents are split into overlapping windows,
and templates into sections short enough that any occurrence of a section fits within a single window.
A template becomes a candidate when one of its sections shares a MinHash LSH band with a window. Its
exact containment in the surrounding text is then verified, so a band collision alone is never reported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.errors import SettingsError
from modelkeel.llm.corpus import select_document_texts
from modelkeel.llm.license_templates import TEMPLATES, LicenseTemplate
from modelkeel.session import create_local_df, materialize_locally

SHINGLE_WORDS = 3
# Limit on the total number of template band keys, since they are broadcast.
MAX_BAND_KEYS = 4_000_000


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings for sliding windows of ``window`` shingles, spaced ``stride`` apart.

    A notice that preserves ``min_containment`` of a template's shingles in position preserves at least
    that fraction of some section. This gives a lower bound on the Jaccard similarity between the section
    and its enclosing window, which determines how many bands keep false negatives within ``miss_rate``.
    """

    min_containment: float = 0.8
    window: int = 8
    stride: int = 6
    rows_per_band: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.min_containment <= 1
            and 0 < self.stride < self.window
            and 0 < self.miss_rate < 1
        ):
            raise SettingsError(
                "Containment and miss rate must be shares above 0, and windows must overlap."
            )

    @property
    def section(self) -> int:
        """The maximum number of consecutive shingles guaranteed to fit within a single window."""
        return self.window - self.stride + 1

    @property
    def least_similarity(self) -> float:
        """The lower bound on section-to-window Jaccard similarity across all section lengths."""
        min_overlaps = {
            size: math.ceil(self.min_containment * size)
            for size in range(1, self.section + 1)
        }
        return min(
            overlap / (self.window + size - overlap)
            for size, overlap in min_overlaps.items()
        )

    @property
    def n_bands(self) -> int:
        """The smallest band count b such that (1 - similarity ** rows) ** b <= ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(self.least_similarity**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return each document's license ``matches``, sorted by descending containment.

    Each match has a ``license``, its ``containment`` and ``word``, the approximate word offset of the notice.
    Matching ignores case, punctuation and line breaks. Only the best-matching licenses in each family are
    reported. Null or empty texts and texts without a notice get an empty list. Null IDs are dropped and
    rows are deduplicated by ID.
    """
    texts = select_document_texts(docs)
    template_shingles, band_keys = _index(docs, templates, banding)
    windows = _explode_lsh_bands(
        _with_shingles(texts), banding, banding.window, banding.stride
    )
    band_matches = windows.join(F.broadcast(band_keys), "band_key")
    context_start = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
    context = F.slice(
        "shingles",
        context_start + 1,
        F.col("start") + banding.window + F.col("reach") - context_start,
    )
    candidates = band_matches.select(
        "doc_id", "template", "start", context.alias("nearby")
    ).distinct()

    containment = F.size(F.array_intersect("shingles", "nearby")) / F.size("shingles")
    scored = candidates.join(F.broadcast(template_shingles), "template").withColumn(
        "containment", containment
    )
    best_match = F.min(
        F.expr("struct(-containment AS order, license, containment, start AS word)")
    )
    doc_matches = (
        scored.filter(F.col("containment") >= banding.min_containment)
        .repartition("doc_id")
        .groupBy("doc_id", "family", "license")
        .agg(best_match.alias("match"))
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("doc_id", "family").orderBy("match.order")
            ),
        )
        .filter("place = 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    matches = F.coalesce(
        F.transform("matches", lambda match: match.dropFields("order")), F.array()
    )
    return (
        texts.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .withColumn("matches", matches)
    )


def _index(
    docs: DataFrame, templates: Sequence[LicenseTemplate], banding: LshConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the templates with their distinct shingles, and their band keys with ``reach`` (length in shingles)."""
    records = (
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    )
    templates_df = create_local_df(
        docs.sparkSession,
        records,
        "template int, license string, family string, text string",
    )
    shingled = materialize_locally(
        _with_shingles(templates_df).withColumn("reach", F.size("shingles"))
    )
    sizes = [row.reach for row in shingled.select("reach").collect()]
    if 0 in sizes:
        raise SettingsError(
            f"Every licence template needs at least {SHINGLE_WORDS} words."
        )
    if (
        sum(math.ceil(size / banding.section) for size in sizes) * banding.n_bands
        > MAX_BAND_KEYS
    ):
        raise SettingsError(
            "The licence templates are too long to broadcast; keep their distinctive passages."
        )
    sections = _explode_lsh_bands(shingled, banding, banding.section, banding.section)
    template_shingles = shingled.select(
        "template", "license", "family", F.array_distinct("shingles").alias("shingles")
    )
    return template_shingles, sections.select("band_key", "template", "reach")


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of shingle hashes."""

    def hash_shingle(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word,
            *(F.get("words", index + offset) for offset in range(1, SHINGLE_WORDS)),
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    start_words = F.slice(
        "words", 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    )
    return (
        texts.withColumn("words", words)
        .withColumn("shingles", F.transform(start_words, hash_shingle))
        .drop("text", "words")
    )


def _explode_lsh_bands(
    df: DataFrame, banding: LshConfig, width: int, stride: int
) -> DataFrame:
    """Explode into one row per band for each window of ``width`` shingles, adding ``start`` and ``band_key``.

    Windows and bands are rows rather than arrays because whole-stage codegen fuses the generators and the
    broadcast join into one loop, so only the few matching rows are materialized.
    """
    last_index = F.size("shingles") - 1
    window_shingles = [
        F.get("shingles", F.least(F.col("start") + offset, last_index))
        for offset in range(width)
    ]

    def min_hash(row: int) -> Column:
        permutation = F.col("band") * banding.rows_per_band + row
        return F.least(
            *(
                F.xxhash64(shingle.bitwiseXOR(permutation))
                for shingle in window_shingles
            )
        )

    return (
        df.withColumn(
            "start",
            F.explode(
                F.when(last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(stride)))
            ),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(banding.n_bands - 1))))
        .withColumn(
            "band_key", F.xxhash64(*map(min_hash, range(banding.rows_per_band)))
        )
    )
