"""Tests that the license scan finds notices at any position and reports only matches verified by exact containment."""

import random
import re

import pytest

from modelkeel.errors import SettingsError
from modelkeel.llm import queries
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.license_templates import TEMPLATES, LicenseTemplate
from modelkeel.llm.licenses import LshConfig, scan_licenses
from tests.helpers import collect_by_key, physical_plan, records
from tests.llm.corpora import (
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def _trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def _brute_force_license_matches(text):
    """Return the containment score of each license that meets the threshold and scores highest in its family."""
    doc_trigrams = _trigrams(text)
    scores = {
        template: len(_trigrams(template.text) & doc_trigrams)
        / len(_trigrams(template.text))
        for template in TEMPLATES
    }
    best_by_family = {
        template.family: score
        for template, score in sorted(scores.items(), key=lambda item: item[1])
    }
    return {
        template.license: score
        for template, score in scores.items()
        if score >= max(0.8, best_by_family[template.family])
    }


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(window=4, stride=2, rows_per_band=2)]
)
def test_detects_every_template_at_any_position_with_and_without_edits(spark, banding):
    assert (
        1 - banding.least_similarity**banding.rows_per_band
    ) ** banding.n_bands <= banding.miss_rate
    rng = random.Random(0)
    notices = [
        replace_random_words(template.text, seed, seed // 2)
        for template in TEMPLATES
        for seed in range(6)
    ]
    texts = [
        f"{generate_prose(n, rng.randrange(30))} {notice} {generate_prose(n, n % 3)}"
        for n, notice in enumerate(notices)
    ]
    texts += [
        f"{generate_prose(1, 30_000)}\nALL\nRIGHTS -- reserved",
        "Released under the MIT License. All rights reserved.",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "Rights? All reserved. Licensed under no terms."], 1000),
    ]
    result_df = scan_licenses(documents(spark, rows), banding=banding)
    matches = {
        doc_id: row["matches"]
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    actual = {
        doc_id: {match["license"]: match["containment"] for match in matches[doc_id]}
        for doc_id in matches
    }
    assert actual == {
        doc_id: _brute_force_license_matches(text)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert all(
        actual[1000 + 6 * index] == {template.license: 1}
        for index, template in enumerate(TEMPLATES)
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(result_df)
    )


def test_scattered_notice_fragments_do_not_match(spark):
    text = f"Released under the {generate_prose(1, 200)} under the MIT {generate_prose(2, 200)} the MIT License"
    assert records(scan_licenses(documents(spark, [(1, text)]))) == [
        {"doc_id": 1, "matches": []}
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert records(scan_licenses(documents(spark, []))) == []
    with pytest.raises(SettingsError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Short", "Short", "Two words")]
        )


def test_license_scan_query_matches_brute_force(spark, data_dir):
    expected = {
        row["doc_id"]: sorted(_brute_force_license_matches(row["text"]))
        for row in records(read_corpus(spark, data_dir))
    }
    assert {
        row["doc_id"]: row["licenses"]
        for row in records(queries.license_scan(spark, data_dir))
    } == expected
    assert any(expected.values())
