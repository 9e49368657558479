"""Tests that each corpus pipeline stage produces the expected output for its input."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.queries import WORD_TOKENIZER_FILE
from modelkeel.llm.token_ids import tokenizer_file
from tests.helpers import collect_by_key, records, stopped_at
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
)


def _drop_blanked_texts(before, after):
    return {
        doc_id: text
        for doc_id, text in after.items()
        if text == before[doc_id] or text.encode().strip()
    }


def _line_dedup(texts):
    return _drop_blanked_texts(texts, brute_force.deduplicate_lines(texts))


def _near_dedup(texts):
    return {
        min_id: texts[min_id]
        for min_id in sorted(set(brute_force.near_duplicate_components(texts).values()))
    }


def _substring_dedup(texts):
    spans = brute_force.find_duplicate_spans(texts)
    segments = {
        doc_id: brute_force.split_around_spans(text, spans[doc_id])
        for doc_id, text in texts.items()
    }
    return _drop_blanked_texts(
        texts,
        {
            doc_id: "".join(
                segment.decode(errors="ignore") for segment in segments[doc_id]
            )
            for doc_id in texts
        },
    )


REFERENCE_IMPLEMENTATIONS = {
    "line_dedup": _line_dedup,
    "near_dedup": _near_dedup,
    "substring_dedup": _substring_dedup,
}


def _collect_texts(docs_df):
    return deduplicate_by_id(
        [
            (doc_id, row["text"])
            for doc_id, row in collect_by_key(docs_df, "doc_id").items()
        ]
    )


def test_end_to_end_run_resumes_after_interruption(spark, data_dir, tmp_path):
    with stopped_at("near_dedup"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    files_before_resume = sorted((tmp_path / "line_dedup").iterdir())
    chunks = records(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    assert sorted((tmp_path / "line_dedup").iterdir()) == files_before_resume

    texts, labels = _collect_texts(spark.read.parquet(f"{tmp_path}/quality")), records(
        read_corpus(spark, data_dir, "labels")
    )
    assert sum(
        (row["doc_id"] in texts) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    for name, reference_impl in REFERENCE_IMPLEMENTATIONS.items():
        output_df, texts = spark.read.parquet(f"{tmp_path}/{name}"), reference_impl(
            texts
        )
        assert output_df.dtypes == read_corpus(spark, data_dir).dtypes
        assert (
            _collect_texts(output_df) == texts
            and output_df.filter("n_chars != length(text)").isEmpty()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER_FILE))
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
    assert {chunk["doc_id"]: chunk["doc_tokens"] for chunk in chunks} == token_counts
    assert sum(len(chunk["ids"]) for chunk in chunks) == 4 * sum(token_counts.values())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tiny_dir, name, stage, rows
):
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, tiny_dir)
    actual = records(result_df)
    assert bool(actual) == bool(rows)
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[column] == "extra" for row in actual for column in CLASHING_COLUMNS
        )
    if name in REFERENCE_IMPLEMENTATIONS:
        expected = REFERENCE_IMPLEMENTATIONS[name](deduplicate_by_id(rows))
        assert sorted((row["doc_id"], row["text"] or "") for row in actual) == list(
            expected.items()
        )
