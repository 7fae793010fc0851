"""Test that each corpus pipeline stage passes its filtered or transformed output to the next."""

import pytest

import corpus_pipeline
from reelmill.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    group_contiguous_chunks,
    tokenize_texts,
    concat_buffers,
)
from tests.support import create_df, load

# Synthetic text in a language that no document is labelled with.
FOREIGN_LANGUAGE_TEXT = (
    "Старый рыбак утром переплыл озеро и смотрел, как туман медленно поднимается над берёзами. Он вспоминал лето "
    "своего детства, когда в деревне жило много людей и в каждом доме пекли свежий хлеб."
)


def run_stages(spark, docs) -> dict:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, "unused"))
    return outputs


def test_injected_documents_are_dropped_at_expected_stage(spark, sample):
    clean_ids = {
        label["doc_id"] for label in load(sample, "labels") if label["quality"]
    }
    clean_docs = [
        doc for doc in load(sample, "documents") if doc["doc_id"] in clean_ids
    ]
    original_doc, pii_doc = [
        doc
        for doc in clean_docs
        if 1500 < doc["n_chars"] < 4000 and "@" not in doc["text"]
    ][:2]
    pii_doc["text"] += " made.up@example.com"
    injected_docs = [
        (9001, FOREIGN_LANGUAGE_TEXT),
        original_doc | {"doc_id": 9002},
        original_doc | {"doc_id": 9003, "text": original_doc["text"] + " the"},
    ]
    edge_case_docs = [(9100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, clean_docs + injected_docs + edge_case_docs),
        "kept",
        "spans",
    )
    *stage_outputs, packed = run_stages(spark, docs).values()

    assert all(output.dtypes == docs.dtypes for output in stage_outputs)
    remaining_ids = [
        sorted(doc_id for doc_id in collect_by_id(output) if doc_id > 9000)
        for output in stage_outputs
    ]
    assert remaining_ids == [[9001, 9002, 9003], [9002, 9003], [], []]
    final_docs = collect_by_id(stage_outputs[-1])
    assert final_docs[original_doc["doc_id"]].text == original_doc["text"] and len(
        final_docs
    ) >= 0.85 * len(clean_docs)
    assert final_docs[pii_doc["doc_id"]].text.endswith(" [EMAIL]")
    assert all(doc.n_chars == len(doc.text) for doc in final_docs.values())
    chunks_by_doc = group_contiguous_chunks(packed.collect(), "doc_id", "start")
    assert chunks_by_doc.keys() == final_docs.keys()
    assert [
        concat_buffers(chunks_by_doc[doc_id], "ids", "<u4") for doc_id in final_docs
    ] == tokenize_texts(doc.text for doc in final_docs.values())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_input_returns_no_rows(spark, tmp_path, texts):
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
