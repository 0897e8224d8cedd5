"""End-to-end tests that check the effect of each stage on the corpus pipeline's output."""

import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from boardcast.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    read_sample_rows,
)

# Fake credential, used only in this test.
PASSWORD = "c07d91e4ab52f6038d"


def write_corpus(output_dir, sample_dir, documents):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(documents, schema), output_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_pipeline_filters_deduplicates_redacts_and_encodes(spark, medium, tmp_path):
    documents = {
        row["doc_id"]: row | {"source": None} for row in read_sample_rows(medium)
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium, "labels")
    }
    base_text = max(
        (documents[doc_id]["text"] for doc_id in labels if labels[doc_id]), key=len
    )
    text_with_secret = " ".join(
        [*reversed(base_text.split()[:300]), f"password={PASSWORD}"]
    )
    injected_texts = [
        base_text,
        replace_random_words(base_text, 1, 3),
        text_with_secret,
        *(row[1] for row in make_edge_case_rows()),
    ]
    injected_docs = [
        {"doc_id": 10_000 + n, "text": text} for n, text in enumerate(injected_texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, medium, [*documents.values(), *injected_docs, injected_docs[2]]
    )

    rows = corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    texts = {row.doc_id: tokenizer.decode(row.ids) for row in rows}
    copy_counts = Counter(row.doc_id for row in rows)
    low_quality_ids = [doc_id for doc_id, quality in labels.items() if not quality]
    assert sum(doc_id in texts for doc_id in low_quality_ids) <= 0.05 * len(
        low_quality_ids
    )
    assert 10_000 not in texts and 10_001 not in texts
    assert base_text[:200] in {text[:200] for text in texts.values()}
    assert texts[10_002] == text_with_secret.replace(PASSWORD, "[REDACTED]")
    assert not any(
        re.search('AKIA[A-Z0-9]{16}|token = "[0-9a-f]', text) for text in texts.values()
    )
    assert set(copy_counts.values()) == {1, 2} and len(texts) > 0.7 * len(documents)
    for doc_id in texts.keys() & documents.keys():
        assert (
            texts[doc_id] == documents[doc_id]["text"] or "[REDACTED]" in texts[doc_id]
        )


def test_empty_corpus_produces_no_rows(spark, small, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, small, [])).collect()
        == []
    )
