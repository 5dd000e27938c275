"""Tests for the corpus pipeline. The injected documents, including the insults, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from formlearn.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)
from tests.llm.test_byte_bpe import encode_with_reference, read_rank_file


def test_each_stage_processes_full_output_of_previous_stage(spark, sample, tmp_path):
    input_df = spark.read.parquet(f"{sample}/documents.parquet")
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    clean_rows = collect_sorted_by_id(
        input_df.join(labels.filter("toxic = 0 AND quality = 1"), "doc_id", "left_semi")
    )
    original = max(clean_rows, key=lambda doc: doc.n_chars)
    injected_texts = {
        5001: original.text + " You stupid, worthless idiot.",
        5002: None,
        5003: "12345 !!!",
        5004: original.text.replace(" ", "  "),
        5005: original.text + " The end.",
    }
    injected_df = documents(
        spark, list(injected_texts.values()), ids=list(injected_texts)
    )
    docs = with_clashing_columns(
        input_df.union(injected_df).union(input_df.filter("doc_id < 50"))
    )

    columns, id_counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, sample).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    non_toxic, language_identified, deduplicated, mixed, encoded = (
        id_counts_by_stage.values()
    )

    assert injected_texts.keys() & non_toxic == {5002, 5003, 5004, 5005}
    assert injected_texts.keys() & language_identified == {5004, 5005}
    assert sum(doc.doc_id in language_identified for doc in clean_rows) > 0.99 * len(
        clean_rows
    )
    assert not injected_texts.keys() & deduplicated and set(deduplicated.values()) == {
        1
    }
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) in (2, 3)
    assert encoded == mixed
    rows = collect_sorted_by_id(docs)
    texts = {doc.doc_id: doc.text for doc in input_df.collect()}
    assert [row.ids for row in rows] == encode_with_reference(
        read_rank_file(), [texts[row.doc_id] for row in rows]
    )


def test_handles_edge_case_texts_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    output = str(tmp_path / "out")
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_df(spark, [], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    started_stages = []

    def wrap_stage(name: str, stage):
        def run_stage(*args):
            started_stages.append(name)
            if len(started_stages) == 4:
                raise InterruptedError
            return stage(*args)

        return name, run_stage

    names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), output)
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path), output))
    assert started_stages == [*names[:4], *names[3:]]
    assert spark.read.parquet(f"{output}/language_id").count() == len(texts) - 3
    assert [row.doc_id for row in rows] == [*range(3, 11), 12]
    assert [row.ids for row in rows] == encode_with_reference(
        read_rank_file(), [texts[row.doc_id] for row in rows]
    )

    labels.write.mode("append").parquet(str(tmp_path / "labels.parquet"))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), output)


def test_handles_empty_corpus(spark, tmp_path, monkeypatch, capsys):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert capsys.readouterr().out == "0 documents, 0 tokens\n"
    result = spark.read.parquet(str(tmp_path / "out" / "byte_bpe"))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
    assert result.collect() == []
