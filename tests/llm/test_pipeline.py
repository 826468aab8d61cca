"""End-to-end tests for the corpus pipeline using injected test documents. All PII is synthetic."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from jamflow.llm.piece_encoding import load_codec
from tests.llm.corpora import edge_case_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_data_folder(data_dir, small_dir: str, docs: list[dict]) -> str:
    """Write `docs` and the sample labels and benchmark tables to `data_dir` and return its path."""
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet"), data_dir / f"{name}.parquet"
        )
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), data_dir / "documents.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, small_dir, tmp_path):
    sample_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    high_quality_ids = pd.read_parquet(f"{small_dir}/labels.parquet").query(
        "quality == 1"
    )["doc_id"]
    words = [
        w
        for row in sample_rows
        if row["doc_id"] in set(high_quality_ids)
        for w in row["text"].split()
    ]
    clean_texts = [" ".join(filter(str.isalpha, words[n::40][:200])) for n in range(3)]
    benchmark_text = pd.read_parquet(f"{small_dir}/benchmark.parquet")["text"][0]
    injected_texts = {
        1000: clean_texts[0],
        1001: clean_texts[0].replace(" ", " | "),
        1002: clean_texts[0].replace(" ", "\n", 1),
        1003: f"{clean_texts[1]} {benchmark_text}",
        1004: f"{clean_texts[2]} ana@mail.example.com",
    }
    rows = [
        {"doc_id": n, "text": text}
        for n, text in [*injected_texts.items(), *edge_case_rows()]
    ]
    data_dir = write_data_folder(tmp_path, small_dir, sample_rows + rows)

    docs_df, retained_per_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == COLUMNS
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        result = {row["doc_id"]: row for row in docs_df.collect()}
        retained_per_stage.append(
            sorted(n - 1000 for n in injected_texts.keys() & result)
        )

    assert retained_per_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    assert len(result) > 0.7 * len(sample_rows) and all(
        row["round_trip"] for row in result.values()
    )
    decoded = load_codec().decode([result[n]["token_ids"] for n in (1000, 1004)])
    assert decoded == [clean_texts[0], f"{clean_texts[2]} <EMAIL>"] and result[1004][
        "n_chars"
    ] == len(decoded[1])


def test_empty_corpus_produces_no_tokens(spark, small_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, small_dir, []))
    assert "token_ids" in result_df.columns and result_df.collect() == []
