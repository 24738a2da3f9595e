from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import write_parquet


def write_examples(data_dir, labels, benchmark_items):
    write_parquet(data_dir / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_parquet(
        data_dir / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )


def test_stages_run_in_order_and_remove_expected_rows(spark, tmp_path, monkeypatch):
    # The toxic texts and the benchmark item are synthetic.
    benchmark_item = generate_text("item", 30)
    clean_rows = [
        (100 + n, generate_text(n, 100), "en", f"source {n % 3}") for n in range(150)
    ]
    toxic_rows = [
        (300 + n, f"idiot {generate_text(-n - 0.5, 100)} you idiot", "en", "web")
        for n in range(50)
    ]
    duplicate_rows = [
        (400 + n, replace_words(clean_rows[n][1], range(n % 2)), "en", "web")
        for n in range(10)
    ]
    contaminated_rows = [
        (
            500 + n,
            f"{generate_text(n + 0.25, 100)} {replace_words(benchmark_item, range(n, 30, 8))}",
            "en",
            "web",
        )
        for n in range(5)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        *contaminated_rows,
    ]
    create_documents_df(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_examples(
        tmp_path,
        [
            (row[0], int(row in toxic_rows))
            for row in clean_rows[:120] + toxic_rows[:40]
        ],
        [(0, benchmark_item)],
    )
    inputs = {}

    def record_stage_input(name, stage):
        def run(spark, docs, data_dir):
            assert docs.columns[4:] == list(CONFLICTING_COLUMNS)
            inputs[name] = collect_row_counts(docs)
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [record_stage_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert list(inputs) == [
        "toxicity",
        "near_dedup",
        "decontamination",
        "mixing",
        "sharding",
    ]
    assert inputs["toxicity"] - inputs["near_dedup"] == Counter(toxic_rows)
    removed_duplicates = inputs["near_dedup"] - inputs["decontamination"]
    assert sorted(row[0] for row in removed_duplicates.elements()) == [
        4,
        41,
        41,
        *range(400, 410),
        2**63 - 1,
    ]
    assert inputs["decontamination"] - inputs["mixing"] == Counter(contaminated_rows)
    assert inputs["sharding"].keys() <= inputs["mixing"].keys() and set(
        inputs["sharding"].values()
    ) == {1, 2}
    assert collect_row_counts(result_df) == inputs["sharding"] and set(
        collect_row_counts(result_df, "shard", "slot").values()
    ) == {1}


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_examples(tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result_df.collect() == []
    )
