import pytest

import corpus_pipeline
from slotstar.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from slotstar.sources.inline import inline_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose, with_extra_columns
from tests.support import write_table

FOOTER = "This made-up footer is shared by many of the documents"
QUESTION = prose(500, 30)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a corpus where documents 0 to 29 are clean and the rest each have a defect that one stage must catch."""
    texts = {n: prose(n, 120) + (f"\n{FOOTER}" if n < 6 else "") for n in range(30)}
    texts |= {n: prose(n, 120).upper() for n in range(30, 45)}
    texts |= {
        50: None,
        51: "too short",
        52: texts[10],
        53: f"{texts[11]} more",
        54: f"{prose(54, 100)} {QUESTION}",
    }
    folder = tmp_path_factory.mktemp("planted")
    rows = (
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in texts.items()
    )
    write_table(folder, DOCUMENTS, rows)
    write_table(
        folder, LABELS, ({"doc_id": n, "quality": int(n < 30)} for n in range(10, 42))
    )
    write_table(folder, BENCHMARK, [{"item_id": 1, "text": QUESTION}])
    return str(folder)


def test_stages_remove_defects_and_keep_clean_documents(
    spark, tmp_path, planted_dir, library_tokenizer
):
    encoded = collect_by_id(corpus_pipeline.run(spark, planted_dir, str(tmp_path)))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(dict(df.dtypes) == DOCUMENTS.fields for df in stage_outputs)
    assert [sorted(collect_by_id(df))[30:] for df in stage_outputs] == [
        [52, 53, 54],
        [52, 53, 54],
        [54],
        [],
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1].collect())

    expected = {
        n: library_tokenizer.encode(
            prose(n, 120) + (f"\n{FOOTER}" if n == 5 else "")
        ).ids
        for n in range(30)
    }
    assert {n: row.ids for n, row in encoded.items()} == expected
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) for row in encoded.values()
    )


@pytest.mark.parametrize(
    "stage, rows_left", [*zip(dict(corpus_pipeline.STAGES), [3, 15, 13, 15, 15])]
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, planted_dir, stage, rows_left
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(200, prose(1, 50_000))] * 2,
        (None, prose(2, 50)),
    ]
    docs = inline_table(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS.schema
    )
    docs = with_extra_columns(
        docs,
        "kept",
        "n_dropped",
        "class_id",
        "contaminated",
        "ids",
        "decoded",
        "quality",
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    assert len(run_stage(spark, docs, planted_dir).collect()) == rows_left
    assert run_stage(spark, docs.limit(0), planted_dir).collect() == []


def test_drops_documents_with_only_shared_lines(spark, planted_dir):
    docs = inline_table(
        spark,
        [(n, f"{FOOTER}\n", None, None, None) for n in range(5)],
        DOCUMENTS.schema,
    )
    assert list(
        collect_by_id(corpus_pipeline.drop_shared_lines(spark, docs, planted_dir))
    ) == [4]
