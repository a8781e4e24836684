"""End-to-end tests for the corpus pipeline. The toxic term and email address are synthetic."""

import pytest

import corpus_pipeline
from coverbook.operators.frames import small_table
from coverbook.sources.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)

TOXIC_DOC_IDS = set(range(0, 200, 5))
ROWS = [
    *(
        (n, prose(n, 80) + " muckchump" * 2 * (n in TOXIC_DOC_IDS), "web")
        for n in range(200)
    ),
    (200, prose(1, 80), "web"),
    (201, edited(prose(2, 80), 0, 1), "web"),
    (202, prose(202, 900) + " write to someone@example.com", None),
    *((300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(400, prose(400, 80), None)] * 2,
    (None, prose(401, 80), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(str(path / "documents.parquet"))
    label_rows = [(n, int(n in TOXIC_DOC_IDS)) for n in range(150)]
    labels = small_table(spark, label_rows, "doc_id long, toxic int")
    labels.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(documents(spark, ROWS))
    outputs = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = materialise(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        docs, outputs[name] = result, result.collect()
        assert_columns_preserved(outputs[name])
    ids = {name: {row.doc_id for row in rows} for name, rows in outputs.items()}

    assert {row[0] for row in ROWS} - ids["toxicity"] == TOXIC_DOC_IDS
    assert ids["toxicity"] - ids["near_duplicates"] == {200, 201, 305}
    assert (
        len(outputs["pii"])
        == len(outputs["near_duplicates"])
        == len(ids["near_duplicates"])
    )
    (masked,) = set(outputs["pii"]) - set(outputs["near_duplicates"])
    assert masked.text.endswith("write to [EMAIL]") and masked.n_chars == len(
        masked.text
    )
    assert {row.source for row in set(outputs["pii"]) - set(outputs["mixing"])} == {
        "web"
    }
    assert len(outputs["mixing"]) == len(ids["mixing"])

    pieces = pack(spark, docs, folder).collect()
    assert {piece.doc_id for piece in pieces} == ids["mixing"]
    assert set(corpus_pipeline.run(spark, folder).collect()) == set(pieces)


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    small_table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_limits_arrow_batch_size_for_python_workers(spark, folder):
    def take_first_row_per_batch(batches):
        return (batch[:1] for batch in batches)

    session = spark.newSession()
    docs = session.range(0, 300, 1, 1).selectExpr(
        "id as doc_id", "repeat('word ', 20000) as text"
    )
    corpus_pipeline.mask_personal_data(session, docs, folder)
    assert docs.mapInArrow(take_first_row_per_batch, docs.schema).count() >= 8
