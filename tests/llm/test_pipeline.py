from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_quality import LABELS, TRAINING, junk
from tests.llm.texts import make_edge_case_rows, prose, add_conflicting_columns
from tests.support import to_multiset, table
from vaultwright.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS

ITEM, LONG_TEXT = prose(900, 30), prose(901, 5000)
STAGES = dict(corpus_pipeline.STAGES)


def make_documents_df(rows):
    return table(
        SCHEMAS["documents"],
        [(doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    cases = [
        (1000, junk(902, 200)),
        (1001, LONG_TEXT),
        (1002, LONG_TEXT),
        (1003, f"{LONG_TEXT} more"),
        (1004, f"{prose(903, 99)} {ITEM} {prose(904, 99)}"),
        # This credential is synthetic test data.
        (1005, f"{prose(905, 200)} token=not-a-real-one"),
    ]
    make_documents_df(TRAINING + cases).write.parquet(f"{path}/documents.parquet")
    table(SCHEMAS["labels"], LABELS).write.parquet(f"{path}/labels.parquet")
    table(SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    clean_rows = [row for row, (_, is_good) in zip(TRAINING, LABELS) if is_good]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [*clean_rows, (1001, LONG_TEXT), (1005, f"{prose(905, 200)} [SECRET]")]
    )
    assert all(
        row.round_trips
        and row.n_tokens == len(row.ids) > 0
        and row.n_chars == len(row.text)
        for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name):
    docs = make_documents_df(make_edge_case_rows())
    result_df = STAGES[name](
        spark,
        add_conflicting_columns(
            docs, "score", "fingerprint", "original", "ids", "decoded"
        ),
        folder,
    )
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
    output_rows = to_multiset(result_df.select(*DOCUMENT_COLUMNS))
    assert not output_rows - to_multiset(docs) and {None, 100, 102} <= {
        row[0] for row in output_rows
    }
    assert STAGES[name](spark, make_documents_df([]), folder).collect() == []
