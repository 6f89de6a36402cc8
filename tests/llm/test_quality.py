from __future__ import annotations

import pytest

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import table
from vaultwright.llm.quality import fit_quality_model, score_quality


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by ``seed``."""
    text = prose(seed, words)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
    ][seed % 3]


def labels(rows):
    return table("doc_id bigint, quality int", rows)


TRAINING = [(n, junk(n, 150) if n % 4 == 0 else prose(n, 150)) for n in range(240)]
LABELS = [(n, int(n % 4 != 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(documents(TRAINING), labels(LABELS), rows_per_class=50)


def test_classifies_held_out_texts_of_any_length(model):
    held_out_rows = [
        (label, (junk, prose)[label](1000 + n, 30 * 4**n))
        for n in range(6)
        for label in (0, 1)
    ]
    for row in score_quality(documents(held_out_rows), model).collect():
        assert row.score > 0.8 if row.doc_id else row.score < 0.2


def test_score_uses_full_text(model):
    prefix = prose(2000, 3000)
    clean_score, corrupted_score = model.scores(
        [prefix.encode(), f"{prefix} {junk(2001, 9000)}".encode()]
    )
    assert corrupted_score < 0.3 < clean_score


def test_training_ignores_invalid_and_duplicate_rows_and_labels(model):
    edge_case_docs = [
        (None, "no id"),
        (900, junk(1, 50)),
        (901, "unlabelled"),
        (902, "out of range"),
        *TRAINING[:9],
    ]
    edge_case_labels = [
        (None, 0),
        (900, 0),
        (900, 1),
        (901, None),
        (902, 7),
        (903, 0),
        *LABELS[:9],
    ]
    docs = add_conflicting_columns(
        documents([*edge_case_docs, *TRAINING[::-1]]), "label", "quality"
    ).repartition(5)
    assert (
        fit_quality_model(
            docs,
            add_conflicting_columns(labels(edge_case_labels + LABELS), "text"),
            rows_per_class=50,
        )
        == model
    )


def test_assigns_valid_probability_to_every_row(model):
    rows = score_quality(
        add_conflicting_columns(documents(make_edge_case_rows()), "score"), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows if not row.text] == pytest.approx([181 / 242] * 2)
    assert score_quality(documents([]), model).collect() == []


@pytest.mark.parametrize("labelled, expected", [([], 1 / 2), (LABELS[1:4], 4 / 5)])
def test_score_falls_back_to_prior_when_class_is_missing(labelled, expected):
    model = fit_quality_model(documents(TRAINING), labels(labelled))
    assert model.scores([b"", prose(1, 99).encode()]).tolist() == pytest.approx(
        [expected] * 2
    )


def test_fits_on_minimal_training_set():
    docs = documents([(1, "a"), (2, "b"), (3, "!"), (4, "?"), (5, None)])
    model = fit_quality_model(docs, labels([(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)]))
    assert all(0 <= row.score <= 1 for row in score_quality(docs, model).collect())
