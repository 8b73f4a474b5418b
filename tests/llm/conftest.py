"""Corpus fixtures: sample data, edge cases with conflicting column names, and empty tables."""

from pathlib import Path

import pytest

from hoopmart.session import create_small_df
from tests.llm import made_up


def _write(spark, output_dir: Path, texts, items, labels) -> Path:
    tables = {
        "documents": made_up.documents(spark, texts, clashing=True),
        "benchmark": create_small_df(spark, items, "item_id long, text string"),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return output_dir


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> Path:
    passage = made_up.generate_text(1, 60).split()
    items = [
        (10, " ".join(passage[:20]).title()),
        (9, ", ".join(passage[15:45])),
        (9, "ONE!"),
        (None, "ab " * 40),
        (3, None),
        (4, "?!"),
        (5, made_up.generate_text(77, 30)),
        (6, "one"),
        (6, "one"),
    ]
    labels = [
        (5, 0),
        (5, 0),
        (6, None),
        (None, 1),
        (18, 1),
        (18, 0),
        (0, 0),
        (10, 0),
        (14, 1),
    ]
    output_dir = tmp_path_factory.mktemp("awkward")
    return _write(spark, output_dir, made_up.make_edge_case_texts(), items, labels)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> Path:
    return _write(spark, tmp_path_factory.mktemp("no_texts"), [], [], [])


@pytest.fixture(params=["sample_tables", "awkward_corpus", "empty_corpus"])
def any_corpus(request) -> Path:
    return request.getfixturevalue(request.param)
