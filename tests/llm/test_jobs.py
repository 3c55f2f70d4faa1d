"""End-to-end tests for the CLI commands. All texts, pages and chat turns are synthetic."""

from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from beatbook.llm.__main__ import main
from beatbook.llm.tokens import tokenizer_path
from tests.llm.corpora import generate_text
from tests.llm.test_languages import make_samples
from tests.llm.test_pages import labelled_page


@pytest.fixture
def run(spark, tmp_path):
    """Run a command and return its output path. Options given as column dicts are written to Parquet and passed by path."""
    paths = (str(tmp_path / str(index)) for index in count())

    def run_job(command: str, **options) -> str:
        options = {"output": next(paths)} | options
        argv = [command]
        for name, value in options.items():
            if isinstance(value, dict):
                table, value = pa.table(value), next(paths)
                pq.write_table(table, value)
            argv += ["--" + name.replace("_", "-"), str(value)]
        main(argv)
        return options["output"]

    return run_job


def make_doc_columns(texts) -> dict:
    return {"doc_id": list(range(len(texts))), "text": list(texts)}


def read_sorted_rows(path: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(path, columns=list(columns)).to_pydict().values(),
            strict=True,
        )
    )


def test_saved_model_extracts_unseen_pages(run):
    htmls, texts = zip(*map(labelled_page, range(70)), strict=True)
    model_path = run("train-extraction", pages={"html": htmls[10:], "text": texts[10:]})
    pages = {"page_id": list(range(10)), "url": ["u"] * 10, "html": htmls[:10]}
    assert read_sorted_rows(
        run("extract-pages", pages=pages, model=model_path), "doc_id", "text"
    ) == list(enumerate(texts[:10]))


def test_saved_model_keeps_documents_in_trained_languages(run):
    _, texts, langs = zip(*make_samples(22, 60, seed=0), strict=True)
    model_path = run(
        "train-languages", documents={"text": texts[12:], "lang": langs[12:]}
    )
    filtered_path = run(
        "keep-languages",
        documents=make_doc_columns([*texts[:12], None, "1 2"]),
        model=model_path,
    )
    assert read_sorted_rows(filtered_path, "doc_id", "text") == list(
        enumerate(texts[:12])
    )


def test_deduplicated_documents_round_trip_through_packing(run):
    story = generate_text(300, "story")
    passage = generate_text(60, "passage")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    texts = [
        story,
        story + " end",
        f"{generate_text(80, 1)}.{passage}",
        f"{generate_text(80, 2)}!{passage}",
    ]
    cleaned_path = run(
        "remove-repeats",
        documents=run("drop-near-duplicates", documents=make_doc_columns(texts)),
    )
    expected = {0: story, 2: generate_text(80, 1) + ".", 3: generate_text(80, 2) + "!"}

    tokenizer, tokens_by_doc = Tokenizer.from_file(tokenizer_file), {}
    packed_path = run(
        "pack-sequences",
        documents=cleaned_path,
        tokenizer=tokenizer_file,
        end_id=50256,
        length=4096,
    )
    for ids, doc_ids, offsets in read_sorted_rows(
        packed_path, "ids", "doc_ids", "offsets"
    ):
        tokens_by_doc |= zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:]), strict=True
        )
    assert {
        doc_id: tokenizer.decode(ids.tolist()) for doc_id, ids in tokens_by_doc.items()
    } == expected

    counts = read_sorted_rows(
        run("count-tokens", documents=cleaned_path, tokenizer=tokenizer_file),
        "doc_id",
        "n_tokens",
    )
    assert dict(counts) == {
        doc_id: len(ids) - 1 for doc_id, ids in tokens_by_doc.items()
    }


def test_groups_by_edit_distance(run):
    groups_path = run(
        "group-by-edits",
        documents=make_doc_columns(
            [generate_text(200, 1), generate_text(200, 2), generate_text(200, 1) + "!"]
        ),
    )
    assert read_sorted_rows(groups_path, "doc_id", "group_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_mixes_sources_using_weights_table(run):
    docs = make_doc_columns([generate_text(10, seed) for seed in range(60)]) | {
        "source": ["a", None, "unweighed"] * 20
    }
    mixture_path = run(
        "mix-sources",
        documents=docs,
        weights={"source": ["a", "a", None, "absent"], "weight": [1, 2, 1, 9]},
    )
    assert Counter(
        pq.read_table(f"{mixture_path}/documents")["source"].to_pylist()
    ) == {"a": 45, None: 15}


def test_formats_chats_and_does_not_overwrite_output(run):
    records = {
        "conv_id": [1, 2],
        "record": ['{"prompt": "a", "completion": "b"}', "{}"],
    }
    output_path = run("format-chats", records=records)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("format-chats", records=records, output=output_path)
    expected_text = (
        "<|im_start|>user<|im_sep|>a</s><|im_start|>assistant<|im_sep|>b</s>"
    )
    assert read_sorted_rows(output_path, "conv_id", "formatted") == [
        (1, expected_text),
        (2, None),
    ]


def test_nearest_embeddings(run):
    embeddings = {
        "vec_id": [1, 2, 3],
        "embedding": [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]],
    }
    queries = {"vec_id": [9], "embedding": [[0.0, 1.0]]}
    nearest_path = run(
        "find-nearest", queries=queries, embeddings=embeddings, top=2, scale=2
    )
    assert read_sorted_rows(nearest_path, "query_id", "rank", "vec_id", "score") == [
        (9, 1, 2, 4),
        (9, 2, 3, 2),
    ]
