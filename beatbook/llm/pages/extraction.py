"""Train the content model on labelled pages and use it to extract their main text.

Extraction is a single pass with no shuffle: each task parses a batch of pages, runs belief propagation
over their DOM trees, and keeps the text blocks whose content probability exceeds 0.5.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, xxhash64

from beatbook.core.folders import join_path, read_file, write_file
from beatbook.llm.arrays import slice_by_bytes
from beatbook.llm.documents import utf8
from beatbook.llm.pages.dom import Page, parse
from beatbook.llm.pages.features import describe
from beatbook.llm.pages.tree_model import Forest, train

BYTES_PER_FOREST = 1 << 20
PARSING_TASKS = 8


@dataclass(frozen=True)
class ContentModel:
    """Feature weights by name, and the pairwise potential indexed by parent state (row) and child state (column)."""

    weights: dict[str, float]
    potential: list[list[float]]

    def main_text(self, html: str | Column = "html") -> Column:
        """Extract the content blocks of each full page in document order, one per line.

        Character references are decoded, and whitespace within a block is collapsed to a single space.
        A line break ends a block. Null, empty and contentless pages yield an empty string, and
        malformed HTML is parsed on a best-effort basis.
        """

        @arrow_udf("string")
        def extract_main_text(html_batch: pa.Array) -> pa.Array:
            texts = []
            for chunk in slice_by_bytes(html_batch, BYTES_PER_FOREST):
                pages = [
                    parse(html.decode(errors="replace"))
                    for html in html_batch[chunk].to_pylist()
                ]
                texts += [
                    "\n".join(text for text, prob in blocks if prob > 0.5)
                    for blocks in self.blocks(pages)
                ]
            return pa.array(texts, pa.string())

        return extract_main_text(utf8(html))

    def blocks(self, pages: Sequence[Page]) -> Iterator[list[tuple[str, float]]]:
        """Yield each page's text blocks paired with their content probabilities."""
        node_features = chain.from_iterable(map(describe, pages))
        unary = np.array(
            [sum(map(self.weights.get, names, repeat(0.0))) for names in node_features]
        )
        probs = iter(
            Forest([_get_parent_indices(page) for page in pages])
            .marginals(unary, np.array(self.potential))
            .tolist()
        )
        for page in pages:
            yield [
                (node.text, prob)
                for node, prob in zip(page.nodes, probs, strict=False)
                if node.text
            ]


def fit(labelled_df: DataFrame, max_pages: int = 1000) -> ContentModel:
    """Train on at most ``max_pages`` rows of ``html`` and its main ``text``, sampled by a hash of the HTML.

    A block is labelled as content if it matches a line of ``text``; an element is if it contains content
    or is the root. Rows with a null in either column are dropped, and other columns are ignored.
    A model trained on empty input extracts nothing.
    """
    pages_df = labelled_df.select("html", "text").dropna()
    sample_df = (
        pages_df.orderBy(xxhash64("html"), "text")
        .limit(max_pages)
        .select(utf8("html").alias("html"), "text")
    )
    partitioned_df = sample_df.repartition(PARSING_TASKS, "html").sortWithinPartitions(
        "html", "text"
    )
    schema = "parents array<int>, features array<array<string>>, labels array<int>"
    examples = partitioned_df.mapInArrow(_build_training_examples, schema).toArrow()
    if not len(examples):
        return ContentModel({}, [[0.0, 0.0], [0.0, 0.0]])

    labels = pc.list_flatten(examples["labels"]).to_numpy()
    encoded = (
        pc.list_flatten(examples["features"], recursive=True)
        .combine_chunks()
        .dictionary_encode()
    )
    features = encoded.indices.to_numpy().astype(np.intp).reshape(len(labels), -1)
    weights, potential = train(
        Forest(examples["parents"].to_pylist()),
        features,
        labels,
        len(encoded.dictionary),
    )
    return ContentModel(
        dict(zip(encoded.dictionary.to_pylist(), weights.tolist(), strict=True)),
        potential.tolist(),
    )


def save_model(spark: SparkSession, model: ContentModel, folder: str) -> None:
    """Write ``model`` to ``folder`` as human-readable JSON."""
    write_file(
        spark,
        join_path(folder, "content_model.json"),
        json.dumps(asdict(model), indent=1, sort_keys=True),
    )


def load_model(spark: SparkSession, folder: str) -> ContentModel:
    """Load a model written by :func:`save_model`."""
    return ContentModel(
        **json.loads(read_file(spark, join_path(folder, "content_model.json")))
    )


def extract_main_content(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and text length in code points (``n_chars``).

    Duplicate rows, null ids and null URLs are preserved. Other columns are ignored, and empty input
    yields an empty DataFrame.
    """
    extracted_df = pages_df.select("page_id", "url", model.main_text().alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def _get_parent_indices(page: Page) -> list[int]:
    return [node.parent for node in page.nodes]


def _label_nodes(page: Page, main_text: str) -> list[int]:
    block_indices = [idx for idx, node in enumerate(page.nodes) if node.text]
    matcher = SequenceMatcher(
        None,
        [page.nodes[i].text for i in block_indices],
        main_text.split("\n"),
        autojunk=False,
    )
    labels = [1] + [0] * (len(page.nodes) - 1)
    for start, _, count in matcher.get_matching_blocks():
        for idx in block_indices[start : start + count]:
            while not labels[idx]:
                labels[idx], idx = 1, page.nodes[idx].parent
    return labels


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    int_list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "parents": int_list_type,
            "features": pa.list_(pa.list_(pa.string())),
            "labels": int_list_type,
        }
    )
    for batch in batches:
        pages = [
            parse(html.decode(errors="replace")) for html in batch["html"].to_pylist()
        ]
        columns = [
            map(_get_parent_indices, pages),
            map(describe, pages),
            map(_label_nodes, pages, batch["text"].to_pylist()),
        ]
        yield pa.record_batch([list(column) for column in columns], schema=schema)
