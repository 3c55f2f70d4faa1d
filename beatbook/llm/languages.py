"""Hierarchical language identification: classify the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. A
within-family SVM is trained on only its two languages, so its weights focus on the features that
distinguish closely related languages. Each SVM is trained in its own task.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from beatbook.core.folders import join_path, read_file, write_file
from beatbook.core.frames import create_local_df
from beatbook.core.ranking import top_n_per_group
from beatbook.llm.arrays import list_array
from beatbook.llm.documents import utf8

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4
BYTES_PER_STEP = 1 << 18
MAX_SVMS = 1000
SVM_SCHEMA = "machine int, weights binary"
EXCERPT_WORDS = (2, 4, 12)
SVM_COST = 1.0
MAX_EPOCHS = 50
TOLERANCE = 0.05
# A margin of 1, the training target for every example, maps to odds of e^4 to 1.
LOG_ODDS_PER_MARGIN = 4.0

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and SVM weights with one column per class pair.

    ``weights[0]`` classifies the family; ``weights[1 + n]`` classifies languages within family ``n``.
    """

    families: list[list[str]]
    weights: list[np.ndarray]

    def identify(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a struct of the ``lang`` predicted from each full text and a confidence ``score`` from 0 to 1.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is
        empty. Ties go to the first family and language in code-point order.
        """
        families = self.families
        weights_bc = spark.sparkContext.broadcast(self.weights)

        def predict(text: str) -> tuple[str, float]:
            if not families or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            indices, values = features(_split_words(text))
            family_idx, family_score = _select_best_class(
                values @ weights_bc.value[0][indices], len(families)
            )
            lang_idx, lang_score = _select_best_class(
                values @ weights_bc.value[1 + family_idx][indices],
                len(families[family_idx]),
            )
            return families[family_idx][lang_idx], family_score * lang_score

        @arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = [
                predict(text.as_py().decode(errors="replace")) for text in texts
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return identify_language(utf8(text))


def fit(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``texts_per_language`` rows per language.

    Rows are sampled by text hash and augmented with a few short excerpts so that the SVMs handle
    short texts. Rows with no label or no letters are dropped, and other columns are ignored. The
    model takes 256 KiB per SVM; raises ``ValueError`` if the labels need more than 1,000 SVMs.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    )
    # Rank only the hashes that could be among a language's lowest, so a large language cannot skew a task.
    hash_cutoff = (2 * texts_per_language + 50) / approx_count_distinct("draw")
    cutoffs = hashed_df.groupBy("lang").agg(hash_cutoff).limit(MAX_SVMS + 2).collect()

    langs_by_family = _group_by_family([lang for lang, _ in cutoffs], families)
    class_pairs = [
        pair for level in _build_one_vs_one_pairs(langs_by_family) for pair in level
    ]
    if len(class_pairs) > MAX_SVMS:
        raise ValueError(
            f"these labels need over {MAX_SVMS} machines; group them into more even families"
        )

    if not class_pairs:
        return _assemble_model(langs_by_family, [])
    cutoffs_df = broadcast(
        create_local_df(spark, cutoffs, "lang string, last_draw double")
    )
    sample_df = (
        hashed_df.join(cutoffs_df, "lang")
        .filter(col("draw") <= col("last_draw"))
        .dropDuplicates(["lang", "draw"])
    )
    sample_df = top_n_per_group(
        sample_df, ["lang"], ["draw"], texts_per_language, "place"
    )
    return _assemble_model(
        langs_by_family,
        _train_svms(sample_df, class_pairs, texts_per_language).collect(),
    )


def save_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save ``model`` to ``folder``, which must not already contain a model."""
    svm_rows = enumerate(
        column.tobytes() for level in model.weights for column in level.T
    )
    create_local_df(spark, svm_rows, SVM_SCHEMA).write.parquet(
        join_path(folder, "machines")
    )
    write_file(spark, join_path(folder, "families.json"), json.dumps(model.families))


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by :func:`save_model`."""
    svms_df = spark.read.schema(SVM_SCHEMA).parquet(join_path(folder, "machines"))
    return _assemble_model(
        json.loads(read_file(spark, join_path(folder, "families.json"))),
        svms_df.collect(),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that match a trained language with a score of at least ``min_score``."""
    scored_df = docs.select(
        struct("*").alias("doc"), model.identify(docs.sparkSession).alias("found")
    )
    return scored_df.filter(
        (col("found.lang") != UNDETERMINED) & (col("found.score") >= min_score)
    ).select("doc.*")


def features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a unit-norm sparse vector (indices, values) of the square roots of hashed n-gram relative frequencies."""
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    indices, counts = reduce(
        _merge_sparse_counts,
        (_count_ngrams(data[start:]) for start in range(0, len(data), BYTES_PER_STEP)),
    )
    return indices.astype(np.intp), np.sqrt(counts / counts.sum(), dtype=np.float32)


def train_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int]
) -> np.ndarray:
    """Train a class-balanced linear SVM with squared hinge loss and return its weights.

    Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = {label: labels.count(label) / (SVM_COST * len(labels)) for label in (1, -1)}
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (indices, values), label = vectors[i], labels[i]
            gradient = (
                label * float(weights[indices] @ values) - 1 + ridge[label] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge[label])):
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def _count_ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and counts for the n-grams starting in the first ``BYTES_PER_STEP`` bytes of ``data``."""
    ngrams = [data[: BYTES_PER_STEP + MAX_NGRAM_LENGTH - 1].astype(np.uint32)]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
    hashes = np.concatenate([codes[:BYTES_PER_STEP] for codes in ngrams]) * np.uint32(
        0x9E3779B1
    ) >> (32 - FEATURE_BITS)
    return np.unique(hashes, return_counts=True)


def _merge_sparse_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    totals = sum(
        np.bincount(indices, counts, 1 << FEATURE_BITS) for indices, counts in parts
    )
    return np.flatnonzero(totals), totals[totals > 0]


def _group_by_family(
    langs: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_lang = {
        lang: tuple(members) for members in families.values() for lang in members
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(langs):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    return list(langs_by_family.values())


def _build_one_vs_one_pairs(
    families: list[list[str]],
) -> list[list[tuple[list[str], list[str]]]]:
    """Return the class pair for every SVM: family pairs first, then the language pairs within each family."""
    levels = [families, *([[lang] for lang in family] for family in families)]
    return [list(combinations(classes, 2)) for classes in levels]


def _assemble_model(
    families: list[list[str]], svm_rows: Sequence[tuple[int, bytes]]
) -> LanguageModel:
    level_ends = np.cumsum([len(level) for level in _build_one_vs_one_pairs(families)])
    weights = np.zeros((1 << FEATURE_BITS, level_ends[-1]), np.float32)
    for svm_id, weight_bytes in svm_rows:
        weights[:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(
        families,
        [
            np.ascontiguousarray(part)
            for part in np.split(weights, level_ends[:-1], axis=1)
        ],
    )


def _train_svms(
    sample_df: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> DataFrame:
    """Train one SVM per class pair, splitting ``texts_per_class`` evenly across each class's languages."""
    assignments = [
        (lang, svm_id, label, -(-texts_per_class // len(class_langs)))
        for svm_id, class_pair in enumerate(class_pairs)
        for label, class_langs in zip((1, -1), class_pair, strict=True)
        for lang in class_langs
    ]
    assignments_df = create_local_df(
        sample_df.sparkSession,
        assignments,
        "lang string, machine int, sign int, last_place int",
    )
    examples_df = sample_df.select("lang", "place", utf8().alias("text")).mapInArrow(
        _build_training_examples,
        "lang string, place int, words bigint, slots array<int>, values array<float>",
    )

    def train(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("lang", "place", "words")]
        )
        pairs = zip(group["slots"], group["values"], strict=True)
        vectors = [
            (indices.values.to_numpy().astype(np.intp), values.values.to_numpy())
            for indices, values in pairs
        ]
        weights = train_linear_svm(vectors, group["sign"].to_pylist())
        return pa.table(
            {"machine": group["machine"][:1], "weights": [weights.tobytes()]}
        )

    training_df = examples_df.join(broadcast(assignments_df), "lang").filter(
        col("place") <= col("last_place")
    )
    return training_df.groupBy("machine").applyInArrow(train, SVM_SCHEMA)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield feature vectors for each full text and for evenly spaced excerpts of it."""
    for batch in batches:
        row_indices, word_counts, vectors = [], [], []
        for row_idx, text in enumerate(batch["text"]):
            words = _split_words(text.as_py().decode(errors="replace"))
            stride = len(words) // (len(EXCERPT_WORDS) + 1)
            excerpts = [
                words[n * stride :][:length]
                for n, length in enumerate(EXCERPT_WORDS, 1)
                if length <= stride
            ]
            for example in (words, *excerpts):
                row_indices.append(row_idx)
                word_counts.append(len(example))
                vectors.append(features(example))
        indices, values = zip(*vectors, strict=True)
        labels = batch.select(["lang", "place"]).take(row_indices)
        columns = [
            *labels.columns,
            word_counts,
            list_array(indices, np.int32),
            list_array(values, np.float32),
        ]
        yield pa.record_batch(columns, ["lang", "place", "words", "slots", "values"])


def _select_best_class(margins: np.ndarray, num_classes: int) -> tuple[int, float]:
    """Return the class with the largest minimum pairwise margin, and its probability against all other classes."""
    margin_matrix = np.full((num_classes, num_classes), np.inf)
    for (i, j), margin in zip(
        combinations(range(num_classes), 2), margins.tolist(), strict=True
    ):
        margin_matrix[i, j], margin_matrix[j, i] = margin, -margin
    best_class = int(margin_matrix.min(axis=1).argmax())
    return best_class, float(
        1 / (1 + np.exp(-LOG_ODDS_PER_MARGIN * margin_matrix[best_class]).sum())
    )
