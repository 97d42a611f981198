"""Hierarchical language identification: predict a text's language family, then the language within that family.

Both stages use one-vs-one linear SVMs over hashed character n-grams, so a classifier for two closely related
languages learns only the features that distinguish them. Each binary classifier is trained in its own task on a
bounded sample of labelled texts. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.documents import text_or_empty
from coppice.llm.linear_svm import Example, fit_svm
from coppice.operators.joins import unused_column_name
from coppice.runtime import TooLargeError, collect_bounded, fetch_bounded, small_table
from coppice.sources.scratch import ScratchFolder

UNDETERMINED = "und"

# Groups of easily confused languages, by ISO 639-1 code. Each unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa",
    "malayic": "id ms",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

MAX_NGRAM = 4
_HASH_BITS = 15
DIMENSIONS = 2**_HASH_BITS + 1

# The model is collected to the driver and broadcast. At 128 KiB per classifier, this caps it at 256 MiB.
MAX_CLASSIFIERS = 2048

_INTERCEPT = 0.05
_HASH_MULTIPLIER = np.uint32(0x9E37_79B1)
_SNIPPET_WORDS = (1, 2, 4, 12)
_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training a language identification model.

    Attributes:
        texts_per_language: Maximum number of labelled texts sampled per language. Smaller sets are used in full.
        cost: SVM penalty for margin violations (the C parameter).
        families: Mapping from family name to space-separated language codes.
        seed: Random seed for sampling and training order.
    """

    texts_per_language: int = 1000
    cost: float = 2.0
    families: Mapping[str, str] = field(default_factory=lambda: LANGUAGE_FAMILIES)
    seed: int = 42


def _words(text: str) -> list[str]:
    return _NON_WORD_PATTERN.sub(" ", text.casefold()).split()


def _features(words: list[str]) -> Example:
    """Return the square roots of the hashed 1- to 4-gram relative frequencies (a unit vector), plus the intercept."""
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    buckets = np.concatenate(ngram_hashes) >> (32 - _HASH_BITS)
    counts = np.bincount(buckets)
    indices = np.flatnonzero(counts > 0)
    values = np.append(np.sqrt(counts[indices] / len(buckets)), _INTERCEPT)
    return np.append(indices, DIMENSIONS - 1).astype(np.int32), values.astype(
        np.float32
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Sorted ``classes`` with one ``weights`` column per class pair. A positive margin favours the first class."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, example: Example) -> tuple[str, float]:
        """Return the class with the most votes and a score derived from its minimum margin.

        Ties are broken by the largest minimum margin, then by class order.
        """
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = example
        margins = {label: [] for label in self.classes}
        for (first, second), margin in zip(
            combinations(self.classes, 2), values @ self.weights[indices], strict=True
        ):
            margins[first].append(float(margin))
            margins[second].append(-float(margin))
        best = max(
            self.classes,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return best, (1 + math.tanh(2 * min(margins[best]))) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A two-stage model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, a score from 0 to 1, and the language family."""
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0, None
        example = _features(_words(text))
        family, family_score = self.families.winner(example)
        language, language_score = self.languages[family].winner(example)
        return language, family_score * language_score, family


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language by lowest ``draw``, filtering out high values before the shuffle."""
    cutoffs = [(lang, (2 * limit + 100) / count) for lang, count in lang_counts.items()]
    cutoffs = small_table(labelled.sparkSession, cutoffs, "lang string, cutoff double")
    candidates = labelled.join(F.broadcast(cutoffs), "lang").where(
        F.col("draw") < F.col("cutoff")
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "text")


def _generate_examples(text: str) -> Iterator[Example]:
    """Yield features for the full text and for a few random snippets, so the classifiers also learn short texts."""
    words = _words(text)
    yield _features(words)
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    for length in _SNIPPET_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield _features(words[start : start + length])


def _train_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    settings: TrainingSettings,
) -> np.ndarray:
    """Train a binary classifier for each class pair and return one row of weights per pair.

    Each class is a set of languages, which split a quota of ``texts_per_language`` evenly.
    """
    assignments = [
        (
            classifier_id,
            lang,
            class_index == 0,
            math.ceil(settings.texts_per_language / len(langs)),
        )
        for classifier_id, class_pair in enumerate(class_pairs)
        for class_index, langs in enumerate(class_pair)
        for lang in langs
    ]

    def train_classifier(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
        labelled_texts = zip(
            rows["text"].to_pylist(), rows["positive"].to_pylist(), strict=True
        )
        labelled_examples = [
            (example, label)
            for text, label in labelled_texts
            for example in _generate_examples(text)
        ]
        examples, labels = zip(*labelled_examples, strict=True)
        weights = fit_svm(
            examples, np.array(labels), DIMENSIONS, settings.cost, settings.seed
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.astype(np.float32)]}
        )

    if not class_pairs:
        return np.zeros((0, DIMENSIONS), np.float32)
    assignments = small_table(
        sample.sparkSession,
        assignments,
        "machine int, lang string, positive boolean, quota int",
    )
    training_data = sample.join(F.broadcast(assignments), "lang").where(
        F.col("rank") <= F.col("quota")
    )
    grouped = training_data.repartition(len(class_pairs), "machine").groupBy("machine")
    trained = grouped.applyInArrow(
        train_classifier, "machine int, weights array<float>"
    )
    trained = fetch_bounded(trained, MAX_CLASSIFIERS, "machines")
    return (
        trained.sort_by("machine")["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(class_pairs), DIMENSIONS)
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family = {}
    for language in sorted(languages):
        code = regex.split("[-_]", language.lower())[0]
        langs_by_family.setdefault(
            family_by_code.get(language, family_by_code.get(code, code)), []
        ).append(language)
    return dict(sorted(langs_by_family.items()))


def fit_language_model(
    docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on rows that have a language label and at least one letter. IDs are used only for sampling.

    The model is independent of row order and partitioning. If no rows qualify, it always predicts ``und``.
    """
    text = F.make_valid_utf8(text_or_empty(text_col))
    sample_key = F.xxhash64(F.lit(settings.seed), id_col, text_col) / 2.0**64 + 0.5
    labelled = docs.where(
        F.col(lang_col).isNotNull() & text.rlike(_LETTER_PATTERN.pattern)
    )
    labelled = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        text.alias("text"),
        sample_key.alias("draw"),
    )
    lang_counts = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_CLASSIFIERS, "languages")
    )
    langs_by_family = _group_by_family(list(lang_counts), settings.families)
    pair_groups = [list(combinations(langs_by_family.values(), 2))]
    pair_groups += [
        [([first], [second]) for first, second in combinations(langs, 2)]
        for langs in langs_by_family.values()
    ]
    class_pairs = [pair for group in pair_groups for pair in group]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise TooLargeError(
            f"these languages need more than {MAX_CLASSIFIERS} machines; group them into families"
        )
    with ScratchFolder(docs.sparkSession) as scratch:
        weights = _train_pairwise_classifiers(
            scratch.table(
                _sample_per_language(labelled, lang_counts, settings.texts_per_language)
            ),
            class_pairs,
            settings,
        )
    group_offsets = np.cumsum([len(group) for group in pair_groups[:-1]], dtype=int)
    family_weights, *lang_weights = (
        part.T.copy() for part in np.split(weights, group_offsets)
    )
    lang_classifiers = {
        family: OneVsOneClassifier(langs, part)
        for (family, langs), part in zip(
            langs_by_family.items(), lang_weights, strict=True
        )
    }
    return LanguageModel(
        OneVsOneClassifier(list(langs_by_family), family_weights), lang_classifiers
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``family_pred`` columns, using only the text.

    Null texts and texts without letters get ``und``, a score of 0 and a null family. The score increases with the
    predicted class's minimum margin; it can rank predictions but is not a probability. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fields = {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "family_pred": pa.string(),
    }

    @F.arrow_udf("lang_pred string, score double, family_pred string")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text) for text in texts.to_pylist()], pa.struct(fields)
        )

    prediction_col = unused_column_name(docs, "answer")
    predictions = docs.withColumn(
        prediction_col, predict(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return predictions.withColumns(
        {name: F.col(prediction_col)[name] for name in fields}
    ).drop(prediction_col)
