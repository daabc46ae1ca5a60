"""Word-level language identification with a linear-chain conditional random field (CRF).

Documents have a single label each, so training concatenates word segments from different documents
into synthetic code-switched sequences with known word labels. Transitions are learned from these.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridloom.llm.arrays import offsets_to_row_indices, find_run_offsets
from gridloom.llm.batches import broadcast_model, make_text_udf
from gridloom.llm.crf import forward_backward
from gridloom.llm.sampling import sample_labelled_texts
from gridloom.llm.words import LETTERS, WordBatch, split_words

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MEAN_RUN_WORDS = 24
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 256
# Minimum fraction of a word's features seen in training for it to count towards any trained language.
_KNOWN_WORD_RATIO = 0.75


def extract_word_features(
    words: WordBatch, lexicons: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word form, hashed feature) pairs for character n-grams, affixes and lexicon membership."""
    char_to_form = offsets_to_row_indices(words.form_offsets)
    lengths = np.diff(words.form_offsets)
    forms, features = [], []

    def add_features(form_indices: np.ndarray, values: np.ndarray) -> None:
        template_salt = np.uint32(len(forms) * 0x632BE5AB & 0xFFFFFFFF)
        forms.append(form_indices)
        features.append(
            (values ^ template_salt) * _HASH_MULTIPLIER >> np.uint32(32 - _FEATURE_BITS)
        )

    ngrams = words.letters
    for n in range(1, _MAX_AFFIX_LENGTH + 1):
        if n <= _MAX_NGRAM_LENGTH:
            is_within_word = char_to_form[: len(ngrams)] == char_to_form[n - 1 :]
            add_features(char_to_form[n - 1 :][is_within_word], ngrams[is_within_word])
        eligible_forms = np.flatnonzero(lengths >= n)
        add_features(eligible_forms, ngrams[words.form_offsets[eligible_forms]])
        add_features(eligible_forms, ngrams[words.form_offsets[eligible_forms + 1] - n])
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + words.letters[n:]

    hashes = pa.array(words.form_hashes())
    for lexicon in lexicons:
        lexicon_forms = np.flatnonzero(pc.is_in(hashes, pa.array(lexicon)))
        add_features(lexicon_forms, np.zeros(len(lexicon_forms), np.uint32))
    return np.concatenate(forms), np.concatenate(features).astype(np.intp)


def _build_lexicon(texts: Sequence[str]) -> np.ndarray:
    """Return hashes of the words found in at least two texts. The rest serve as out-of-vocabulary examples."""
    words = split_words(texts, LETTERS)
    form_text_pairs = np.unique(
        words.forms.astype(np.int64) * len(texts)
        + offsets_to_row_indices(words.offsets)
    )
    return words.form_hashes()[np.bincount(form_text_pairs // len(texts)) >= 2]


def _split_random_runs(texts: Sequence[str], rng: np.random.Generator) -> list[str]:
    """Split texts into runs of words at random word boundaries."""
    words = split_words(texts, LETTERS)
    runs = []
    for text, (first, stop) in zip(
        texts, pairwise(words.offsets.tolist()), strict=True
    ):
        starts = words.starts[first:stop]
        boundaries = [
            *starts[:1],
            *starts[1:][rng.random(len(starts[1:])) < 1 / _MEAN_RUN_WORDS],
            len(text),
        ]
        runs += [text[start:end] for start, end in pairwise(boundaries)]
    return runs


def _sequence_start_mask(offsets: np.ndarray, n_words: int) -> np.ndarray:
    is_first = np.zeros(n_words + 1, bool)
    is_first[offsets] = True
    return is_first[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """CRF labels, lexicons and weights. Model size depends only on the training sample limit."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: Mapping[str, Sequence[str]],
        steps: int = 150,
        learning_rate: float = 0.25,
    ) -> LanguageModel:
        """Maximise the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
        rng, n = np.random.default_rng(0), len(sample)
        lexicons = [_build_lexicon(texts) for texts in sample.values()]
        model = cls(
            list(sample),
            lexicons,
            np.zeros((n, 1 << _FEATURE_BITS)),
            np.zeros((n, n)),
            np.zeros(n),
        )
        runs = [
            (run, label)
            for label, texts in enumerate(sample.values())
            for run in _split_random_runs(texts, rng)
        ]
        parameters = (model.weights, model.transitions, model.initial)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(steps if runs else 0):
            texts, labels = zip(
                *(runs[i] for i in rng.integers(len(runs), size=_RUNS_PER_STEP)),
                strict=True,
            )
            for parameter, sum_sq, grad in zip(
                parameters, accumulators, model._gradient(texts, labels), strict=True
            ):
                nonzero = np.flatnonzero(grad)
                sum_sq.flat[nonzero] += grad.flat[nonzero] ** 2
                parameter.flat[nonzero] += (
                    learning_rate * grad.flat[nonzero] / np.sqrt(sum_sq.flat[nonzero])
                )
        return model

    def _infer(
        self,
        words: WordBatch,
        forms: np.ndarray,
        features: np.ndarray,
        is_first: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(self.languages), len(words.forms)))
        for label, weights in enumerate(self.weights):
            scores[label] = np.bincount(forms, weights.take(features)).take(words.forms)
        return forward_backward(scores, is_first, self.transitions, self.initial)

    def _gradient(
        self, runs: Sequence[str], labels: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the features, transitions and initial labels."""
        words = split_words(runs, LETTERS)
        forms, features = extract_word_features(words, self.lexicons)
        true_labels = np.repeat(labels, np.diff(words.offsets))
        is_first = _sequence_start_mask(
            words.offsets[::_RUNS_PER_SEQUENCE], len(true_labels)
        )
        marginals, expected_transitions = self._infer(words, forms, features, is_first)

        errors = (true_labels == np.arange(len(self.languages))[:, None]) - marginals
        weight_grad = [
            np.bincount(
                features, np.bincount(words.forms, row)[forms], 1 << _FEATURE_BITS
            )
            for row in errors
        ]
        observed_transitions = np.zeros_like(self.transitions)
        np.add.at(
            observed_transitions, (true_labels[:-1], true_labels[1:]), ~is_first[1:]
        )
        return (
            np.array(weight_grad),
            observed_transitions - expected_transitions,
            errors[:, is_first].sum(axis=1),
        )

    def _words(self, texts: Sequence[str]) -> WordBatch:
        return split_words(
            [
                text if self.languages and any(map(str.isalpha, text)) else ""
                for text in texts
            ],
            LETTERS,
        )

    def word_probabilities(self, texts: Sequence[str]) -> tuple[WordBatch, np.ndarray]:
        """Return the words and their per-language probabilities. Texts without letters yield no words."""
        words = self._words(texts)
        is_first = _sequence_start_mask(words.offsets, len(words.forms))
        return (
            words,
            self._infer(words, *extract_word_features(words, self.lexicons), is_first)[
                0
            ],
        )

    def main_languages(self, texts: Sequence[str]) -> pa.StructArray:
        """Return each text's dominant language and the expected fraction of its words in that language."""
        words, marginals = self.word_probabilities(texts)
        text_indices = offsets_to_row_indices(words.offsets)
        totals = np.array(
            [
                np.zeros(len(texts)),
                *(np.bincount(text_indices, row, len(texts)) for row in marginals),
            ]
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=0)
        )
        scores = np.minimum(
            totals.max(axis=0) / np.maximum(np.diff(words.offsets), 1), 1
        ).round(9)
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def recognised_shares(
        self, texts: Sequence[str], languages: Sequence[str]
    ) -> np.ndarray:
        """Return the expected fraction of each text's words that are correctly labelled with one of `languages`.

        The CRF assigns label probabilities even to words in an unseen script, so unknown words score zero.
        """
        words = self._words(texts)
        forms, features = extract_word_features(words, self.lexicons)
        marginals = self._infer(
            words,
            forms,
            features,
            _sequence_start_mask(words.offsets, len(words.forms)),
        )[0]
        is_known = np.bincount(
            forms, self.weights.any(axis=0)[features]
        ) >= _KNOWN_WORD_RATIO * np.bincount(forms)
        word_probs = (
            marginals[np.isin(self.languages, languages)].max(axis=0, initial=0)
            * is_known[words.forms]
        )
        totals = np.bincount(
            offsets_to_row_indices(words.offsets), word_probs, len(texts)
        )
        return (totals / np.maximum(np.diff(words.offsets), 1)).round(9)

    def spans(self, texts: Sequence[str]) -> pa.ListArray:
        """Return each text's spans of consecutive words with the same most likely language."""
        words, marginals = self.word_probabilities(texts)
        marginals = np.vstack([np.zeros(len(words.forms)), marginals])
        labels = marginals.argmax(axis=0)
        run_offsets = find_run_offsets(labels, offsets_to_row_indices(words.offsets))
        fields = {
            "start": words.starts[run_offsets[:-1]],
            "end": words.ends[run_offsets[1:] - 1],
            "lang": pa.array([UNDETERMINED, *self.languages]).take(
                labels[run_offsets[:-1]]
            ),
            "score": np.add.reduceat(marginals.max(axis=0), run_offsets[:-1])
            / np.diff(run_offsets),
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(run_offsets, words.offsets), spans
        )


def train_language_model(
    docs: DataFrame,
    rows_per_label: int = 1000,
    max_chars: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on up to `rows_per_label` texts per language, each limited to `max_chars` characters.

    Rows with a null id, text or label are ignored, and duplicate rows count once. With no training
    data, the model labels every text as undetermined.
    """
    train_df = docs.select(
        docs[id_col], docs[text_col].cast("string"), docs[label_col].cast("string")
    )
    train_df = train_df.toDF("id", "text", "label")
    return LanguageModel.fit(
        sample_labelled_texts(
            train_df.drop("label"), train_df.drop("text"), rows_per_label, max_chars
        )
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (the expected fraction of words in that language) without a shuffle.

    Each text is scored as a single sequence, regardless of length. Null texts and texts without letters
    get `und` with score 0, and ties go to the label that sorts first. Duplicate rows get identical
    results, existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    model_bc = broadcast_model(model)
    language_udf = make_text_udf(
        lambda texts: model_bc.value.main_languages(texts), "lang string, score double"
    )
    predictions_df = docs.withColumn("lang_pred", language_udf(docs[text_col]))
    return predictions_df.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_spans`, an array of single-language spans with zero-based code point offsets.

    Null texts and texts without letters have no spans. Other edge cases match `identify_language`.
    """
    model_bc = broadcast_model(model)
    schema = "array<struct<start: long, end: long, lang: string, score: double>>"
    return docs.withColumn(
        "lang_spans",
        make_text_udf(lambda texts: model_bc.value.spans(texts), schema)(
            docs[text_col]
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows where `languages` (default: all trained) together cover at least `min_score` of the words.

    Rows are returned unchanged, including texts that switch between target languages. Texts mostly
    in another language or an unknown script are dropped, as are null texts and texts without letters.
    A model with no trained languages keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    model_bc = broadcast_model(model)
    target_languages = list(model.languages if languages is None else languages)
    score_udf = make_text_udf(
        lambda texts: model_bc.value.recognised_shares(texts, target_languages),
        "double",
    )
    return docs.filter(score_udf(docs[text_col]) >= min_score)
