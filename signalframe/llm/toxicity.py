"""Toxicity scoring with a sentence-level string-kernel SVM and a Nystroem approximation.

The kernel between two sentences is the sum of the subsequence kernel over their distinct words, so
an insult is detected at any position, even if it is misspelt. The landmarks are single words, so
the decision function decomposes into one term per word and scoring evaluates the kernel once per
distinct word. A document's score is based on its most toxic sentence, adjusted for its toxic and
total sentence counts using weights learned from the labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from signalframe.llm.arrays import to_list_array, is_run_start
from signalframe.llm.documents import valid_utf8_text
from signalframe.llm.logistic import sigmoid
from signalframe.llm.sentences import Sentences, distinct_words
from signalframe.llm.string_kernel import LandmarkKernel
from signalframe.llm.tasks import cache_per_worker, with_computed_columns
from signalframe.llm.words import WordCache

THRESHOLD = 0.5

# A sentence on the SVM margin scores about 0.95 or 0.05.
SCORE_SLOPE = 3.0
MAX_POOLING_WEIGHTS = (SCORE_SLOPE, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """SVM parameters. A sentence's margin is ``bias`` plus its weighted landmark kernel values.

    ``pooling`` holds the weights of the document-level features (``evidence``): the maximum margin,
    the log of the expected toxic sentence count, the log of the sentence count, and an intercept.
    """

    landmarks: list[str]
    weights: list[float]
    bias: float
    pooling: tuple[float, ...] = MAX_POOLING_WEIGHTS


class Scorer:
    """Applies a model to batches of texts, caching each word's contribution to the margin."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._kernel = LandmarkKernel(model.landmarks)
        self._word_weights = WordCache(self._weigh)

    def __call__(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's score, most toxic sentence and pooling features."""
        sentences = Sentences.of(texts)
        sentence_ids, codes = distinct_words(sentences.words)
        weights = self._word_weights(sentences.words.spellings).to_numpy()
        margins = np.round(
            self._model.bias + np.bincount(sentence_ids, weights[codes]), 9
        )
        text_ids = sentences.text_numbers
        order = np.lexsort((-margins, text_ids))
        top_sentence_ids = order[is_run_start(text_ids[order])]
        worst_ids = np.full(len(texts), -1)
        worst_ids[text_ids[top_sentence_ids]] = top_sentence_ids

        expected_toxic = np.bincount(
            text_ids, sigmoid(2 * SCORE_SLOPE * margins), len(texts)
        )
        log_counts = np.log1p(
            [expected_toxic, np.bincount(text_ids, minlength=len(texts))]
        )
        features = np.column_stack(
            [np.append(margins, -1)[worst_ids], *log_counts, np.ones(len(texts))]
        )
        return [
            np.where(worst_ids < 0, 0.0, sigmoid(features @ self._model.pooling)),
            sentences.spelled(pa.array(worst_ids, mask=worst_ids < 0)),
            to_list_array(
                features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
            ),
        ]

    def _weigh(self, words: pa.Array) -> pa.Array:
        blocks = self._kernel.blocks(words.to_numpy(zero_copy_only=False))
        return pa.array(
            np.concatenate([block @ self._model.weights for block in blocks])
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), the normalized ``worst_sentence`` and the ``evidence`` features.

    Only ``text`` is read, and rows are scored independently. Null text, or text with no letters or
    digits, scores 0 with an empty sentence. All other columns pass through.
    """
    get_scorer = cache_per_worker(docs.sparkSession, lambda: Scorer(model))
    schema = "toxicity double, worst_sentence string, evidence array<double>"
    return with_computed_columns(
        docs, [valid_utf8_text()], lambda texts: get_scorer()(texts), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")
