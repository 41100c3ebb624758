"""Train the toxicity model on labelled sentences or labelled documents.

With only document labels, sentence labels are inferred by multiple-instance learning (Andrews et
al., 2002): every sentence of a clean document is clean, and the highest-scoring sentence of a toxic
document is toxic. Training alternates between mining those sentences and fitting the SVM.
"""

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    split,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from signalframe.lineage import write_and_aggregate
from signalframe.llm.arrays import to_list_array, is_run_start
from signalframe.llm.documents import doc_id, valid_utf8_text
from signalframe.llm.logistic import fit_logistic
from signalframe.llm.samples import sample_by_hash, sample_labelled_ids
from signalframe.llm.sentences import Sentences, distinct_words
from signalframe.llm.shuffles import saved
from signalframe.llm.string_kernel import LandmarkKernel
from signalframe.llm.tasks import with_computed_columns
from signalframe.llm.toxicity import ToxicityModel, score_toxicity
from signalframe.llm.words import Words
from signalframe.session import get_shuffle_partitions

# Maximum lengths of landmark words and example sentences, to bound the training cost.
LANDMARK_CHARS = 40
EXAMPLE_CHARS = 2000

STEM_CHARS = 5
SHINGLE_WORDS = 5
MINING_STEPS = 2
NON_TOXIC_TEXTS = 200
SENTENCES_PER_STEP = 500
MAX_NEWTON_ITERATIONS = 50
ERROR_COST = 3.0

# Cap on a stem's log-likelihood ratio; about one stem in 100,000 reaches it by chance.
FULL_EVIDENCE = 10.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_sentences: int = 1500,
    landmark_count: int = 512,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_documents`` per class are sampled, near-duplicates are removed, and the full texts
    are mined in Spark for their highest-scoring sentences. Each mining step adds up to
    ``max_sentences`` per class to the training set. The mined clean sentences are hard negatives,
    used alongside up to ``max_sentences`` random negatives. If a class has no text, or no word is
    associated with the toxic class, the model predicts clean for every input.
    """
    spark = docs.sparkSession
    toxic_ids, clean_ids = (
        sample_labelled_ids(labels, "toxic", label, max_documents) for label in (1, 0)
    )
    sample = saved(
        docs.select(doc_id(), valid_utf8_text().alias("text"))
        .join(broadcast(toxic_ids.union(clean_ids)), "doc_id")
        .select(
            "label", "text", _min_shingle_hash(split("text", r"\s+")).alias("family")
        )
        .groupBy("label", "family")
        .agg(F.min("text").alias("text"))
        .repartition(get_shuffle_partitions(spark), "family")
        .drop("family")
    )
    word_scores = _select_discriminative_words(sample, landmark_count)
    if not word_scores:
        return ToxicityModel([], [], -1.0)

    def filter_valid_sentences(df: DataFrame) -> DataFrame:
        return df.filter(length("sentence").between(1, EXAMPLE_CHARS)).distinct()

    sentence_col = explode(split("text", r"[.!?]\s|\n")).alias("sentence")
    clean_texts = sample_by_hash(sample.filter("label = 0"), "text", NON_TOXIC_TEXTS)
    negatives = sample_by_hash(
        filter_valid_sentences(clean_texts.select(sentence_col)),
        "sentence",
        max_sentences,
    )
    examples = {row.sentence: 0 for row in negatives.collect()}
    # Initialize word weights from their likelihood ratios, normalized so that a cluster of similar
    # words has the same total weight as an isolated word.
    seed_words = list(word_scores)
    log_ratios = np.array(list(word_scores.values()))
    ratios = np.exp(log_ratios - log_ratios.max())
    cluster_shares = ratios / np.maximum(
        ratios @ LandmarkKernel(seed_words).matrix(seed_words), ratios
    )
    seed_weights = (ratios * cluster_shares).tolist()
    model = ToxicityModel(seed_words, seed_weights, 0.0)
    for _ in range(MINING_STEPS):
        scored = score_toxicity(sample, model).withColumnRenamed(
            "worst_sentence", "sentence"
        )
        candidates = saved(filter_valid_sentences(scored.drop("text")))
        positives = sample_by_hash(
            candidates.filter("label = 1"), "sentence", max_sentences
        )
        hard_negatives = candidates.filter("label = 0").orderBy(
            desc("toxicity"), "sentence"
        )
        for row in positives.union(hard_negatives.limit(max_sentences)).collect():
            examples[row.sentence] = min(row.label, examples.get(row.sentence, 1))
        model = train_toxicity_model(
            sorted(examples.items()), landmark_count, seed_words, seed_weights
        )
        if not model.landmarks:
            return model

    doc_features = score_toxicity(sample, model).select("label", "evidence")
    table = sample_by_hash(doc_features, "evidence", 2 * max_documents).toArrow()
    features = np.stack(table["evidence"].to_numpy())
    targets = table["label"].to_numpy()
    pooling = fit_logistic(
        features, targets, np.ones(len(targets)), np.array(model.pooling)
    )
    return replace(model, pooling=tuple(pooling.tolist()))


def train_toxicity_model(
    examples: Sequence[tuple[str, int]],
    landmark_count: int = 512,
    seed_words: Sequence[str] = (),
    seed_weights: Sequence[float] = (),
) -> ToxicityModel:
    """Fit the SVM on sentences labelled 0 or 1, augmented with misspelt copies of the toxic ones.

    Half of the landmarks come from ``seed_words``, or by default from the words most typical of the
    toxic sentences. The other half are the most similar words from clean sentences.
    ``seed_weights`` defines one extra shared feature, so that rare insults pool their examples
    instead of losing weight to words that co-occur with them by chance.
    """
    parsed = Sentences.of(pa.array([sentence for sentence, _ in examples], pa.string()))
    segments = parsed.spelled(
        pa.array(range(len(parsed.text_numbers)), pa.int64())
    ).to_pylist()
    offsets = np.searchsorted(parsed.text_numbers, np.arange(len(examples) + 1))
    normalized = [" ".join(segments[start:end]) for start, end in pairwise(offsets)]
    toxic, clean = (
        [
            sentence
            for sentence, (_, label) in zip(normalized, examples)
            if sentence and label == target
        ]
        for target in (1, 0)
    )
    if not toxic or not clean:
        return ToxicityModel([], [], -1.0)

    kernel = LandmarkKernel(_select_landmarks(toxic, clean, seed_words, landmark_count))
    weight_by_word = dict(zip(seed_words, seed_weights))
    prior_weights = [weight_by_word.get(word, 0.0) for word in kernel.landmarks]
    projection = np.column_stack([kernel.nystrom_map(), prior_weights])
    sentences = [*clean, *toxic, *map(_add_typos, toxic)]
    features = np.ones((len(sentences), projection.shape[1] + 1))
    for start in range(0, len(sentences), SENTENCES_PER_STEP):
        words = Words.of(pa.array(sentences[start : start + SENTENCES_PER_STEP]))
        sentence_ids, codes = distinct_words(words)
        kernel_matrix = kernel.matrix(words.spellings.to_pylist())
        codes_by_sentence = np.split(
            codes, np.flatnonzero(is_run_start(sentence_ids))[1:]
        )
        sums = np.array(
            [kernel_matrix[word_codes].sum(axis=0) for word_codes in codes_by_sentence]
        )
        features[start : start + len(sums), :-1] = sums @ projection
    solution = _solve_svm(
        features, np.where(np.arange(len(sentences)) < len(clean), -1.0, 1.0)
    )
    weights = projection @ solution[:-1]
    return ToxicityModel(kernel.landmarks, weights.tolist(), float(solution[-1]))


def _solve_svm(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss in the primal by Newton steps (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - targets * (features @ weights), 0)
        return weights @ weights / 2 + ERROR_COST * slack @ slack

    weights = np.zeros(features.shape[1])
    ridge = np.eye(len(weights)) / (2 * ERROR_COST)
    for _ in range(MAX_NEWTON_ITERATIONS):
        is_support = targets * (features @ weights) < 1
        support = features[is_support]
        step = (
            np.linalg.solve(
                support.T @ support + ridge, support.T @ targets[is_support]
            )
            - weights
        )
        while np.abs(step).max() > 1e-9 and objective(weights + step) >= objective(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        weights += step
    return weights


def _min_shingle_hash(words: Column) -> Column:
    """Compute a MinHash that near-duplicates usually share. Keeping them would skew word scores."""

    def min_hash(tokens: Column) -> Column:
        shingles = transform(
            tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, SHINGLE_WORDS))
        )
        return array_min(shingles)

    return transform(array(words), min_hash)[0]


def _select_discriminative_words(sample: DataFrame, count: int) -> dict[str, float]:
    """Return the ``count`` words that best separate toxic from clean documents, with their scores.

    A word's score is the highest log-likelihood ratio among its stems (character n-grams of length
    ``STEM_CHARS``). Counting stems pools the variants of an insult, each of which may be too rare
    to be significant. Scores are capped at ``FULL_EVIDENCE``, and ties are broken by frequency.
    """

    def extract_distinct_words(texts: pa.Array) -> list[pa.Array]:
        parsed = Sentences.of(texts)
        sentence_offsets = np.searchsorted(
            parsed.text_numbers, np.arange(len(texts) + 1)
        )
        text_ids, codes = distinct_words(
            replace(parsed.words, offsets=parsed.words.offsets[sentence_offsets])
        )
        word_offsets = np.searchsorted(text_ids, np.arange(len(sentence_offsets)))
        return [to_list_array(parsed.words.spellings.take(codes), word_offsets)]

    toxic, clean = col("toxic"), col("clean")
    word_counts, base_rate = write_and_aggregate(
        with_computed_columns(
            sample,
            [col("text")],
            extract_distinct_words,
            "words array<string>",
            drop=["text"],
        )
        .select("label", explode("words").alias("word"))
        .filter(length("word") <= LANDMARK_CHARS)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")),
        (zeroifnull(F.sum(toxic)) + 1) / (zeroifnull(F.sum(toxic + clean)) + 2),
    )

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(observed / (toxic + clean) / expected_rate))

    padded = concat(lit(" "), "word", lit(" "))
    positions = sequence(lit(1), greatest(length(padded) - STEM_CHARS + 1, lit(1)))
    stem = substring(padded, col("place"), STEM_CHARS)
    stems = word_counts.withColumn("place", explode(positions)).withColumn("stem", stem)
    log_ratio = log_ratio_term(toxic, base_rate) + log_ratio_term(clean, 1 - base_rate)
    stem_scores = (
        stems.groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic > clean)
        .select("stem", least(log_ratio, lit(FULL_EVIDENCE)).alias("evidence"))
    )
    ranked_words = (
        stems.filter(toxic > clean)
        .join(stem_scores, "stem", "left")
        .groupBy("word", "toxic")
        .agg(zeroifnull(F.max("evidence")).alias("evidence"))
        .orderBy(desc("evidence"), toxic.desc(), "word")
    )
    return {row.word: row.evidence for row in ranked_words.limit(count).collect()}


def _select_landmarks(
    toxic: list[str], clean: list[str], seed_words: Sequence[str], count: int
) -> list[str]:
    toxic_counts, clean_counts = (
        Counter(
            word
            for text in texts
            for word in set(text.split())
            if len(word) <= LANDMARK_CHARS
        )
        for texts in (toxic, clean)
    )
    ranked_words = sorted(
        toxic_counts,
        key=lambda word: (-toxic_counts[word] / (clean_counts[word] + 1), word),
    )
    toxic_words = list(seed_words or ranked_words)[: count - count // 2]
    clean_words = sorted(clean_counts.keys() - set(toxic_words))
    similarities = [
        block.max(axis=1, initial=0)
        for block in LandmarkKernel(toxic_words).blocks(clean_words)
    ]
    nearest = np.argsort(-np.concatenate(similarities), kind="stable")[: count // 2]
    return [*toxic_words, *(clean_words[i] for i in nearest)]


def _add_typos(sentence: str) -> str:
    """Insert a random character from the sentence into each of its words."""
    rng = random.Random(sentence)
    letters = sentence.replace(" ", "")
    insertions = [(word, rng.randint(1, len(word))) for word in sentence.split()]
    return " ".join(
        word[:pos] + rng.choice(letters) + word[pos:] for word, pos in insertions
    )
