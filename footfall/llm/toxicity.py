"""Score toxicity with a sentence-level support vector machine (SVM), using a string kernel and Nystrom landmarks.

The kernel (see ``footfall.llm.string_kernel``) covers every character of a sentence. It captures word order and matches
insults that are split, joined to other words or have characters inserted. Landmarks are character windows and words.
Training and inference share ``ToxicityModel.decisions``, and every sentence contributes to a document's score.

Labels may apply to sentences or whole documents. Every sentence in a clean document is a negative example, but a
toxic label only guarantees one toxic sentence. As in multiple-instance learning, training therefore alternates between
finding each document's highest-scoring sentence in Spark and refitting the SVM on those with their documents' labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from footfall.llm.arrays import find_equal_runs, find, mix64, slice_batches
from footfall.llm.corpus import prepare_corpus_for_udfs, named, python_job
from footfall.llm.linear import fit_logistic, fit_svm, sigmoid
from footfall.llm.sentences import split_sentences
from footfall.llm.string_kernel import Landmarks, StringSlices
from footfall.llm.words import WordBatch, hash_ngrams
from footfall.runtime import materialize, repartition_if_needed

MAX_LANDMARKS = 1024
# Length of a landmark window, in characters.
WINDOW_SIZE = 6
# Order of the norm used to pool sentence scores. It is high so that many weak matches do not add up to one insult.
POOLING_NORM_ORDER = 4

_WORDS_PER_WINDOW = 8
_TRAINING_PASSES = 2
# A word in a toxic sentence counts as an insult if it scores highest there or reaches this decision value on its own.
_INSULT_THRESHOLD = -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """SVM landmarks and kernel ``coefficients``, plus the calibration that maps pooled scores to log-odds."""

    windows: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    slope: float = 0.0
    intercept: float = -4.0

    def decisions(self, sentences: StringSlices) -> np.ndarray:
        """Return SVM decision values: positive for toxic sentences, and -1 for those that match no landmark."""
        return (
            Landmarks(self.windows, self.words).apply(
                sentences, np.array(self.coefficients)
            )
            - 1
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = 3000,
    landmarks: int = 64,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train a model on at most ``sample_per_class`` documents per class, sampled by a hash of their ids.

    Null labels and labels without a document are ignored, and conflicting labels resolve to toxic. With no toxic
    examples, the model predicts everything as clean. If sentences in a document tie, the first is used for training.
    ``landmarks`` is the number of windows: each insult needs two or three, and scoring time grows with the count.
    Up to eight times as many word landmarks are added, at negligible cost.
    """
    if not 1 <= landmarks <= MAX_LANDMARKS:
        raise ValueError(f"landmarks must be between 1 and {MAX_LANDMARKS}")
    doc_labels = labels.select(
        named(id_col).cast("long").alias("doc_id"),
        named(label_col).cast("boolean").alias("toxic"),
    )
    with python_job(docs.sparkSession):
        sample = repartition_if_needed(
            _sample_training_texts(
                prepare_corpus_for_udfs(docs, id_col, text_col),
                doc_labels,
                sample_per_class,
            )
        )
        model = _build_initial_model(sample, landmarks)
        if not model.coefficients:
            return model
        clean: dict[str, None] = {}
        words_per_pass = landmarks * _WORDS_PER_WINDOW // 2 // _TRAINING_PASSES
        for _ in range(_TRAINING_PASSES):
            scored_rows = _score_sample(sample, model)
            clean |= {row["sentence"]: None for row in scored_rows if not row["toxic"]}
            toxic = [row["sentence"] for row in scored_rows if row["toxic"]]
            word_scores = _score_words(model, [*toxic, *clean])
            # Add high-scoring words as landmarks so the model can learn which of them are false positives.
            words = tuple(dict.fromkeys([*model.words, *word_scores]))[
                : len(model.words) + words_per_pass
            ]
            insults = list(_extract_insults(toxic, word_scores))
            obfuscated = [_obfuscate_word(word, i) for i, word in enumerate(insults)]
            model = _fit_svm(
                model.windows,
                words,
                toxic + obfuscated,
                [*clean, *_generate_hard_negatives(insults)],
                cost,
            )
        return _calibrate(model, _score_sample(sample, model))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` in [0, 1], and ``predicted`` label (1 if ``score >= 0.5``).

    Every sentence contributes, including duplicates, and there is no limit on text or word length. Null or empty text
    has no evidence of toxicity and gets a low score; see ``footfall.llm.corpus`` for other edge cases.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences, doc_idx = split_sentences(batch["text"])
            log_odds = (
                model.slope
                * _pool_sentence_scores(model.decisions(sentences), doc_idx, len(batch))
                + model.intercept
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": sigmoid(log_odds)}
            )

    scores = prepare_corpus_for_udfs(docs, id_col, text_col).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    with python_job(docs.sparkSession) as persist_result:
        return persist_result(scores.withColumn("predicted", expr("int(score >= 0.5)")))


def _pool_sentence_scores(
    decisions: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return, per document, the square root of the p-norm of its decision values' excess over the negative margin."""
    return np.bincount(
        doc_idx, (decisions + 1).clip(min=0) ** POOLING_NORM_ORDER, num_docs
    ) ** (0.5 / POOLING_NORM_ORDER)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample ``doc_id, text, toxic`` rows, deduplicated within each class by minimum shingle hash. Otherwise every
    word of a heavily duplicated toxic document would look like an insult."""

    def add_min_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"])
            hashes_by_doc = np.split(words.hashes(), words.bounds[1:-1])
            min_hashes = [
                hash_ngrams(hashes, 5)[: max(1, len(hashes) - 4)]
                .view(np.int64)
                .min(initial=1 << 62)
                for hashes in hashes_by_doc
            ]
            yield batch.append_column("shingle", pa.array(min_hashes))

    valid_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    toxic, clean = (
        valid_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    with_shingle = sampled.mapInArrow(
        add_min_shingle, "doc_id long, text string, toxic boolean, shingle long"
    )
    deduplicated = with_shingle.groupBy("shingle", "toxic").agg(
        expr("min(doc_id) AS doc_id"), expr("min_by(text, doc_id) AS text")
    )
    return materialize(deduplicated.drop("shingle"))


def _extract_windows_and_words(
    texts: pa.Array,
) -> tuple[StringSlices, np.ndarray, np.ndarray]:
    """Return each document's distinct windows and words, with their document indices and hashes (odd for words)."""
    sentences, sentence_to_doc = split_sentences(texts)
    (windows, window_to_sentence), (words, word_to_sentence) = (
        sentences.windows(WINDOW_SIZE),
        sentences.words(),
    )
    doc_idx = sentence_to_doc[np.append(window_to_sentence, word_to_sentence)]
    hashes = np.append(windows.hashes() & ~1, words.hashes() | 1)
    _, unique_idx = np.unique(hashes + mix64(doc_idx).view(np.int64), return_index=True)
    starts = np.append(windows.starts, words.starts)
    sizes = np.append(windows.sizes, words.sizes)
    return (
        StringSlices(sentences.characters, starts[unique_idx], sizes[unique_idx]),
        doc_idx[unique_idx],
        hashes[unique_idx],
    )


def _find_landmark_candidates(
    sample: DataFrame, max_windows: int, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the windows and words most predictive of toxicity, and their purity scores."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, doc_idx, hashes = _extract_windows_and_words(batch["text"])
            unique_hashes, hash_idx, doc_counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
            toxic_counts = np.bincount(hash_idx[is_toxic], minlength=len(unique_hashes))
            yield pa.record_batch(
                {
                    "hash": unique_hashes,
                    "in_toxic": toxic_counts,
                    "in_clean": doc_counts - toxic_counts,
                }
            )

    length_exprs = [
        expr(f"sum(if({condition}, length(text), 0))")
        for condition in ("toxic", "NOT toxic")
    ]
    toxic_chars, clean_chars = sample.agg(*length_exprs).first()
    purity_expr = f"sum(in_toxic) / (sum(in_toxic) + sum(in_clean) * {4 * (toxic_chars or 1) / (clean_chars or 1)}D + 2) AS purity"
    class_counts = sample.mapInArrow(
        count_by_class, "hash long, in_toxic long, in_clean long"
    )
    scored = materialize(
        class_counts.groupBy("hash").agg(expr(purity_expr)).filter("purity > 0")
    )
    top_windows, top_words = (
        scored.filter(f"hash & 1 = {parity}")
        .orderBy(desc("purity"), "hash")
        .limit(limit)
        for parity, limit in enumerate([max_windows, max_words])
    )
    candidates = top_windows.union(top_words).toArrow().sort_by("hash")
    return candidates["hash"].to_numpy(), candidates["purity"].to_numpy()


def _build_initial_model(sample: DataFrame, max_windows: int) -> ToxicityModel:
    """Select landmarks from the candidates and weight each by its purity.

    Windows are selected greedily by their coverage of toxic documents. A document's weight is halved for each selected
    window it contains, so that rare insults are also covered.
    """
    candidate_hashes, purities = _find_landmark_candidates(
        sample, max_windows * _WORDS_PER_WINDOW, max_windows * _WORDS_PER_WINDOW // 2
    )
    if not len(candidate_hashes):
        return ToxicityModel()

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            slices, doc_idx, hashes = _extract_windows_and_words(batch["text"])
            candidate_idx = find(candidate_hashes, hashes)
            matches = np.flatnonzero(candidate_idx >= 0)
            matched_texts = pa.array(map(slices.spelled, matches), pa.string())
            yield pa.record_batch(
                {
                    "id": batch["doc_id"].take(doc_idx[matches]),
                    "number": candidate_idx[matches],
                    "text": matched_texts,
                }
            )

    occurrences = (
        sample.filter("toxic")
        .mapInArrow(find_occurrences, "id long, number long, text string")
        .toArrow()
    )
    occurrences = occurrences.sort_by([("number", "ascending"), ("id", "ascending")])
    candidate_idx, (doc_ids, doc_idx) = occurrences["number"].to_numpy(), np.unique(
        occurrences["id"].to_numpy(), return_inverse=True
    )
    candidate_texts = (
        occurrences["text"].take(find_equal_runs(candidate_idx)[0]).to_pylist()
    )
    is_word = candidate_hashes & 1 == 1
    scores = purities**4
    doc_weights = np.ones(len(doc_ids))
    is_excluded = is_word.copy()
    selected = []
    while len(selected) < max_windows and not is_excluded.all():
        selected.append(
            np.where(
                is_excluded,
                -1,
                np.bincount(candidate_idx, doc_weights[doc_idx]) * scores,
            ).argmax()
        )
        is_excluded[selected[-1]] = True
        doc_weights[doc_idx[candidate_idx == selected[-1]]] /= 2
    windows, words = (
        tuple(candidate_texts[i] for i in indices)
        for indices in (selected, np.flatnonzero(is_word))
    )
    # Contributions from similar landmarks add up, so normalize each by its total kernel similarity.
    similarity_sums = (
        Landmarks(windows, words).kernel(StringSlices.of(windows + words)).sum(axis=1)
    )
    return ToxicityModel(
        windows,
        words,
        tuple(
            (np.append(scores[selected], scores[is_word]) / similarity_sums).tolist()
        ),
    )


def _score_sample(sample: DataFrame, model: ToxicityModel) -> list[dict]:
    """Return the label, pooled ``evidence`` and most toxic ``sentence`` of each document with letters, sorted by id."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences, doc_idx = split_sentences(batch["text"])
            decisions = model.decisions(sentences)
            top_idx = np.lexsort((-decisions, doc_idx))[find_equal_runs(doc_idx)[0]]
            scored = batch.select(["doc_id", "toxic"]).append_column(
                "evidence", _pool_sentence_scores(decisions, doc_idx, len(batch))
            )
            top_sentences = pa.array(map(sentences.spelled, top_idx), pa.string())
            yield scored.take(doc_idx[top_idx]).append_column("sentence", top_sentences)

    scored = sample.mapInArrow(
        score_batches, "doc_id long, toxic boolean, evidence double, sentence string"
    )
    return scored.toArrow().sort_by("doc_id").to_pylist()


def _split_padded_words(sentence: str) -> list[str]:
    return [f" {word} " for word in sentence.split(" ")[1:-1]]


def _score_words(model: ToxicityModel, sentences: list[str]) -> dict[str, float]:
    """Score each distinct word in isolation and return the decision values in descending order."""
    words = sorted(
        {word for sentence in sentences for word in _split_padded_words(sentence)}
    )
    decisions = model.decisions(StringSlices.of(words))
    return {words[i]: decisions[i] for i in np.argsort(-decisions, kind="stable")}


def _extract_insults(
    toxic_sentences: list[str], word_scores: dict[str, float]
) -> Iterator[str]:
    for words in filter(None, map(_split_padded_words, toxic_sentences)):
        threshold = min(_INSULT_THRESHOLD, max(map(word_scores.get, words)))
        yield from (
            word for word in dict.fromkeys(words) if word_scores[word] >= threshold
        )


def _obfuscate_word(word: str, index: int) -> str:
    """Split the word, insert a letter, or wrap it in letters, so the model learns to match its subsequences."""
    seed = zlib.crc32(f"{index}{word}".encode())
    pos = 2 + seed % max(1, len(word) - 3)
    letter = chr(ord("a") + seed // 256 % 26)
    variants = (
        f"{word[:pos]} {word[pos:]}",
        f"{word[:pos]}{letter}{word[pos:]}",
        f" {letter}{word.strip()}{letter} ",
    )
    return variants[index % len(variants)]


def _generate_hard_negatives(insults: list[str]) -> Iterator[str]:
    """Swap each insult's halves so the model learns that fragments are clean, unless a half is itself an insult."""
    known_insults = set(insults)
    for word in insults:
        middle = (len(word) + 1) // 2
        prefix = f"{word[:middle]} "
        suffix = f" {word[middle:]}"
        if suffix.strip() and known_insults.isdisjoint([prefix, suffix]):
            yield suffix + prefix[1:]


def _fit_svm(
    windows: tuple[str, ...],
    words: tuple[str, ...],
    toxic: list[str],
    clean: list[str],
    cost: float,
) -> ToxicityModel:
    """Fit the SVM on the sentences' Nystrom features."""
    landmarks = Landmarks(windows, words)
    projection = landmarks.projection()
    features = landmarks.kernel(StringSlices.of(toxic + clean)) @ projection
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    return ToxicityModel(
        windows, words, tuple((projection @ fit_svm(features, labels, cost)).tolist())
    )


def _calibrate(model: ToxicityModel, scored_rows: list[dict]) -> ToxicityModel:
    """Fit Platt scaling to the pooled scores. Two synthetic examples on the SVM margins stabilize small samples."""
    evidence = np.array([0.0, 2.0, *(row["evidence"] for row in scored_rows)])
    labels = np.array([0.0, 1.0, *(row["toxic"] for row in scored_rows)])
    slope, bias = fit_logistic(
        np.stack([evidence - 1, np.ones(len(labels))], axis=1),
        labels,
        np.ones(len(labels)),
        0.5,
    )
    return replace(model, slope=float(slope), intercept=float(bias - slope))
