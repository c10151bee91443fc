"""Toxicity scoring with a factorization machine over hashed terms.

Terms are a text's lowercased words and their stems, represented as 64-bit hashes. The model learns
a weight per term plus pairwise interactions, such as an insult co-occurring with the name of a
group. Spark counts the terms in the labelled documents and keeps the most discriminative ones,
along with the most frequent ones, which may matter only in interactions. The model is fitted on a
bounded sample, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm import arrays
from meterfold.llm.documents import KEY, select_keyed_text, readable
from meterfold.llm.factorization import FactorizationMachine, TrainingConfig
from meterfold.llm.tasks import apply_in_slices
from meterfold.operators.relational import aggregate
from meterfold.sources.scratch import materialize, scratch_scope

_STEM_BYTES = (4, 6)
_FEATURES_PER_TERM = 3
# A term is low-density in a text that has more than this many words per occurrence of the term.
_BACKGROUND_WORDS = 250
# Each weight's penalty is this value divided by its term's squared log-likelihood ratio (LLR)
# statistic, as in the adaptive lasso.
_WEIGHT_PENALTY = 20.0
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Latin-1, general and ideographic punctuation, treated as word separators like ASCII punctuation.
_UNICODE_PUNCTUATION = "[\u0080-\u00bf\u2000-\u206f\u3000-\u3003]"


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample and the vocabulary.

    At most ``max_examples`` distinct labelled texts are sampled by hash. The vocabulary contains
    the ``common_terms`` most frequent terms, plus at most ``telling_terms`` discriminative terms
    whose log-likelihood ratio statistic against the label is at least ``min_evidence``.
    """

    max_examples: int = 30_000
    telling_terms: int = 8192
    common_terms: int = 256
    min_evidence: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with three binary features for each of the hashed ``terms``.

    The features indicate whether the term is present, repeated, and low-density for the text's
    length. This lets the model learn whether one toxic word counts as much in a long text as in a
    short one.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using the full text as the only input.

        Null and empty texts score the same as a text with no in-vocabulary terms. Identical texts
        get identical scores.
        """
        vocab = pd.Index(self.terms)
        return apply_in_slices(
            lambda texts: pa.array(
                self.machine.probabilities(*_extract_features(texts, vocab))
            ),
            "double",
            readable(text),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. Fails if ``path`` already exists."""
        params = {"terms": self.terms, **vars(self.machine)}
        table = pa.table({name: [values.ravel()] for name, values in params.items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        shape = (len(row.factors) // max(len(row.weights), 1), len(row.weights))
        machine = FactorizationMachine(
            np.array(row.bias), np.array(row.weights), np.reshape(row.factors, shape)
        )
        return cls(np.array(row.terms, np.int64), machine)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``documents`` joined by ``doc_id`` to ``labels`` with ``toxic`` 1 or 0.

    Null labels, null ids, unmatched labels and all other columns are ignored. Identical texts are
    deduplicated into one example, which is toxic if at least half of its labels are. With no
    training examples, every text scores 0.1. The result is deterministic regardless of how the
    input is partitioned.
    """
    texts = select_keyed_text(documents).withColumn("text", readable("text"))
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS int) AS mark").where(
        "mark IN (0, 1)"
    )
    deduplicated = aggregate(
        texts.select(*KEY).join(valid_labels, "doc_id"),
        ["version"],
        "min(doc_id) AS doc_id",
        "int(avg(mark) >= 0.5) AS toxic",
    )
    with scratch_scope(documents.sparkSession):
        sampled_labels = materialize(
            deduplicated.orderBy("version").limit(sampling.max_examples)
        )
        examples = materialize(texts.join(F.broadcast(sampled_labels), KEY))
        terms, llr = _build_vocabulary(examples, sampling)
        vocab = pd.Index(terms)
        features = apply_in_slices(
            lambda batch: arrays.to_list_array(*_extract_features(batch, vocab)),
            "array<int>",
            "text",
        )
        features_df = examples.select("version", "toxic", features.alias("features"))
        sample = features_df.distinct().toArrow().sort_by("version")
    feature_lists = sample["features"].combine_chunks()
    machine = FactorizationMachine.fit(
        feature_lists.flatten().to_numpy(),
        arrays.sizes_to_bounds(feature_lists.value_lengths().to_numpy()),
        sample["toxic"].to_numpy(),
        np.tile(_WEIGHT_PENALTY / np.maximum(llr, 1) ** 2, _FEATURES_PER_TERM),
        training,
    )
    return ToxicityModel(terms, machine)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged.

    Each row is scored independently on its text, so duplicates and null ids need no special
    handling and column names cannot collide. A score equal to the threshold counts as toxic. Empty
    input gives empty output.
    """
    return documents.where(model.score("text") < threshold)


def _build_vocabulary(
    examples: DataFrame, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms in ascending order and their LLR statistics against the label."""
    n_total, n_toxic = examples.selectExpr(
        "count(*)", "coalesce(sum(toxic), 0)"
    ).first()
    terms = apply_in_slices(_distinct_terms, "array<long>", "text")
    occurrences = examples.select("toxic", F.explode_outer(terms).alias("term"))
    counts = aggregate(
        occurrences, ["term"], "count(term) AS texts", "sum(toxic) AS toxic"
    )
    counts = materialize(counts.where("texts > 1"))

    def cell_llr(observed: Column, row_total: Column, label_total: int) -> Column:
        contribution = observed * F.log(observed * n_total / (row_total * label_total))
        return F.when(observed > 0, contribution).otherwise(0)

    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    llr = 2 * (
        cell_llr(toxic_freq, doc_freq, n_toxic)
        + cell_llr(doc_freq - toxic_freq, doc_freq, n_total - n_toxic)
        + cell_llr(n_toxic - toxic_freq, n_total - doc_freq, n_toxic)
        + cell_llr(
            n_total - n_toxic - doc_freq + toxic_freq,
            n_total - doc_freq,
            n_total - n_toxic,
        )
    )
    scored = counts.withColumn("evidence", llr)
    discriminative = (
        scored.where(F.col("evidence") >= sampling.min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(sampling.telling_terms)
    )
    frequent = scored.orderBy(doc_freq.desc(), "term").limit(sampling.common_terms)
    selected = discriminative.union(frequent).select("term", "evidence").toArrow()
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["evidence"].to_numpy()[first_indices]


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the row index of each, and the word count per text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    data, bounds = arrays.to_utf8(normalized)
    starts, ends, word_bounds = arrays.find_runs(_IS_WORD_BYTE.take(data), bounds)
    row_ids = arrays.group_indices(word_bounds)
    hashes = [arrays.span_hashes(data, starts, ends)]
    hash_row_ids = [row_ids]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(ends - starts > size)
        hashes.append(
            ~arrays.span_hashes(data, starts[long_words], starts[long_words] + size)
        )
        hash_row_ids.append(row_ids[long_words])
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(hash_row_ids),
        np.diff(word_bounds),
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    hashes, row_ids, _ = _hash_terms(texts)
    term_ids, terms = pd.factorize(hashes)
    term_ids, bounds = _deduplicate_per_row(row_ids << 32 | term_ids, len(texts))
    return arrays.to_list_array(terms[term_ids], bounds)


def _extract_features(
    texts: pa.Array, vocab: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as a flat array with row offsets."""
    hashes, row_ids, word_counts = _hash_terms(texts)
    term_ids = vocab.get_indexer(hashes)
    in_vocab = np.flatnonzero(term_ids >= 0)
    present, counts = np.unique(
        row_ids[in_vocab] << 32 | term_ids[in_vocab], return_counts=True
    )
    repeated = present[counts > 1] + len(vocab)
    low_density = present[
        counts * _BACKGROUND_WORDS < word_counts[present >> 32]
    ] + 2 * len(vocab)
    return _deduplicate_per_row(
        np.concatenate([present, repeated, low_density]), len(texts)
    )


def _deduplicate_per_row(
    pairs: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct ids and the row offsets. Pairs are packed as ``row << 32 | id``."""
    pairs = np.sort(pairs)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs.astype(np.int32), np.searchsorted(
        pairs, np.arange(row_count + 1) << 32
    )
