"""Toxicity scoring with weak supervision.

1. Lexicons are mined from any available labels and added to the hand-written voters (labeling functions).
2. All voters run on every document, producing a vote bitmask (``ballot``). A label model estimates voter
   accuracies and correlations from the counts of distinct vote patterns.
3. A linear classifier over votes and hashed words is trained on the label model's probabilities.

Only the last step uses a sample. Scores depend only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    first,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from zonemeter.llm.arrays import to_list_array, distinct_pairs
from zonemeter.llm.label_model import LabelModel, fit_label_model
from zonemeter.llm.lexicons import mine_terms, split_alphanumeric_words
from zonemeter.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from zonemeter.llm.storage import workspace
from zonemeter.llm.tasks import apply_text_udf, share, struct_array
from zonemeter.llm.voters import (
    STANDARD_VOTERS,
    VoterEnsemble,
    Voter,
    build_mined_voters,
)
from zonemeter.plans.joins import broadcast_if_small, lookup

_WORD_BUCKETS = 1 << 16
_BIAS_RIDGE = 0.01
_VOTER_RIDGE = 0.1
_WORD_RIDGE = 2.0

# The sample is split evenly across strata by vote count. Documents with this many votes or more share a stratum.
_MAX_STRATUM = 5
_ROW_BYTES = 256
_MAX_VOTE_PATTERNS = 1 << 20


def _clean_text(text: Column | str = "text") -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _extract_evidence(ensemble: VoterEnsemble, texts: pa.Array) -> pa.StructArray:
    words = split_alphanumeric_words(texts)
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int32)
    doc_indices, doc_buckets = distinct_pairs(words.owners, buckets[words.codes])
    return struct_array(
        ballot=ensemble.ballots(texts, words),
        words=to_list_array(doc_indices, doc_buckets.astype(np.int32), len(texts)),
    )


def _build_features(ensemble: VoterEnsemble, evidence: pa.StructArray) -> SparseMatrix:
    """Build the feature matrix: L2-normalized hashed words, a bias column, then one indicator per voter."""
    words = evidence.field("words")
    doc_indices = words.value_parent_indices().to_numpy()
    indicators = np.insert(
        ensemble.unfold(evidence.field("ballot").to_numpy()), 0, 1, axis=1
    )
    rows, columns = np.nonzero(indicators)
    return SparseMatrix(
        np.concatenate([doc_indices, rows]),
        np.concatenate([words.flatten().to_numpy(), _WORD_BUCKETS + columns]),
        np.concatenate(
            [words.value_lengths().to_numpy()[doc_indices] ** -0.5, np.ones(len(rows))]
        ),
        (len(evidence), _WORD_BUCKETS + indicators.shape[1]),
    )


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _build_features(self.panel, _extract_evidence(self.panel, texts)).times(
                    self.weights
                )
            )
        )

    def score_column(self, spark: SparkSession) -> Column:
        get_model = share(spark, self)
        return apply_text_udf(
            lambda texts: get_model().scores(texts), "double", _clean_text()
        )

    def voter_report(self) -> dict[str, dict]:
        """Return each voter's estimated ``accuracy``, most correlated voter (``follows``) and their ``correlation``."""
        voters = self.panel.voters
        accuracies = self.label_model.accuracies(
            np.array([voter.vote for voter in voters])
        )
        correlations = self.label_model.correlations() * (1 - np.eye(len(voters)))
        return {
            voter.name: {
                "accuracy": accuracy,
                "follows": voters[corr_row.argmax()].name,
                "correlation": corr_row.max(),
            }
            for voter, accuracy, corr_row in zip(
                voters, accuracies, correlations, strict=True
            )
        }


def _train_label_model(votes: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    label_conditions = col("toxic").isNull(), ~col("toxic"), col("toxic")
    pattern_counts = (
        votes.groupBy("ballot")
        .agg(*map(count_if, label_conditions))
        .limit(_MAX_VOTE_PATTERNS + 1)
        .toArrow()
    )
    if len(pattern_counts) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the voters cast over {_MAX_VOTE_PATTERNS} different ballots; use fewer of them"
        )
    patterns, unlabelled, *labelled = (
        column.to_numpy() for column in pattern_counts.sort_by("ballot").columns
    )
    polarities = np.array([voter.vote for voter in ensemble.voters])
    return fit_label_model(
        ensemble.unfold(patterns), unlabelled, np.stack(labelled), polarities
    )


def _sample_training_texts(votes: DataFrame, sample_bytes: int) -> DataFrame:
    """Return the text hash (``lot``) and sample weight (``importance``) for a stratified sample of distinct texts."""
    stratum = least(bit_count("ballot"), lit(_MAX_STRATUM)).alias("stratum")
    texts = votes.select("lot", "bytes", stratum).distinct()
    sample_weight = ceil(F.sum("bytes") * (_MAX_STRATUM + 1) / sample_bytes).alias(
        "importance"
    )
    weighted = texts.join(
        broadcast(texts.groupBy("stratum").agg(sample_weight)), "stratum"
    )
    return weighted.filter(pmod("lot", "importance") == 0).select("lot", "importance")


def _train_classifier(
    sample: DataFrame, ensemble: VoterEnsemble, label_model: LabelModel
) -> np.ndarray:
    get_ensemble = share(sample.sparkSession, ensemble)
    evidence_col = apply_text_udf(
        lambda texts: _extract_evidence(get_ensemble(), texts),
        "struct<ballot: long, words: array<int>>",
    )
    rows = (
        sample.select("lot", "importance", evidence_col.alias("evidence"))
        .toArrow()
        .sort_by("lot")
    )
    ridge = np.repeat(
        [_WORD_RIDGE, _BIAS_RIDGE, _VOTER_RIDGE],
        [_WORD_BUCKETS, 1, len(ensemble.voters)],
    )
    if not len(rows):
        return -np.eye(1, len(ridge), _WORD_BUCKETS)[0]
    evidence = rows["evidence"].combine_chunks()
    sample_weights = rows["importance"].to_numpy()
    targets = label_model.posterior(
        ensemble.unfold(evidence.field("ballot").to_numpy())
    )
    return fit_logistic(
        _build_features(ensemble, evidence),
        targets,
        sample_weights / sample_weights.mean(),
        ridge,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    max_terms: int = 100_000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on all ``docs`` (``doc_id``, ``text``). ``labels`` (``doc_id``, ``toxic``) may be partial or empty.

    The lexicons include every term that meets the mining criteria. Exceeding ``max_terms`` terms or 2 ** 20
    distinct vote patterns raises an error. A document's words count towards each stem at most three times.
    The classifier is fitted on a stratified sample of up to roughly ``sample_bytes`` of text.

    Labels that are null or match no document are ignored. Duplicate labels are resolved by majority vote, with
    ties treated as unlabelled. Texts are deduplicated for lexicon mining and sampling. With no labels, only
    the given voters are used. With no documents, the model classifies everything as clean.
    """
    spark = docs.sparkSession
    toxic_fraction = avg(col("toxic").cast("int"))
    majority_label = when(toxic_fraction != 0.5, toxic_fraction > 0.5).alias("toxic")
    texts = docs.select("doc_id", _clean_text().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    with workspace(spark) as persist:
        doc_labels = broadcast_if_small(
            persist(labels.groupBy("doc_id").agg(majority_label).dropna())
        )
        labelled = (
            lookup(texts, doc_labels, ["doc_id"])
            .groupBy("lot")
            .agg(first("text").alias("text"), majority_label)
        )
        ensemble = VoterEnsemble(
            [
                *voters,
                *build_mined_voters(mine_terms(persist(labelled.dropna()), max_terms)),
            ]
        )

        get_ensemble = share(spark, ensemble)
        vote_mask = apply_text_udf(
            lambda chunk: pa.array(
                get_ensemble().ballots(chunk, split_alphanumeric_words(chunk))
            ),
            "long",
        )
        estimated_bytes = (
            least(octet_length("text"), lit(4 * _WORD_BUCKETS)) + _ROW_BYTES
        )
        votes = persist(
            texts.select(
                "doc_id",
                "lot",
                estimated_bytes.alias("bytes"),
                vote_mask.alias("ballot"),
            )
        )
        label_model = _train_label_model(
            lookup(votes, doc_labels, ["doc_id"], "left"), ensemble
        )

        sample = texts.join(
            broadcast(_sample_training_texts(votes, sample_bytes)), "lot"
        ).dropDuplicates(["lot"])
        return ToxicityModel(
            ensemble, label_model, _train_classifier(sample, ensemble, label_model)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's ``text``, replacing any existing ``toxicity`` column.

    Texts are not truncated. Null is scored as an empty string, and identical texts get identical scores.
    """
    return docs.withColumn("toxicity", model.score_column(docs.sparkSession))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)
