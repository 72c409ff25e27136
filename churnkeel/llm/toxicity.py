"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Labelled texts are split into folds and used to learn a lexicon. To avoid target leakage, each training text is
featurized with a lexicon from the *other* folds, so its features behave as they will on unseen texts.
Calibration is likewise fitted on out-of-fold predictions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkeel.functions.sql import array, literal
from churnkeel.llm.frames import nest_columns, unnest_columns, checkpoint_to_storage
from churnkeel.llm.toxicity_features import (
    Featurizer,
    is_seed_term,
    normalize_terms,
    extract_stems,
)
from churnkeel.llm.words import Words, iter_text_slices
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.lineage import spread
from churnkeel.plans.tasks import run_concurrently
from churnkeel.session import parallelism

NUM_FOLDS = 4
MAX_LEXICON_TERMS = 20_000
MIN_TERM_WEIGHT = 0.4
_MIN_TEXTS_PER_LEAF = 8
# Weight of the raw GBT score in the final score, used to break ties between texts with the same calibrated value.
_TIE_BREAK = 0.001

Lexicon = dict[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If training lacked either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic. No other column affects the score.

        Null text is treated as empty, and identical texts get identical scores. Does not shuffle.
        """
        if self.trees is None:
            return unnest_columns(nest_columns(docs), score=literal(self.base_rate))
        features_df = _with_features(
            spread(nest_columns(docs, "text", fold="0")), [self.lexicon]
        )
        calibrated = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        return unnest_columns(
            calibrated,
            score=f"least(1D, {1 - _TIE_BREAK}D * calibrated + {_TIE_BREAK}D * raw)",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_training_rows`` labels are sampled by id hash, which bounds the broadcast size and the cost of each
    boosting iteration. Null labels and ids are ignored. Texts are deduplicated to prevent leakage across folds,
    and count as toxic if at least half of their labels are toxic. If any fold lacks either class, calibration
    falls back to in-sample scores.
    """
    doc_labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)"),
        ["doc_id"],
        toxic="avg(int(toxic))",
    )
    sampled = checkpoint_to_storage(
        doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_training_rows)
    )
    texts = project(docs, "doc_id", text="coalesce(text, '')").join(
        F.broadcast(sampled), "doc_id"
    )
    examples = aggregate(texts, ["text"], label="double(avg(toxic) >= 0.5)")
    examples = checkpoint_to_storage(
        with_columns(examples, draw=f"xxhash64({seed}, text)")
    )
    examples = with_columns(spread(examples), fold=f"int(pmod(draw, {NUM_FOLDS}))")
    fold_rates = dict(aggregate(examples, ["fold"], rate="avg(label)").collect())
    base_rate = sum(fold_rates.values()) / max(len(fold_rates), 1)
    if not 0 < base_rate < 1:
        return ToxicityModel(base_rate)

    *oof_lexicons, lexicon = _fit_lexicons(examples)
    # A deterministic row order makes the trees' sampled split points reproducible.
    train_df = checkpoint_to_storage(
        _with_features(examples, oof_lexicons)
    ).repartition(parallelism(docs.sparkSession))
    train_df = checkpoint_to_storage(train_df.sortWithinPartitions("draw"))
    use_cv = all(0 < fold_rates.get(fold, 0) < 1 for fold in range(NUM_FOLDS))

    def fit_excluding_fold(fold: int) -> GBTClassificationModel:
        params = {
            "maxIter": trees,
            "maxDepth": depth,
            "minInstancesPerNode": _MIN_TEXTS_PER_LEAF if use_cv else 1,
        }
        return GBTClassifier(stepSize=0.2, maxBins=64, seed=seed, **params).fit(
            train_df.filter(f"fold != {fold}")
        )

    holdout_folds = [*range(NUM_FOLDS if use_cv else 0), NUM_FOLDS]
    *fold_models, final_model = run_concurrently(
        docs.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in holdout_folds),
    )
    oof_scores = [
        _with_raw_score(train_df.filter(f"fold = {fold}"), model)
        for fold, model in enumerate(fold_models)
    ]
    scores = checkpoint_to_storage(
        union(oof_scores or [_with_raw_score(train_df, final_model)]).select(
            "raw", "label"
        )
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        scores
    )
    return ToxicityModel(base_rate, lexicon, final_model, calibration)


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds.

    A term's weight is the toxic fraction of the texts containing it, smoothed with two non-toxic pseudo-counts.
    Toxic texts containing a seed term are excluded: the seed term already explains the label, so their other
    words should not gain weight.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            terms, _ = normalize_terms(words.vocabulary)
            has_seed_term = (
                np.bincount(words.owners, is_seed_term(terms)[words.codes], len(batch))
                > 0
            )
            is_informative = ~has_seed_term | (batch["label"].to_numpy() == 0)
            for encoded in (
                forms.dictionary_encode() for forms in (terms, *extract_stems(terms))
            ):
                pairs = np.sort(
                    words.owners << 32 | encoded.indices.to_numpy()[words.codes]
                )
                pairs = pairs[
                    (np.diff(pairs, prepend=-1) > 0) & is_informative[pairs >> 32]
                ]
                label_rows = batch.select(["fold", "label"]).take(pairs >> 32)
                yield label_rows.append_column(
                    "term", encoded.dictionary.take(pairs & 2**32 - 1)
                )

    terms = examples.mapInArrow(
        extract_terms, "fold int, label double, term string"
    ).filter("term NOT IN ('', '*')")
    weight_exprs = (
        f"sum(IF(fold != {fold}, label, 0)) / (count_if(fold != {fold}) + 2)"
        for fold in range(NUM_FOLDS + 1)
    )
    term_weights = aggregate(terms, ["term"], weights=array(weight_exprs)).filter(
        f"array_max(weights) >= {MIN_TERM_WEIGHT}"
    )
    top_terms = (
        term_weights.orderBy(F.array_max("weights").desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .collect()
    )
    return [
        {
            term: weights[fold]
            for term, weights in top_terms
            if weights[fold] >= MIN_TERM_WEIGHT
        }
        for fold in range(NUM_FOLDS + 1)
    ]


def _with_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace ``text`` with a ``features`` vector, using the lexicon indexed by the row's ``fold``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        featurizers = [Featurizer(lexicon) for lexicon in lexicons]
        for batch in iter_text_slices(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                matrix = featurizers[fold](fold_batch["text"])
                offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
                yield fold_batch.drop_columns("text").append_column(
                    "features", pa.ListArray.from_arrays(offsets, matrix.ravel())
                )

    schema = with_columns(
        df.drop("text"), features="CAST(NULL AS array<double>)"
    ).schema
    return df.mapInArrow(featurize_batches, schema).withColumn(
        "features", array_to_vector("features")
    )


def _with_raw_score(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(df).withColumn("raw", vector_to_array("probability")[1])
