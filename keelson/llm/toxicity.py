"""Score texts for toxicity using calibrated gradient-boosted trees over dense features.

Besides fixed word lists, the features use a learned lexicon of words and stems associated with
toxic labels. Applying a lexicon to its own training texts would leak the labels, so the training
set is split into folds and each fold's features use an out-of-fold lexicon. One fold is also held
out from tree training and used to fit an isotonic regression that calibrates raw scores into
probabilities.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from keelson.llm.corpus import select_id_and_text
from keelson.llm.tasks import Workspace, map_batches, make_text_udf
from keelson.llm.toxicity_features import (
    MAX_USES_PER_TEXT,
    Lexicon,
    entry_counts,
    feature_lists,
    features_by_fold,
)
from keelson.sources.files import Folder

MAX_TRAINING_DOCUMENTS = 20_000
MAX_LEXICON_ENTRIES = 20_000
THRESHOLD = 0.7

FOLDS = 5
TREES = 15
TREE_DEPTH = 3

# Use few partitions: the sampled features are small, and every tree level runs a job over them.
TRAINING_TASKS = 4

# A lexicon entry must appear in more than one toxic text, and the lower confidence bound of its
# toxic rate must be at least this fraction of the way from the base rate to 1.
MIN_ENTRY_WEIGHT = 0.25
CONFIDENCE_SIGMAS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Unless trained on both classes, it has no trees and scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability from 0 to 1 that ``text`` as a whole is toxic.

        Rows are scored independently using only their text; a null text is treated as empty. An
        existing ``toxicity`` column is replaced and other columns pass through. Empty input
        produces empty output.
        """
        if self.trees is None:
            return docs.withColumn("toxicity", lit(self.base_rate))
        featurize = partial(feature_lists, self.lexicon)
        features_udf = make_text_udf(docs.sparkSession, featurize, "array<double>")
        features = docs.select(
            struct("*").alias("row"), features_udf("text").alias("features")
        )
        scored = self.calibration.transform(_with_raw_score(self.trees, features))
        row = col("row").withField("toxicity", col("prediction"))
        return scored.select(row.alias("row")).select("row.*")

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("document")))
        return scored.filter(col("toxicity") < threshold).select("document.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as the commit marker."""
        folder, lexicon = Folder(spark, path), None
        if self.trees is not None:
            self.trees.save((folder / "trees").path)
            self.calibration.save((folder / "calibration").path)
            lexicon = self.lexicon.entries.to_pylist(), self.lexicon.weights.tolist()
        folder.add_record(
            "model.json", {"base_rate": self.base_rate, "lexicon": lexicon}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        folder = Folder(spark, path)
        metadata = folder.read_record("model.json")
        if metadata["lexicon"] is None:
            return cls(metadata["base_rate"])
        entries, weights = metadata["lexicon"]
        return cls(
            metadata["base_rate"],
            Lexicon(pa.array(entries, pa.string()), np.array(weights)),
            GBTClassificationModel.load((folder / "trees").path),
            IsotonicRegressionModel.load((folder / "calibration").path),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` labelled documents, sampled by ``doc_id`` hash.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are ignored, and a document
    is toxic if any of its labels is true. Duplicate ids resolve to the maximum text, and a null
    text is treated as empty. With no usable labels, the model always scores 0.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.stage(
            select_id_and_text(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            # Assign duplicate texts to the same fold to prevent leakage across folds.
            .withColumn("fold", pmod(xxhash64("text"), FOLDS))
        )
        (base_rate,) = examples.agg(zeroifnull(avg("label"))).first()
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        *fold_lexicons, lexicon = _fit_lexicons(examples, base_rate)
        schema = "doc_id long, label int, fold long, features array<double>"
        features = map_batches(
            examples, partial(features_by_fold, fold_lexicons), schema
        )
        features = workspace.stage(_sort_deterministically(features)).coalesce(
            TRAINING_TASKS
        )
        is_held_out = col("fold") == _choose_calibration_fold(features)
        trees = _fit_trees(features.filter(~is_held_out))
        return ToxicityModel(
            base_rate, lexicon, trees, _calibrate(trees, features.filter(is_held_out))
        )


def _fit_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one fitted on all folds."""
    count_columns = [
        f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(["entry string", *(f"{name} int" for name in count_columns)])

    def compute_weight(excluded_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(FOLDS)
                if fold != excluded_fold
            )
            for label in ("clean", "toxic")
        )
        lift = (_wilson_lower_bound(toxic, toxic + clean) - base_rate) / (1 - base_rate)
        is_eligible = (lift >= MIN_ENTRY_WEIGHT) & (toxic > MAX_USES_PER_TEXT)
        return when(is_eligible, lift).otherwise(0.0).alias(f"weight_{excluded_fold}")

    weight_columns = [f"weight_{excluded_fold}" for excluded_fold in range(FOLDS + 1)]
    top_entries = (
        map_batches(examples, partial(entry_counts, count_columns), schema)
        .groupBy("entry")
        .agg(*map(compute_weight, range(FOLDS + 1)))
        .filter(greatest(*weight_columns) > 0)
        .orderBy(greatest(*weight_columns).desc(), "entry")
        .limit(MAX_LEXICON_ENTRIES)
        .toArrow()
    )
    entries = top_entries["entry"].combine_chunks()
    return [Lexicon(entries, top_entries[name].to_numpy()) for name in weight_columns]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the success rate."""
    z = CONFIDENCE_SIGMAS
    margin = z * sqrt(
        zeroifnull(try_divide(successes * (trials - successes), trials)) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Partition and sort reproducibly, since the trees sample split points by row position."""
    return df.repartition(TRAINING_TASKS, "doc_id").sortWithinPartitions("doc_id")


def _choose_calibration_fold(df: DataFrame) -> int:
    """Return the first fold whose removal leaves both classes, or an empty fold if none does."""
    fold_labels = df.select("fold", "label").distinct().collect()
    for candidate in range(FOLDS):
        if len({label for fold, label in fold_labels if fold != candidate}) == 2:
            return candidate
    return FOLDS


def _fit_trees(df: DataFrame) -> GBTClassificationModel:
    classifier = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        maxBins=256,
        stepSize=0.3,
        minWeightFractionPerNode=0.01,
        checkpointInterval=-1,
        seed=0,
    )
    return classifier.fit(
        df.select("label", array_to_vector("features").alias("features"))
    )


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored = trees.transform(df.withColumn("features", array_to_vector("features")))
    other_columns = [name for name in df.columns if name != "features"]
    # Round so that calibration does not fit steps between scores that differ only by noise.
    return scored.select(
        *other_columns, F.round(vector_to_array("probability")[1], 2).alias("raw_score")
    )


def _calibrate(trees: GBTClassificationModel, df: DataFrame) -> IsotonicRegressionModel:
    """Fit a mapping from raw score to toxic rate, anchored at 0 and 1 to handle small samples."""
    anchors = df.sparkSession.range(0, 2, 1, 1).selectExpr("int(id)", "double(id)")
    points = _with_raw_score(trees, df).select("label", "raw_score").union(anchors)
    return IsotonicRegression(featuresCol="raw_score").fit(points)
