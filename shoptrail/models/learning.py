"""Fitting, saving and judging the supervised models.

Examples are DataFrames with a vector ``features`` and a numeric ``label``, which is null where it is unknown.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import files
from shoptrail.sinks.console import show
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import create_single_row_df
from shoptrail.workspace import materialize, get_materialization_info

FOLDS = 3
_SCORE_STEPS = 10_000
_PRIOR_WEIGHT = 0.01


def feature_vector(features: Iterable[Column]) -> Column:
    """Numeric expressions as the column ``features``."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def build_sparse_features(entries: DataFrame, key: str, width: int) -> DataFrame:
    """Store rows of a key, a ``slot`` and its ``value`` as one sparse vector of ``features`` for each key."""
    ordered = F.sort_array(
        F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "value")))
    )
    # SQL has no function that makes a sparse vector, but Parquet holds one as this struct and reads it back as such.
    fields = F.struct(F.lit(0), F.lit(width), ordered["slot"], ordered["value"])
    layout = (
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    written = materialize(
        entries.groupBy(key).agg(fields.cast(layout).alias("features"))
    )
    schema = StructType([written.schema[key]]).add("features", VectorUDT())
    return entries.sparkSession.read.schema(schema).parquet(
        get_materialization_info(written).path
    )


def with_prior(examples: DataFrame, width: int, labels: list[float]) -> DataFrame:
    """Weigh the labelled examples, and add a faint prior that makes each of ``labels`` possible.

    A model is then defined even for a new shop with no examples, or with examples of one outcome only.
    """
    blank = array_to_vector(F.array_repeat(F.lit(0.0), width))
    prior = create_single_row_df(examples.sparkSession, features=blank).select(
        "*", F.explode(F.lit(labels)), F.lit(_PRIOR_WEIGHT)
    )
    known = examples.filter(F.col("label").isNotNull())
    return known.select(
        "features", F.col("label").cast("double"), F.lit(1.0).alias("weight")
    ).union(prior)


def fit_classifier(examples: DataFrame, width: int) -> LogisticRegressionModel:
    """A ridge logistic regression on examples with ``width`` features."""
    learner = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    )
    return learner.fit(with_prior(examples, width, [0.0, 1.0]))


def save_and_reload(model: Model, output: str) -> Model:
    """Save a model as ``output/model`` and load it back, so that what scores is what was stored.

    That also sheds the training summary, which refers to the session and cannot always be sent to executors.
    """
    model.write().overwrite().save(model_path(output))
    return type(model).load(model_path(output))


def model_path(output: str) -> str:
    """Where a job keeps its model within its output folder."""
    return files.join(output, "model")


def positive_probability() -> Column:
    """The chance of label 1 in a classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def cross_fit(
    examples: DataFrame,
    fit: Callable[[DataFrame], Model],
    fold_key: Column,
    output: str,
) -> DataFrame:
    """Apply to each stored example a model that never saw its label, and save a model of all for new cases."""
    fold = F.pmod(F.xxhash64(fold_key), F.lit(FOLDS))

    def held_out(number: int) -> DataFrame:
        model = save_and_reload(
            fit(examples.filter(fold != number)),
            files.join(output, "folds", str(number)),
        )
        return model.transform(examples.filter(fold == number))

    with ThreadPoolExecutor(FOLDS) as pool:
        predictions = pool.map(
            inheritable_thread_target(examples.sparkSession)(held_out), range(FOLDS)
        )
        fit(examples).write().overwrite().save(model_path(output))
        return reduce(DataFrame.union, predictions)


def evaluate_ranking(rows: DataFrame, outcome: str, chance: str) -> DataFrame:
    """One row with the cases of each outcome and the area under the ROC curve of chances taken to four decimals."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    beaten = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return (
        rows.groupBy(F.floor(F.col(chance) * _SCORE_STEPS).alias("step"))
        .agg(
            F.count_if(F.col(outcome)).alias("positives"),
            F.count_if(~F.col(outcome)).alias("negatives"),
        )
        .withColumn("wins", positives * beaten)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )


def report_metrics(figures: DataFrame, output: str, title: str) -> None:
    """Write a model's quality figures to ``output/quality`` and print them."""
    show(replace_table(figures, files.join(output, "quality")), title)
