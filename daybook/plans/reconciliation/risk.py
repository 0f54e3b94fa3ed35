"""Predict which fills the brokers are unlikely to report, so that staff can follow up on those first."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.reshape import union_all
from daybook.operators.reuse import materialize
from daybook.plans.evaluation import get_holdout_start_date, record_model_metrics
from daybook.plans.lines import filter_valid_lines
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec, Warehouse

MODEL_NAME = "unconfirmed_fills"
HELD_OUT_RISKS = TableSpec(
    "held_out_fill_risks", "fill_id bigint, is_unconfirmed boolean, risk double", None
)
RISKS = TableSpec(
    "fill_risks", "fill_id bigint, risk double, trade_date date", partition="trade_date"
)

# All features are categorical, so fills can be aggregated into counts before the model is fitted.
_FEATURE_EXPRESSIONS = {
    "route": "lower(trim(route_name))",
    "hour_of_day": "string(hour(executed_at))",
    "size_band": "string(floor(log2(lots)))",
    "delay_band": "string(floor(log10(greatest(timestampdiff(SECOND, executed_at, received_at), 1))))",
}
# L2 regularization strength, relative to the sample weight of a single fill.
_PRIOR_STRENGTH = 3.0
# Further iterations do not improve the ranking or the log loss on held-out fills.
_MAX_ITERATIONS = 15


def build_fill_features(fills: DataFrame) -> DataFrame:
    """Return the deduplicated valid fills with their trade date and features."""
    features = filter_valid_lines(
        fills,
        "fill_id",
        "trade_date",
        *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()),
    )
    return features.select("fill_id", "trade_date", *_FEATURE_EXPRESSIONS).distinct()


def fit_risk_model(labelled_fills: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `is_unconfirmed` from the fill features."""
    counts = labelled_fills.groupBy(
        *_FEATURE_EXPRESSIONS, F.expr("bigint(is_unconfirmed) AS label")
    ).count()
    # Add one pseudo-count per class so the fit is defined even if the training data is empty or has a single class.
    pseudo_counts = labelled_fills.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    training_data = materialize(union_all(counts, pseudo_counts))
    reg_param = _PRIOR_STRENGTH / training_data.agg(F.sum("count")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRESSIONS),
            outputCol="features",
            numFeatures=1 << 14,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def predict_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(features).select(
        *features.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of `cases` and the exact ROC AUC of `risk`."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(
        predictions.selectExpr("risk", "double(is_unconfirmed) AS label")
    )
    return predictions.agg(
        F.count("*").alias("cases"), F.lit(auc).alias("area_under_roc")
    )


def train_unconfirmed_fills(run: Run) -> DataFrame:
    """Train and save the model, holding out the latest 25% of dates, and report its ROC AUC on the holdout set."""
    confirmed_fills = (
        run.inputs["broker_trades"]
        .selectExpr("fill_id", "false AS is_unconfirmed")
        .distinct()
    )
    labelled_fills = materialize(
        build_fill_features(run.inputs["fills"])
        .join(confirmed_fills, "fill_id", "left")
        .fillna({"is_unconfirmed": True})
    )
    is_held_out = F.col("trade_date") >= get_holdout_start_date(
        labelled_fills, "trade_date"
    )
    fit_risk_model(labelled_fills.where(~is_held_out)).save(
        run.warehouse.model(f"{MODEL_NAME}/{run.label}")
    )
    risks_table = run.warehouse[HELD_OUT_RISKS]
    risks_table.overwrite(
        predict_risk(
            labelled_fills.where(is_held_out), load_latest_model(run.warehouse)
        )
    )
    return record_model_metrics(run, MODEL_NAME, compute_roc_auc(risks_table.read()))


def score_unconfirmed_fills(run: Run) -> None:
    """Score the fills for the run's dates with the latest model and store their risks."""
    fills = run.inputs["fills"].where(run.period.covers("trade_date"))
    table = run.warehouse[RISKS]
    risks = predict_risk(build_fill_features(fills), load_latest_model(run.warehouse))
    table.replace_partitions(
        table.clustered(risks), run.dates_loaded(fills, "trade_date")
    )


def load_latest_model(warehouse: Warehouse) -> PipelineModel:
    versions = warehouse.folders.children(warehouse.model(MODEL_NAME))
    if not versions:
        raise FileNotFoundError(
            "No model is stored yet; run train_unconfirmed_fills first."
        )
    return PipelineModel.load(versions[-1])
