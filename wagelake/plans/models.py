"""Models over the clean salary table.

* `salary_bands_kmeans`: five pay bands by 1-D k-means on log salary.
* `title_country_salary_effects`: log salary fitted as title effect + employer
  country effect by least squares.
* `salary_prediction_model` / `experience_level_classifier`: Spark ML pipelines
  (indexed and one-hot categorical attributes) trained on the rows whose
  response_id is not a multiple of 5, saved, and used to score the held-out rows.
* `salary_anomaly_scores`: robust z-scores of log salary within comparable
  responses, to catch unconverted or mistyped amounts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.effects import two_way_fit
from wagelake.operators.kmeans1d import kmeans_bands
from wagelake.plans.inputs import run_dir
from wagelake.plans.salaries import SURVEY_CLOSING_YEAR, clean_from_tables, clean_once, typed_lines_from_tables

# Number of pay bands.
BANDS = 5
# Held-out rows: response_id divisible by this number (copies stay together).
HOLDOUT_MODULUS = 5
# Training seed for learners that use one.
SEED = 20250101
# Anomaly scores: peer groups from most to least specific, the rows a peer group
# needs, and the score above which a row is flagged (3.5 is the usual cut for
# the modified z-score).
ANOMALY_GROUPS = [
    ["job_title", "experience_level", "company_country"],
    ["experience_level", "company_country"],
    ["experience_level"],
]
ANOMALY_MIN_ROWS = 20
ANOMALY_THRESHOLD = 3.5
# Median absolute deviation to standard deviation under a normal law.
MAD_SCALE = 1.4826
# Smallest spread of log salary used in a score (about 1% of pay).
MIN_SPREAD = 0.01

SALARY_FEATURES = [
    "experience_level",
    "employment_type",
    "job_title",
    "company_size",
    "work_mode",
    "employee_country",
    "company_country",
]
LEVEL_FEATURES = [
    "job_title",
    "employment_type",
    "company_size",
    "work_mode",
    "employee_country",
    "company_country",
]


def salary_bands_kmeans(clean: DataFrame, k: int = BANDS) -> DataFrame:
    bands = kmeans_bands(clean, "salary_usd", k, transform="log")
    return bands.select(
        "band",
        F.col("lower").alias("lower_usd"),
        F.col("upper").alias("upper_usd"),
        "rows",
        F.col("center").alias("center_usd"),
    )


def title_country_salary_effects(clean: DataFrame) -> DataFrame:
    logged = clean.select("job_title", "company_country", F.log(F.col("salary_usd")).alias("y"))
    fit = two_way_fit(logged, "job_title", "company_country", "y")
    return fit.select("job_title", "company_country", "rows", F.exp("fitted").alias("fitted_usd"))


def _model_rows(clean: DataFrame) -> DataFrame:
    """What the two models read of the clean rows, stored so that lines are cleaned once."""
    return _stored(clean.select("response_id", "revision", "salary_usd", "work_year", *SALARY_FEATURES), "model-rows")


def split_holdout(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): response_id divisible by 5 is held out."""
    test = F.pmod(F.col("response_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return clean.filter(~test), clean.filter(test)


def _categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Copies of categorical columns prefixed with 'v:' so no category is an empty
    name (the blank job title is a real category)."""
    return df.withColumns({f"{c}__cat": F.concat(F.lit("v:"), F.col(c)) for c in cols})


def _encoders(cols: list[str]) -> list:
    indexed = [f"{c}__idx" for c in cols]
    onehot = [f"{c}__vec" for c in cols]
    return [
        StringIndexer(inputCols=[f"{c}__cat" for c in cols], outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
    ], onehot


def _stored(df: DataFrame, job: str) -> DataFrame:
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fit(pipeline: Pipeline, rows: DataFrame, columns: list[str]) -> PipelineModel:
    """Fit a pipeline whose last stage learns from `features` and `columns`.

    The learner reads its rows several times, and turning their text into
    features takes longer than learning from them, so that is done once.
    """
    *encoders, learner = pipeline.getStages()
    encoding = Pipeline(stages=encoders).fit(rows)
    encoded = _stored(encoding.transform(rows).select("features", *columns), "training-rows")
    return PipelineModel([*encoding.stages, learner.fit(encoded)])


def salary_model_pipeline() -> Pipeline:
    """One-hot attributes + work year -> log salary by ridge least squares, solved
    by L-BFGS whatever the number of categories."""
    stages, vecs = _encoders(SALARY_FEATURES)
    assemble = VectorAssembler(inputCols=vecs + ["work_year_f"], outputCol="features")
    learner = LinearRegression(
        featuresCol="features", labelCol="log_salary", predictionCol="log_prediction",
        solver="l-bfgs", regParam=0.001, elasticNetParam=0.0, maxIter=100,
    )
    return Pipeline(stages=stages + [assemble, learner])


def _salary_features(df: DataFrame) -> DataFrame:
    return _categories(df, SALARY_FEATURES).withColumns(
        {"work_year_f": F.col("work_year").cast("double"), "log_salary": F.log(F.col("salary_usd"))}
    )


def train_salary_model(train: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the pipeline and append a stage that keeps predictions within the
    training range of log salary, so a rare category cannot produce an absurd
    amount."""
    featured = _salary_features(train)
    fitted = _fit(salary_model_pipeline(), featured, ["log_salary"])
    lo, hi = featured.agg(F.min("log_salary"), F.max("log_salary")).first()
    clip = SQLTransformer(
        statement=f"SELECT *, LEAST(GREATEST(log_prediction, {float(lo)!r}), {float(hi)!r}) AS bounded_log_prediction "
        "FROM __THIS__"
    )
    model = PipelineModel(fitted.stages + [clip])
    if path:
        model.write().overwrite().save(path)
    return model


def score_salaries(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Predicted USD salary for clean rows (the label column is not needed)."""
    features = _categories(clean, SALARY_FEATURES).withColumns(
        {"work_year_f": F.col("work_year").cast("double"), "log_salary": F.lit(0.0)}
    )
    scored = model.transform(features)
    return scored.select(
        "response_id", "revision", "salary_usd", F.exp("bounded_log_prediction").alias("predicted_usd")
    )


def salary_prediction_model(clean: DataFrame, model_path: str | None = None) -> DataFrame:
    train, test = split_holdout(_model_rows(clean))
    model = train_salary_model(train, model_path)
    if model_path:
        model = PipelineModel.load(model_path)
    return score_salaries(model, test)


def level_classifier_pipeline() -> Pipeline:
    """One-hot attributes + log salary + work year -> experience level, with
    class weights so every level counts alike."""
    stages, vecs = _encoders(LEVEL_FEATURES)
    label = StringIndexer(inputCol="experience_level", outputCol="level_idx", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=vecs + ["log_salary", "work_year_f"], outputCol="features")
    learner = LogisticRegression(
        featuresCol="features", labelCol="level_idx", weightCol="class_weight",
        regParam=0.001, maxIter=20, family="multinomial",
    )
    return Pipeline(stages=stages + [label, assemble, learner])


def _level_features(df: DataFrame) -> DataFrame:
    return _categories(df, LEVEL_FEATURES).withColumns(
        {"work_year_f": F.col("work_year").cast("double"), "log_salary": F.log(F.col("salary_usd"))}
    )


def class_weights(train: DataFrame, label: str) -> dict[str, float]:
    """total / (classes x class count) per label value; one row per class reaches the driver."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return {k: total / (len(counts) * v) for k, v in counts.items()}


def train_level_classifier(train: DataFrame, path: str | None = None) -> PipelineModel:
    featured = _level_features(train)
    weights = class_weights(featured, "experience_level")
    weight_of = F.create_map(*[x for k, v in sorted(weights.items()) for x in (F.lit(k), F.lit(v))])
    weighted = featured.withColumn("class_weight", weight_of[F.col("experience_level")])
    model = _fit(level_classifier_pipeline(), weighted, ["level_idx", "class_weight"])
    if path:
        model.write().overwrite().save(path)
    return model


def label_levels(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Predicted experience level for clean rows."""
    labels = next(
        stage.labels
        for stage in model.stages
        if isinstance(stage, StringIndexerModel)
        and stage.isSet("outputCol")
        and stage.getOrDefault("outputCol") == "level_idx"
    )
    scored = model.transform(_level_features(clean).withColumn("class_weight", F.lit(1.0)))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "response_id",
        "revision",
        "experience_level",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_level"),
    )


def experience_level_classifier(clean: DataFrame, model_path: str | None = None) -> DataFrame:
    train, test = split_holdout(_model_rows(clean))
    model = train_level_classifier(train, model_path)
    if model_path:
        model = PipelineModel.load(model_path)
    return label_levels(model, test)


def salary_anomaly_scores(
    clean: DataFrame,
    groups: list[list[str]] | None = None,
    min_rows: int = ANOMALY_MIN_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Modified z-score of log salary against comparable responses.

    Each row is compared with the most specific peer group of `groups` that
    holds at least `min_rows` rows (by default title + level + employer
    country, then level + employer country, then level: the employer country
    moves pay the most, so every group but the last keeps it), falling back
    to the last group. The score is |x - median| / (1.4826 MAD)
    within that group, with a spread of at least 0.01 (about 1% of pay).
    Medians and MADs come from quantile sketches (partial aggregates), so a
    group holding most rows costs no more than a small one. They are stored, so
    that their size is known before rows are joined with them: while they are
    few, the rows stay where they are instead of being sorted by group. `expected_usd` is
    the peer median, `peer_group` names the group used and `flagged` marks
    scores above `threshold`.
    """
    groups = groups or ANOMALY_GROUPS
    rows = logged = clean.withColumn("_x", F.log(F.col("salary_usd")))
    chosen_level = None
    for level, keys in enumerate(groups):
        stats = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_n{level}"),
            F.percentile_approx("_x", 0.5, 10000).alias(f"_m{level}"),
        )
        if level < len(groups) - 1:
            stats = stats.where(F.col(f"_n{level}") >= F.lit(min_rows))
        stats = _stored(stats, "peer-groups")
        logged = logged.join(stats, keys, "left")
        fits = F.col(f"_n{level}") >= F.lit(min_rows)
        chosen_level = F.when(fits, F.lit(level)) if chosen_level is None else chosen_level.when(fits, F.lit(level))
    chosen_level = chosen_level.otherwise(F.lit(len(groups) - 1))
    median = F.coalesce(*[F.when(chosen_level == i, F.col(f"_m{i}")) for i in range(len(groups))])
    peer_name = F.element_at(F.array(*[F.lit("+".join(g)) for g in groups]), chosen_level + 1)
    peer_key = F.concat_ws(
        "\x1f",
        chosen_level.cast("string"),
        *[F.when(chosen_level == i, F.concat_ws("\x1f", *[F.col(k) for k in g])) for i, g in enumerate(groups)],
    )
    with_median = logged.withColumns({"_median": median, "_peer": peer_name, "_peer_key": peer_key})
    deviation = F.abs(F.col("_x") - F.col("_median"))
    mads = with_median.groupBy("_peer_key").agg(F.percentile_approx(deviation, 0.5, 10000).alias("_mad"))
    scored = with_median.join(_stored(mads, "peer-groups"), "_peer_key")
    spread = F.greatest(F.col("_mad"), F.lit(MIN_SPREAD))
    score = deviation / (F.lit(MAD_SCALE) * spread)
    return scored.select(
        "response_id",
        "revision",
        "job_title",
        "experience_level",
        "company_country",
        "salary_usd",
        F.exp("_median").alias("expected_usd"),
        F.col("_peer").alias("peer_group"),
        score.alias("anomaly_score"),
        (score > F.lit(threshold)).alias("flagged"),
    )


# Table-level entry points.


def salary_bands_kmeans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_bands_kmeans(clean_from_tables(spark, tables_dir))


def title_country_salary_effects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_country_salary_effects(clean_from_tables(spark, tables_dir))


def salary_prediction_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'models')}/salary_prediction_model"
    return salary_prediction_model(clean_once(typed_lines_from_tables(spark, tables_dir), SURVEY_CLOSING_YEAR), path)


def experience_level_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'models')}/experience_level_classifier"
    return experience_level_classifier(clean_once(typed_lines_from_tables(spark, tables_dir), SURVEY_CLOSING_YEAR), path)


def salary_anomaly_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_anomaly_scores(clean_from_tables(spark, tables_dir))
