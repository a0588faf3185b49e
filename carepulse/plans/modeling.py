"""Modeling jobs over the scored branch-months: features, learners, comparisons, tuning.

The label is the performance index ``score``; the index model maps patients,
review, revenue and profit of a branch-month to it. Only labelled
branch-months (non-NULL score) are used for fitting. Each job recomputes the
index from the raw feed and checkpoints the labelled rows once, so the several
passes a fit needs start from stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    BucketedRandomProjectionLSH,
    Imputer,
    PolynomialExpansion,
    StandardScaler,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import settings
from carepulse.operators import features as feat
from carepulse.operators import profiling, regression, splits
from carepulse.operators.kpis import KPI_KEYS
from carepulse.operators.neighbours import knn_predict
from carepulse.operators.regressors import (
    NEIGHBOURS,
    distinct_values,
    fit_regressor,
    load_regressor,
    save_regressor,
)
from carepulse.operators.svr import fit_svr
from carepulse.plans.index import scored_index
from carepulse.plans.refresh import Stages, billed_visits
from carepulse.sources import catalog

MODEL_ORDER = ["linear", "svr", "knn", "tree"]
INDEX_MODEL_DIR = "models/index_model"
FIRST_MODEL_DIR = "models/zscore_linear"
METRICS_TABLE = "index_model_metrics"
HOLDOUT_WINNER = "models/holdout_winner"
BOOSTER_WINNER = "models/booster_winner"
TIE_KEYS = ["branch_name", "year", "month"]


def model_path(spark: SparkSession, name: str) -> str:
    return f"{settings.output_dir(spark)}/{name}"


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored branch-months with a score, checkpointed for repeated passes."""
    settings.checkpoint_dir(spark)
    return scored_index(spark, tables_dir).filter(F.col("score").isNotNull()).checkpoint(eager=True)


def with_split(df: DataFrame) -> DataFrame:
    return splits.seeded_split(df, KPI_KEYS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(labelled(spark, tables_dir)).select(*KPI_KEYS, "split")


def visit_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded one-fifth split at visit grain over billed visits with a revenue."""
    visits = billed_visits(spark, tables_dir).filter(F.col("revenue").isNotNull()).select("id_trx")
    visits = visits.checkpoint(eager=True)
    return splits.seeded_split(visits, ["id_trx"]).select("id_trx", "split")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir)
    scaled = feat.standard_scale(rows, feat.SCALED_COLUMNS)
    return scaled.select(*KPI_KEYS, *[f"z_{c}" for c in feat.SCALED_COLUMNS])


def one_hot_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir)
    cats = feat.fit_categories(rows, "branch_name")
    return rows.select(*KPI_KEYS, feat.one_hot("branch_name", cats).alias("branch_onehot"))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored_index(spark, tables_dir)
    return feat.impute_mean(rows, feat.INDEX_FEATURES).select(*KPI_KEYS, *feat.INDEX_FEATURES)


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir)
    return rows.select(*KPI_KEYS, feat.degree_two_terms(feat.INDEX_FEATURES).alias("terms"))


def _feature_rows(rows: DataFrame) -> DataFrame:
    """Seven z-scores then branch indicators as ``features``; ``score`` as ``label``."""
    scaled = feat.standard_scale(rows, feat.SCALED_COLUMNS)
    cats = feat.fit_categories(rows, "branch_name")
    zs = F.array(*[F.col(f"z_{c}") for c in feat.SCALED_COLUMNS])
    return scaled.select(
        *KPI_KEYS, F.concat(zs, feat.one_hot("branch_name", cats)).alias("features"),
        F.col("score").alias("label"),
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_rows(labelled(spark, tables_dir))


def _index_vector(df: DataFrame, columns=feat.INDEX_FEATURES, output: str = "features") -> DataFrame:
    return df.withColumn(output, array_to_vector(F.array(*[F.col(c).cast(T.DoubleType()) for c in columns])))


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares from the four index features to the score, on all labelled rows."""
    rows = _index_vector(labelled(spark, tables_dir))
    model = regression.linear_regression("score").fit(rows)
    return model.transform(rows).select(*KPI_KEYS, "score", "prediction")


def _standardised_index(rows: DataFrame) -> DataFrame:
    scaled = feat.standard_scale(rows, feat.INDEX_FEATURES)
    return scaled.withColumn("features", F.array(*[F.col(f"z_{c}") for c in feat.INDEX_FEATURES]))


def knn_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of the five nearest other branch-months in standardised feature space."""
    rows = _standardised_index(labelled(spark, tables_dir)).select(*KPI_KEYS, "features", "score")
    return knn_predict(rows, rows, KPI_KEYS, "features", "score", k=5,
                       tie_columns=TIE_KEYS, exclude_self=True)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir)
    predicted = knn_regression(spark, tables_dir).join(rows.select(*KPI_KEYS, "score"), KPI_KEYS)
    return regression.regression_metrics(predicted, "score", "prediction")


def select_from_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute standardised least-squares coefficients; kept when at least their mean."""
    rows = _standardised_index(labelled(spark, tables_dir))
    vec = rows.withColumn("features", array_to_vector("features"))
    coefs = regression.linear_regression("score").fit(vec).coefficients.toArray()
    importance = [abs(float(c)) for c in coefs]
    mean = sum(importance) / len(importance)
    out = [(f, imp, imp >= mean) for f, imp in zip(feat.INDEX_FEATURES, importance)]
    return spark.createDataFrame(out, "feature string, importance double, kept boolean")


def f_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.f_scores(labelled(spark, tables_dir), feat.SCALED_COLUMNS, "score")


def visit_grain_f_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["Durasi_Rawat", "drug_qty", "cogs", "age"]
    visits = billed_visits(spark, tables_dir)
    complete = visits.dropna(subset=cols + ["revenue"]).select(*cols, "revenue")
    return regression.f_scores(complete, cols, "revenue")


def vif(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled(spark, tables_dir)
    five = ["jumlah_pasien", "avg_review", "cogs", "total_revenue", "total_profit"]
    four = [c for c in five if c != "cogs"]
    out = []
    for size, cols in ((5, five), (4, four)):
        values = regression.variance_inflation(regression.gram_matrix(rows, cols))
        out += [(size, c, v) for c, v in zip(cols, values)]
    return spark.createDataFrame(out, "feature_set int, feature string, vif double")


def _split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their split, checkpointed."""
    rows = with_split(labelled(spark, tables_dir))
    fm = _feature_rows(rows).join(rows.select(*KPI_KEYS, "split"), KPI_KEYS)
    return fm.checkpoint(eager=True)


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _split_features(spark, tables_dir)
    train = as_vectors(data.filter(F.col("split") == "train"))
    model = regression.tree_regression(distinct_values(data)).fit(train)
    return model.transform(as_vectors(data)).select(*KPI_KEYS, "split", "prediction")


def as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _boosted(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    data = _split_features(spark, tables_dir)
    train = as_vectors(data.filter(F.col("split") == "train"))
    model = regression.boosted_regression(preset).fit(train)
    return model.transform(as_vectors(data)).select(*KPI_KEYS, "split", "prediction")


def boosted_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _boosted(spark, tables_dir, "gbr")


def boosted_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _boosted(spark, tables_dir, "deep")


def boosted_min_leaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _boosted(spark, tables_dir, "min_leaf")


def svr_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _split_features(spark, tables_dir)
    model = fit_svr(data.filter(F.col("split") == "train"))
    return model.predict(data, model="all").select(*KPI_KEYS, "split", "prediction")


def approx_knn_lsh(spark: SparkSession, tables_dir: str, bucket_length: float = 1.0,
                   threshold: float = 1.5) -> DataFrame:
    """Mean score of the five nearest other branch-months found by random-projection hashing.

    A branch-month with fewer than five others within ``threshold`` is searched exactly.
    """
    plain = _standardised_index(labelled(spark, tables_dir)).select(*KPI_KEYS, "features", "score").checkpoint()
    rows = as_vectors(plain)
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes",
                                      bucketLength=bucket_length, numHashTables=4, seed=42)
    model = lsh.fit(rows)
    pairs = model.approxSimilarityJoin(rows, rows, threshold, distCol="dist").select(
        *[F.col(f"datasetA.{k}").alias(k) for k in KPI_KEYS],
        *[F.col(f"datasetB.{k}").alias(f"n_{k}") for k in KPI_KEYS],
        F.col("datasetB.score").alias("n_score"), "dist",
    )
    same = None
    for k in KPI_KEYS:
        cond = F.col(k) == F.col(f"n_{k}")
        same = cond if same is None else same & cond
    pairs = pairs.filter(~same)
    w = Window.partitionBy(*KPI_KEYS).orderBy("dist", *[f"n_{k}" for k in TIE_KEYS])
    nearest = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= NEIGHBOURS)
    found = (nearest.groupBy(*KPI_KEYS).agg(F.avg("n_score").alias("prediction"), F.count("*").alias("_n"))
             .filter(F.col("_n") == NEIGHBOURS).drop("_n").checkpoint())
    remote = plain.join(found.select(*KPI_KEYS), KPI_KEYS, "left_anti")
    exact = knn_predict(plain, remote, KPI_KEYS, label="score", k=NEIGHBOURS, tie_columns=TIE_KEYS,
                        exclude_self=True)
    return found.unionByName(exact)


def _winsorized_train(train: DataFrame, dims: int) -> DataFrame:
    """Training features capped at their interquartile fences (fitted on these rows)."""
    wide = train.select("*", *[F.col("features")[i].alias(f"_f{i}") for i in range(dims)])
    cols = [f"_f{i}" for i in range(dims)]
    capped = profiling.winsorize(wide, cols)
    return capped.withColumn("features", F.array(*[F.col(c) for c in cols])).drop(*cols)


def capped_index_features(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Feature rows of the given columns with their split; only the training rows are capped."""
    places = F.array(*[F.col("features")[feat.SCALED_COLUMNS.index(c)] for c in columns])
    data = _split_features(spark, tables_dir).withColumn("features", places)
    train = _winsorized_train(data.filter(F.col("split") == "train"), len(columns))
    return train.unionByName(data.filter(F.col("split") != "train")).checkpoint()


def _fit_predict_folds(name: str, train: DataFrame, test: DataFrame, fold: str) -> DataFrame:
    """Predictions for ``test`` rows, each by the model fitted on the ``train`` rows of its fold."""
    if name == "svr":
        return fit_svr(train, group_col=fold).predict(test, group_col=fold)
    parts = []
    for f in sorted(r[0] for r in test.select(fold).distinct().collect()):
        fitted = fit_regressor(name, train.filter(F.col(fold) == f), TIE_KEYS)
        parts.append(fitted.predict(test.filter(F.col(fold) == f)).select("label", "prediction", fold))
    return reduce(DataFrame.unionByName, parts)


def compare_models_cv(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Mean fold metrics of four regressors under k-fold cross-validation of the training split."""
    data = _split_features(spark, tables_dir)
    dims = len(data.select("features").first()[0])
    train = _winsorized_train(data.filter(F.col("split") == "train"), dims)
    folded = splits.contiguous_folds(train, KPI_KEYS, k).checkpoint(eager=True)
    # Each fold's training rows: every row, once for each fold it is not held out of.
    fold_ids = F.array(*[F.lit(i) for i in range(k)])
    fold_train = (folded.withColumn("_fold", F.explode(fold_ids))
                  .filter(F.col("_fold") != F.col("fold")))
    fold_test = folded.withColumn("_fold", F.col("fold"))
    metrics = None
    for name in MODEL_ORDER:
        pred = _fit_predict_folds(name, fold_train, fold_test, "_fold")
        per_fold = regression.regression_metrics(pred, "label", "prediction", by=["_fold"])
        mean = per_fold.agg(*[F.avg(m).alias(m) for m in ("mse", "rmse", "mae", "r2")])
        mean = mean.select(F.lit(name).alias("model"), "mse", "rmse", "mae", "r2")
        metrics = mean if metrics is None else metrics.unionByName(mean)
    return metrics


def _holdout(spark: SparkSession, tables_dir: str, models: list[str],
             winner: str | None = None) -> DataFrame:
    """Test metrics of each model; the fitted best one is kept under the name ``winner``."""
    data = _split_features(spark, tables_dir)
    dims = len(data.select("features").first()[0])
    train = _winsorized_train(data.filter(F.col("split") == "train"), dims).checkpoint(eager=True)
    test = data.filter(F.col("split") == "test")
    rows, fitted = [], {}
    for name in models:
        fitted[name] = fit_regressor(name, train, TIE_KEYS)
        m = regression.regression_metrics(fitted[name].predict(test), "label", "prediction").first()
        rows.append((name, m["mse"], m["rmse"], m["mae"], m["r2"]))
    best = min((r for r in rows if r[2] is not None), key=lambda r: r[2])[0]
    if winner:
        folder = save_regressor(fitted[best], best, model_path(spark, winner))
        catalog.log_folders(spark, {winner: folder})
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, mse double, rmse double, mae double, r2 double, best boolean")


def kept_winner(spark: SparkSession, winner: str = HOLDOUT_WINNER):
    """The fitted regressor that the latest comparison of that name kept."""
    return load_regressor(spark, catalog.newest_folders(spark, winner)[winner])


def holdout_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split metrics of the four regressors; the lowest RMSE is marked best and kept."""
    return _holdout(spark, tables_dir, MODEL_ORDER, HOLDOUT_WINNER)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each error metric, the model with the lowest value; ties go to the first listed."""
    metrics = _holdout(spark, tables_dir, MODEL_ORDER)
    position = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    parts = []
    for metric in ("mae", "mse", "rmse"):
        winner = (metrics.filter(F.col(metric).isNotNull())
                  .orderBy(F.col(metric).asc(), position.asc()).limit(1)
                  .select(F.lit(metric).alias("metric"), "model", F.col(metric).alias("value")))
        parts.append(winner)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def booster_holdout_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split metrics of the three boosting presets; the lowest RMSE is marked best and kept."""
    return _holdout(spark, tables_dir, list(regression.BOOSTERS), BOOSTER_WINNER)


# ---------------------------------------------------------------- index model

def fit_index_model(train: DataFrame, label: str = "score") -> PipelineModel:
    """Mean imputation, standardisation, coefficient-based selection, degree-two terms, OLS.

    Selection keeps the features whose absolute least-squares coefficient on
    the standardised features is at least the mean of those; it is fitted
    here and frozen into a ``VectorSlicer`` so the saved model is plain Spark ML.
    """
    imputer = Imputer(strategy="mean", inputCols=feat.INDEX_FEATURES,
                      outputCols=[f"_i_{c}" for c in feat.INDEX_FEATURES])
    assembler = VectorAssembler(inputCols=[f"_i_{c}" for c in feat.INDEX_FEATURES],
                                outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True)
    typed = train.withColumns({c: F.col(c).cast(T.DoubleType()) for c in feat.INDEX_FEATURES})
    prefix = Pipeline(stages=[imputer, assembler, scaler]).fit(typed)
    scaled = prefix.transform(typed)
    coefs = regression.linear_regression(label, "_scaled").fit(scaled).coefficients.toArray()
    importance = [abs(float(c)) for c in coefs]
    mean = sum(importance) / len(importance)
    kept = [i for i, imp in enumerate(importance) if imp >= mean]
    slicer = VectorSlicer(inputCol="_scaled", outputCol="_kept", indices=kept)
    poly = PolynomialExpansion(inputCol="_kept", outputCol="_terms", degree=2)
    ols = regression.linear_regression(label, "_terms")
    suffix = Pipeline(stages=[slicer, poly, ols]).fit(scaled)
    return PipelineModel(stages=list(prefix.stages) + list(suffix.stages))


def prepared(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(T.DoubleType()) for c in feat.INDEX_FEATURES})


def index_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the index model trained on these input tables is saved."""
    from carepulse.plans.refresh import input_fingerprint

    return model_path(spark, f"{INDEX_MODEL_DIR}/{input_fingerprint(spark, tables_dir)}")


def train_index_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the index model on the training split, saves it and reports split metrics."""
    rows = with_split(labelled(spark, tables_dir)).checkpoint(eager=True)
    model = fit_index_model(prepared(rows.filter(F.col("split") == "train")))
    path = index_model_path(spark, tables_dir)
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(prepared(rows)).select(*KPI_KEYS, "split", "score", "prediction")
    catalog.write_table(regression.regression_metrics(scored, "score", "prediction", by=["split"]),
                        METRICS_TABLE)
    return scored.select(*KPI_KEYS, "split", "prediction")


def saved_index_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The index model saved for these input tables, trained first when there is none."""
    path = index_model_path(spark, tables_dir)
    try:
        return PipelineModel.load(path)
    except Exception:
        train_index_model(spark, tables_dir)
        return PipelineModel.load(path)


def score_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted index of every branch-month of a batch of billed visits (not clamped)."""
    from carepulse.operators.kpis import monthly_kpis

    model = saved_index_model(spark, tables_dir)
    kpis = monthly_kpis(Stages(spark, tables_dir).billed_for_kpis())
    return model.transform(prepared(kpis)).select(*KPI_KEYS, "prediction")


def _first_model(spark: SparkSession, tables_dir: str) -> LinearRegressionModel:
    """A least-squares model on z-scores of the index features, fitted on the training split and saved."""
    train = with_split(labelled(spark, tables_dir)).filter(F.col("split") == "train")
    scaled = feat.standard_scale(feat.impute_mean(train, feat.INDEX_FEATURES), feat.INDEX_FEATURES)
    fitted = regression.linear_regression("score", "features").fit(
        _index_vector(scaled, [f"z_{c}" for c in feat.INDEX_FEATURES]))
    fitted.write().overwrite().save(model_path(spark, FIRST_MODEL_DIR))
    return fitted


def score_visits_batch_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload page's scoring: visit-count KPIs min-max scaled within the batch.

    They are fed to a model trained on z-scores. The page has always mixed the two
    scales, and its users compare scores with earlier ones, so the mismatch stays.
    A branch-month that lacks a feature gets the batch's mean of it.
    """
    from carepulse.operators.kpis import column_extents, minmax_scaled, monthly_kpis

    model = _first_model(spark, tables_dir)
    kpis = monthly_kpis(Stages(spark, tables_dir).billed_for_kpis(), count_visits=True)
    extents = column_extents(kpis, feat.INDEX_FEATURES)
    scaled = kpis.withColumns({c: minmax_scaled(c, extents[c]) for c in feat.INDEX_FEATURES})
    filled = feat.impute_mean(scaled, feat.INDEX_FEATURES)
    return model.transform(_index_vector(filled)).select(*KPI_KEYS, "prediction")


PHIK_INTERVAL = ["month", "year", "jumlah_pasien", "avg_review", "cogs", "total_revenue",
                 "total_profit", "score"]


def phik_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phi-K among branch and the eight numeric branch-month columns (long format)."""
    from carepulse.operators.phik import phik_matrix as phik

    return phik(scored_index(spark, tables_dir), ["branch_name"], PHIK_INTERVAL)
