"""Demand-model jobs: split, train, evaluate, record, and score."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import snapshot_time, week_start
from orderlake.operators import demand as dm
from orderlake.operators.dedupe import latest_per_key
from orderlake.operators.forecast import choose_look_back, next_week, weekly_series
from orderlake.operators.lines import fit_lines
from orderlake.operators.names import with_normalized_name
from orderlake.operators.requests import daily_scoring, earliest_per_request, rejected_requests, request_prices
from orderlake.plans.batch import bronze_rows, deduplicated_gold_rows, gold_rows, product_stats_by_snapshot
from orderlake.schemas import GOLD_COLUMNS
from orderlake.session import run_dir, write_version
from orderlake.sources.models import ModelStore
from orderlake.sources.tables import read_table

MODEL_TYPE = "LinearRegression"
INPUT_SCHEMA = [{"name": dm.FEATURE, "type": "double"}]
OUTPUT_SCHEMA = [{"name": "prediction", "type": "double"}]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def demand_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows marked training or test by the seeded, size-exact 80/20 holdout.

    The split reads its input twice, so gold is stored first."""
    gold = _stored(gold_rows(spark, root), f"{run_dir(spark, 'demand_holdout_split')}/gold")
    return dm.holdout_split(gold).select(*GOLD_COLUMNS, "is_test")


def _split_stored(gold: DataFrame, work: str) -> tuple[DataFrame, dict]:
    """Store gold, split it and store the split, so gold is computed once and
    fit and evaluation read the same rows.  Returns the stored split and what
    ``check_training_input`` found in it."""
    missing = [c for c in (dm.FEATURE, dm.LABEL) if c not in gold.columns]
    if missing:
        raise dm.TrainingError(f"missing columns: {missing}")
    gold = _stored(gold, f"{work}/gold")
    split = _stored(dm.holdout_split(gold).select(*GOLD_COLUMNS, "is_test"), f"{work}/split")
    return split, dm.check_training_input(split)


def _fit(split: DataFrame, n_train: int):
    if n_train == 0:
        raise dm.TrainingError("no training row remains after the holdout")
    return dm.fit_line(split.filter(~F.col("is_test")))


def train_model(gold: DataFrame, models: str, work: str) -> DataFrame:
    """Split, fit on training rows, evaluate on test rows and record the run.

    Returns the run row: model_type, slope, intercept, mse, r2, n_train, n_test.
    """
    spark = gold.sparkSession
    split, found = _split_stored(gold, work)
    model = _fit(split, found["n_train"])
    line = dm.Line.of(model)
    test = split.filter(F.col("is_test")).withColumn("prediction", line.predict(F.col(dm.FEATURE)))
    scores = dm.holdout_metrics(test).first()
    metrics = {"model_type": MODEL_TYPE, "slope": line.slope, "intercept": line.intercept,
               "mse": float(scores["mse"]), "r2": float(scores["r2"]),
               "n_train": found["n_train"], "n_test": int(scores["n"]),
               "least_feature": found["least_feature"], "greatest_feature": found["greatest_feature"]}
    store = ModelStore(spark, models)
    version = store.save(model, metrics, INPUT_SCHEMA, OUTPUT_SCHEMA)
    return (store.runs().filter(F.col("version") == version)
            .select("model_type", "slope", "intercept", "mse", "r2", "n_train", "n_test"))


def train_demand_model(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Fit and evaluate the demand model on gold; save a new version and its run record."""
    work = run_dir(spark, "train_demand_model")
    return train_model(gold_rows(spark, root), models or f"{work}/models", work)


def train_deduplicated_demand_model(spark: SparkSession, root: str,
                                    models: str | None = None) -> DataFrame:
    """The demand model trained on gold built from the newest copy of each order."""
    work = run_dir(spark, "train_deduplicated_demand_model")
    return train_model(deduplicated_gold_rows(spark, root), models or f"{work}/models", work)


def demand_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the held-out gold products from the line fitted on the rest."""
    work = run_dir(spark, "demand_holdout_predictions")
    split, found = _split_stored(gold_rows(spark, root), work)
    line = dm.Line.of(_fit(split, found["n_train"]))
    return (split.filter(F.col("is_test"))
            .select("product_name", "avg_price", "total_quantity",
                    line.predict(F.col("avg_price")).alias("prediction")))


def train_into_store(spark: SparkSession, root: str, work: str) -> ModelStore:
    """Train the demand model on gold under ``root`` into a store at ``work/models``."""
    models = f"{work}/models"
    train_model(gold_rows(spark, root), models, work)
    return ModelStore(spark, models)


def score_gold_products(spark: SparkSession, root: str) -> DataFrame:
    """Predicted demand and residual for every gold product under the trained model."""
    work = run_dir(spark, "score_gold_products")
    store = train_into_store(spark, root, work)
    line = store.line()
    gold = spark.read.parquet(f"{work}/split")
    pred = line.predict(F.col("avg_price"))
    return gold.select("product_name", "avg_price", "total_quantity", pred.alias("prediction"),
                       (F.col("total_quantity") - pred).alias("residual"))


def score_requests(requests: DataFrame, store: ModelStore, version: int | None = None) -> DataFrame:
    """Scores of every valid request under the named (default newest) model version.

    Bodies are checked against the version's saved input schema.
    """
    line = store.line(version)
    columns = store.input_columns(version)
    prices = request_prices(earliest_per_request(requests), columns)
    return prices.select("request_id", "position", F.col(columns[0]).alias("avg_price"),
                         line.predict(F.col(columns[0])).alias("prediction"))


def score_prices(prices: DataFrame, store: ModelStore, version: int | None = None) -> DataFrame:
    """Predicted demand for each row of a frame of prices (batch scoring).

    The frame must hold the model's saved input columns; extra columns are
    carried through.
    """
    columns = store.input_columns(version)
    missing = [c for c in columns if c not in prices.columns]
    if missing:
        raise ValueError(f"input lacks the model's columns {missing}")
    line = store.line(version)
    return prices.withColumn("prediction", line.predict(F.col(columns[0])))


def price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests received by the scoring endpoint."""
    return read_table(spark, root, "price_requests")


def score_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Demand predicted by the newest model for each price of every valid request."""
    work = run_dir(spark, "score_price_requests")
    store = train_into_store(spark, root, work)
    return score_requests(price_requests(spark, root), store)


def reject_bad_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be scored, with the first reason: the endpoint's errors."""
    return rejected_requests(price_requests(spark, root), [c["name"] for c in INPUT_SCHEMA])


def monitor_price_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per day: scoring traffic, rejections, and prices outside the range the model was trained on."""
    store = train_into_store(spark, root, run_dir(spark, "monitor_price_scoring"))
    run = store.record()
    return daily_scoring(price_requests(spark, root), store.input_columns(), store.line(),
                         (run["least_feature"], run["greatest_feature"]))


def weekly_prices(orders: DataFrame) -> DataFrame:
    """Units and mean price per product and order week: product_name, week, units, price.

    Prices are summed in cents, so a product whose price never changes has the same mean in
    every week.  Orders without a date are left out."""
    week = week_start(F.col("order_date").cast("date"))
    return orders.where("order_date IS NOT NULL").groupBy("product_name", week.alias("week")).agg(
        F.sum("quantity").alias("units"), ((F.sum("price") * 100).cast("double") / (F.count("price") * 100)).alias("price"))


def product_price_response(spark: SparkSession, root: str, models: str | None = None, least_weeks: int = 3) -> DataFrame:
    """Each product's own demand line over its weeks, saved as one model version.

    Built from the newest copy of each order; products with fewer than ``least_weeks`` weeks
    have no line."""
    store = ModelStore(spark, models or f"{run_dir(spark, 'product_price_response')}/models")
    orders = latest_per_key(bronze_rows(spark, root).select("order_id", "snapshot_id", "product_name", "quantity", "price", "order_date"),
                            "order_id", "snapshot_id")
    lines = fit_lines(weekly_prices(orders), ["product_name"], "price", "units").withColumnRenamed("points", "weeks")
    version = store.save_lines(lines.where(F.col("weeks") >= least_weeks), "LinePerProduct",
                               [{"name": "product_name", "type": "string"}, {"name": "price", "type": "double"}], OUTPUT_SCHEMA)
    return store.lines(version)


def backtest_lines(gold: DataFrame) -> DataFrame:
    """How well the line fitted to each snapshot's gold predicts the next snapshot's.

    ``gold`` has product statistics per snapshot_id.  All products of the next snapshot count,
    new ones included.  The last snapshot, and so a single one, gives no row."""
    lines = fit_lines(gold, ["snapshot_id"], dm.FEATURE, dm.LABEL).select("snapshot_id", "slope", "intercept")
    # One row a snapshot, so the unpartitioned window stays small.
    following = (gold.select("snapshot_id").distinct()
                 .withColumn("next_snapshot_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id"))))
    lines = lines.join(following.where("next_snapshot_id IS NOT NULL"), "snapshot_id")
    scored = gold.withColumnRenamed("snapshot_id", "next_snapshot_id").join(lines, "next_snapshot_id").withColumn(
        "prediction", F.col("intercept") + F.col("slope") * F.col(dm.FEATURE))
    return dm.holdout_metrics(scored, by=("snapshot_id", "next_snapshot_id", "slope", "intercept")).select(
        "snapshot_id", "next_snapshot_id", "slope", "intercept", F.col("n").alias("n_products"), "mse", "r2")


def backtest_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """The demand model of each landing, tested on the gold of the next."""
    gold = _stored(product_stats_by_snapshot(spark, root), f"{run_dir(spark, 'backtest_demand_model')}/gold")
    return backtest_lines(gold)


PROMOTION_SCHEMA = ("snapshot_id string, slope double, intercept double, mse double, production_mse double, "
                    "promoted boolean, production_snapshot_id string")
# A new version may be worse by this share of the production version's error.
TOLERANCE = 1e-6


def landing_errors(gold: DataFrame) -> DataFrame:
    """The line trained on each snapshot's gold, with what the errors of any other line on its test rows follow from.

    Per snapshot_id: slope, intercept, n_train, n_test, mse, and over the test rows the mean error
    and the mean, variance and covariance (with the error) of the feature.  Snapshots without a
    training row are left out.
    """
    split = dm.holdout_split(gold, by=("snapshot_id",))
    lines = fit_lines(split.where("NOT is_test"), ["snapshot_id"], dm.FEATURE, dm.LABEL).select(
        "snapshot_id", "slope", "intercept", F.col("points").alias("n_train"))
    x = F.col(dm.FEATURE)
    error = F.col(dm.LABEL) - (F.col("intercept") + F.col("slope") * x)
    return split.where("is_test").join(lines, "snapshot_id").withColumn("error", error).groupBy(
        "snapshot_id", "slope", "intercept", "n_train").agg(
        F.count("*").alias("n_test"), F.avg(F.col("error") * F.col("error")).alias("mse"), F.avg("error").alias("error"),
        F.avg(x).alias("x"), F.var_pop(x).alias("var_x"), F.covar_pop(x, F.col("error")).alias("covar"))


def error_of_line(landing: dict, slope: float, intercept: float) -> float:
    """Mean squared error of another line on a landing's test rows."""
    tilt = landing["slope"] - slope
    shift = landing["intercept"] - intercept + tilt * landing["x"]
    return (landing["mse"] + 2 * shift * landing["error"] + 2 * tilt * landing["covar"]
            + shift * shift + tilt * tilt * landing["var_x"])


def promote_versions(landings: list[dict]) -> list[dict]:
    """Decide at each landing, oldest first, whether its new version replaces the one in production."""
    production, decided = None, []
    for landing in landings:
        before = None if production is None else error_of_line(landing, production["slope"], production["intercept"])
        promoted = before is None or landing["mse"] <= before * (1 + TOLERANCE)
        production = landing if promoted else production
        decided.append({**landing, "production_mse": before, "promoted": promoted,
                        "production_snapshot_id": production["snapshot_id"]})
    return decided


def promote_demand_model(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """The demand model retrained at each landing; a version enters production only if it predicts no worse.

    Every version is saved with its metrics and its stage: production, archived or rejected.
    Only one row per landing reaches the driver."""
    work = run_dir(spark, "promote_demand_model")
    gold = _stored(product_stats_by_snapshot(spark, root), f"{work}/gold")
    unknown = gold.where(F.col(dm.FEATURE).isNull() | F.col(dm.LABEL).isNull())
    if not unknown.isEmpty():
        raise dm.TrainingError(f"NULL {dm.FEATURE} or {dm.LABEL} in gold")
    decided = promote_versions([r.asDict() for r in landing_errors(gold).orderBy("snapshot_id").collect()])
    if decided:
        store = ModelStore(spark, models or f"{work}/models")
        former = store.production_version()
        versions = store.save_versions([{**d, "model_type": MODEL_TYPE} for d in decided], INPUT_SCHEMA, OUTPUT_SCHEMA)
        stages = {v: "archived" if d["promoted"] else "rejected" for v, d in zip(versions, decided)}
        newest = max(v for v, d in zip(versions, decided) if d["promoted"])
        store.set_stages({**({former: "archived"} if former else {}), **stages, newest: "production"})
    columns = [c.split(" ")[0] for c in PROMOTION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(d[c] for c in columns) for d in decided], PROMOTION_SCHEMA)


def forecast_product_demand(spark: SparkSession, root: str, models: str | None = None, forecasts: str | None = None) -> DataFrame:
    """Each product's units of the last full week, with the forecast made for it from the weeks before.

    Saves the look-back chosen as a new model version with its error, and a forecast for the
    week after (normalized_name, week, prediction) as the next version of ``forecasts``."""
    work = run_dir(spark, "forecast_product_demand")
    bronze = bronze_rows(spark, root).select("order_id", "snapshot_id", "product_name", "quantity", "order_date")
    newest = bronze.agg(F.max("snapshot_id").alias("id")).select(
        F.date_sub(week_start(snapshot_time(F.col("id")).cast("date")), 7)).first()[0]
    if newest is None:
        return spark.createDataFrame([], "normalized_name string, week date, units bigint, prediction double")
    orders = latest_per_key(bronze, "order_id", "snapshot_id").where("order_date IS NOT NULL")
    # One row per spelling and week is left before names are normalized.
    spelled = orders.groupBy("product_name", week_start(F.col("order_date").cast("date")).alias("week")).agg(F.sum("quantity").alias("units"))
    spelled = _stored(spelled, f"{work}/spelled")
    names = with_normalized_name(spelled.select("product_name").distinct())
    named = spelled.join(names, spelled["product_name"].eqNullSafe(names["product_name"]))
    weekly = _stored(named.groupBy("normalized_name", "week").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")), f"{work}/weekly")

    series = _stored(weekly_series(weekly, "normalized_name", newest), f"{work}/series")
    look_back, _ = choose_look_back(series)
    actual = weekly.where(F.col("week") == F.lit(newest)).select(F.col("normalized_name").alias("name"), F.col("units").alias("sold"))
    tested = _stored(series.join(actual, F.col("normalized_name").eqNullSafe(F.col("name")), "left").select(
        "normalized_name", F.lit(newest).alias("week"), F.coalesce("sold", F.lit(0)).cast("bigint").alias("units"),
        next_week(F.col("series"), F.lit(look_back)).cast("double").alias("prediction")), f"{work}/tested")

    error = F.col("units") - F.col("prediction")
    scores = tested.agg(F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"), F.count("*").alias("n_test")).first()
    store = ModelStore(spark, models or f"{work}/models")
    store.save_lines(spark.createDataFrame([(look_back,)], "look_back_weeks int"), "MedianOfLastWeeks",
                     [{"name": "normalized_name", "type": "string"}], OUTPUT_SCHEMA, scores.asDict())
    coming = newest + timedelta(days=7)
    write_version(weekly_series(weekly, "normalized_name", coming).select(
        "normalized_name", F.lit(coming).alias("week"), next_week(F.col("series"), F.lit(look_back)).alias("prediction")),
        forecasts or f"{work}/forecasts")
    return tested
