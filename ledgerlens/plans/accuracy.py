"""How well phases of earlier years could have been forecast, on phases held out from training.

* Cost at completion: at a stage of progress, cost to date over reported progress
  extrapolates the final cost.  A regression learned on finished phases corrects this for
  progress that runs ahead of the work, by office, billing type, kind of phase and fee.
* Billing type: how often each type occurs among the other phases of the same project,
  client, office and kind is evidence for it, weighed against how common the type is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedupe import union_all
from ledgerlens.session import scratch_path
from ledgerlens.sinks import write_table
from ledgerlens.sources.accounts import Sources

STAGES = (25, 50, 75)
#: Phases that ended before this day are for training, later ones held out.
TRAINED_UNTIL = dt.date(2020, 1, 1)
#: Width of the hashed categories of the cost model.
CATEGORY_FEATURES = 1 << 9
#: How many phases' worth of doubt counts against the types seen around a phase.
DOUBT = 0.5
AROUND = ("project", "client", "office", "kind")


def phase_attributes(phases: DataFrame) -> DataFrame:
    """Adds ``type`` (NULL if missing), ``project``, ``client``, ``office`` and ``kind`` of each phase."""
    billing = F.upper(F.trim("rev_type"))
    return phases.withColumns({
        "type": F.when(billing != "", billing), "project": F.rtrim("wbs1"), "client": F.substring("wbs1", 1, 3),
        "office": F.substring_index("org", ":", 1), "kind": F.lower(F.trim(F.substring_index("name", "/", -1)))})


def _positive(c: Column) -> Column:
    return F.greatest(c.cast("double"), F.lit(1.0))


def stage_rows(phases: DataFrame, progress: DataFrame, trained_until: dt.date = TRAINED_UNTIL,
               stages: tuple[int, ...] = STAGES) -> tuple[DataFrame, DataFrame]:
    """Finished phases with their final cost, and their state when they first reached each stage.

    The state has nothing from later periods: ``extrapolated`` is cost over reported progress.
    """
    final = progress.groupBy("phase_id").agg(F.max_by("cost_to_date", "period").cast("double").alias("final_cost"))
    finished = (phase_attributes(phases.where("end_date IS NOT NULL")).join(final, "phase_id")
                .withColumn("training", F.col("end_date") < F.lit(trained_until)))
    reached = (progress.withColumn("stage", F.explode(F.array(*map(F.lit, stages)))).where("pct_comp >= stage")
               .groupBy("phase_id", "stage").agg(F.min_by(F.struct("cost_to_date", "pct_comp"), "period").alias("at")))
    extrapolated = _positive(F.col("at.cost_to_date") * 100 / F.least(F.col("at.pct_comp"), F.lit(100)))
    blank = {c: F.coalesce(c, F.lit("")) for c in ("office", "type", "kind", "charge_type")}
    states = finished.join(reached, "phase_id").withColumns({**blank, "extrapolated": extrapolated}).withColumns({
        "log_extrapolated": F.log("extrapolated"), "log_fee": F.log(_positive(F.coalesce(F.col("fee").cast("double"), F.col("extrapolated")))),
        "log_rise": F.log(_positive(F.col("final_cost")) / F.col("extrapolated"))})
    return finished, states


def completion_model() -> Pipeline:
    """From a phase's state to how far its final cost exceeds the extrapolated one, as a logarithm."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=["office", "type", "kind", "charge_type"], outputCol="categories", numFeatures=CATEGORY_FEATURES),
        VectorAssembler(inputCols=["log_extrapolated", "log_fee", "categories"], outputCol="features"),
        LinearRegression(labelCol="log_rise", regParam=0.002, elasticNetParam=0.0, solver="normal")])


def held_out_forecasts(states: DataFrame, stages: tuple[int, ...] = STAGES) -> DataFrame:
    """``stage``, ``phase_id``, ``forecast``, ``final_cost`` of every held-out phase that reached the stage.

    Where no training phase reached a stage, the extrapolated cost is the forecast.
    """
    found = []
    for stage in stages:
        rows = states.where(F.col("stage") == stage)
        training, held_out = rows.where("training"), rows.where("NOT training")
        rise = F.lit(0.0)
        if not training.isEmpty():
            held_out, rise = completion_model().fit(training).transform(held_out), F.col("prediction")
        found.append(held_out.select("stage", "phase_id", (F.col("extrapolated") * F.exp(rise)).alias("forecast"), "final_cost"))
    return union_all(found)


def phase_cost_forecast_accuracy(finished: DataFrame, forecasts: DataFrame, stages: tuple[int, ...] = STAGES) -> DataFrame:
    """Mean absolute error per stage, beside always forecasting the mean of the training phases."""
    trained = finished.where("training").agg(F.count("*").alias("training_phases"), F.avg("final_cost").alias("mean"))
    wanted = finished.sparkSession.createDataFrame([(s,) for s in stages], "stage int")
    errors = forecasts.crossJoin(F.broadcast(trained)).groupBy("stage").agg(
        F.count("*").alias("heldout_phases"), F.avg(F.abs(F.col("final_cost") - F.col("mean"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("final_cost") - F.col("forecast"))).alias("model_mae"))
    return wanted.crossJoin(trained.select("training_phases")).join(errors, "stage", "left").select(
        "stage", "training_phases", F.coalesce("heldout_phases", F.lit(0)).alias("heldout_phases"), "baseline_mae", "model_mae")


def _around(rows: DataFrame) -> DataFrame:
    """A row for each project, client, office and kind that a phase belongs to."""
    groups = F.array(*(F.struct(F.lit(g).alias("name"), F.col(g).alias("value")) for g in AROUND))
    return rows.withColumn("group", F.explode(groups)).where("group.value IS NOT NULL")


def suggested_types(training: DataFrame, asked: DataFrame) -> DataFrame:
    """``phase_id``, ``suggested``: the likeliest type of each ``asked`` phase, from ``training`` phases alone.

    A type's chance is its share of all training phases, times 1 + n / (``DOUBT`` * share)
    for the n phases of that type in each group around the phase.  Equal chances go
    to the type that comes first by code.
    """
    total = training.agg(F.count("*").alias("all"))
    shares = training.groupBy("type").agg(F.count("*").alias("n")).crossJoin(total).select("type", (F.col("n") / F.col("all")).alias("share"))
    seen = _around(training).groupBy("group", "type").agg(F.count("*").alias("n")).join(shares, "type")
    seen = seen.select("group", "type", F.log1p(F.col("n") / (DOUBT * F.col("share"))).alias("evidence"))
    # Without any evidence the commonest type is the likeliest.
    commonest = shares.agg(F.min_by("type", F.struct(-F.col("share"), "type")).alias("type")).where("type IS NOT NULL")
    evidence = _around(asked).select("phase_id", "group").join(seen, "group").select("phase_id", "type", "evidence")
    evidence = evidence.union(asked.select("phase_id").crossJoin(commonest).withColumn("evidence", F.lit(0.0)))
    scores = evidence.groupBy("phase_id", "type").agg(F.sum("evidence").alias("evidence")).join(shares, "type")
    chance = F.round(F.col("evidence") + F.log("share"), 9)
    return scores.groupBy("phase_id").agg(F.min_by("type", F.struct(-chance, "type")).alias("suggested"))


def held_out_types(phases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training phases, and the newest phase of each project with its suggested type."""
    typed = phase_attributes(phases).where("type IS NOT NULL")
    newest = typed.groupBy("project").agg(F.max("phase_id").alias("newest"))
    typed = typed.join(newest, "project")
    training, held_out = typed.where("phase_id <> newest"), typed.where("phase_id = newest")
    suggested = suggested_types(training, held_out)
    return training, held_out.join(suggested, "phase_id", "left").select("phase_id", "project", F.col("type").alias("actual"), "suggested")


def billing_type_model_accuracy(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Share of held-out phases whose type is suggested rightly, beside always suggesting the commonest."""
    counts = training.groupBy("type").agg(F.count("*").alias("n"))
    trained = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("training_phases"),
                         F.min_by("type", F.struct(-F.col("n"), "type")).alias("commonest_type"))
    return trained.join(held_out, F.lit(True), "left").groupBy("training_phases", "commonest_type").agg(
        F.count("phase_id").alias("heldout_phases"),
        F.avg(F.when(F.col("phase_id").isNotNull(), (F.col("actual") == F.col("commonest_type")).cast("double"))).alias("baseline_accuracy"),
        F.avg(F.when(F.col("phase_id").isNotNull(), (F.col("actual") == F.col("suggested")).cast("double"))).alias("model_accuracy"),
    ).select("training_phases", "heldout_phases", "commonest_type", "baseline_accuracy", "model_accuracy")


def phase_cost_forecast_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast all held-out phases, store the forecasts, and sum up their errors."""
    src = Sources(spark, tables_dir)
    finished, states = stage_rows(src.raw("past_phases"), src.raw("phase_progress").distinct())
    states = write_table(states.drop("at"), scratch_path(spark, "phase_states"))
    forecasts = write_table(held_out_forecasts(states), scratch_path(spark, "phase_forecasts"))
    return phase_cost_forecast_accuracy(finished, forecasts)


def billing_type_model_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the type of every held-out phase, store the suggestions, and count the right ones."""
    training, held_out = held_out_types(Sources(spark, tables_dir).raw("past_phases"))
    return billing_type_model_accuracy(training, write_table(held_out, scratch_path(spark, "suggested_types")))
