"""Learned attrition scores, as an alternative to the fixed risk rules.

A logistic regression (Spark ML, trained on the executors) predicts the
chance that an employee has left, labelled by inactive status, from tenure,
salary standing within the department and the department's leaving rate. That
rate never includes held-out employees or those of one's own part of the
training set. Employees are dealt to parts by a hash of their id, so the split
is deterministic and needs no sampling pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import is_active, tenure_months
from workforce.operators.planning import retention_risk
from workforce.operators.ranking import percent_rank_col, value_positions
from workforce.session import checkpoint_root

HOLDOUT_BUCKETS = 5  # the first is held out; the others learn from each other's departments
PRIOR_STAFF = 20  # staff with the overall leaving rate that each department starts with


def attrition_features(employees: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    """Per employee of a known department: features, label and split."""
    pop = employees.join(departments.select("department_id"), "department_id", "left_semi")
    pos = value_positions(pop, "department_id", "salary")
    dept = pop.groupBy("department_id").agg(F.avg(F.col("salary").cast("double")).alias("_dept_avg"))
    months = tenure_months(F.col("hire_date"), as_of)
    return (pop.join(pos.select("department_id", "salary", "n_before", "n_group"),
                     ["department_id", "salary"])
            .join(dept, "department_id")
            .select("employee_id", "department_id",
                    months.cast("double").alias("tenure_months"),
                    percent_rank_col(F.col("n_before"), F.col("n_group")).alias("salary_percentile"),
                    F.when(F.col("_dept_avg") > 0, F.col("salary").cast("double") / F.col("_dept_avg"))
                     .otherwise(F.lit(1.0)).alias("salary_ratio"),
                    F.when(is_active(), 0.0).otherwise(1.0).alias("label"),
                    F.pmod(F.xxhash64("employee_id"), F.lit(HOLDOUT_BUCKETS)).alias("part"))
            .withColumn("is_holdout", F.col("part") == 0))


def with_department_rate(features: DataFrame) -> DataFrame:
    """Add each department's leaving rate in the other parts of the training set."""
    parts = (features.groupBy("department_id", "part")
             .agg(F.sum(F.when(~F.col("is_holdout"), F.col("label"))).alias("left"), F.count(F.when(~F.col("is_holdout"), 1)).alias("staff")))
    every = Window.partitionBy("department_id")  # a row per part
    overall = features.where("not is_holdout").agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("overall"))

    def others(name):
        return F.coalesce(F.sum(name).over(every), F.lit(0)) - F.coalesce(F.col(name), F.lit(0))

    rates = parts.select("department_id", "part", others("left").alias("left"), others("staff").alias("staff")).crossJoin(F.broadcast(overall)).select(
        "department_id", "part", ((F.col("left") + PRIOR_STAFF * F.col("overall")) / (F.col("staff") + PRIOR_STAFF)).alias("department_rate"))
    return features.join(rates, ["department_id", "part"])


def fit_attrition_model(features: DataFrame):
    """Fit the scaler and the logistic regression on the training rows."""
    stages = [
        VectorAssembler(inputCols=["tenure_months", "salary_percentile", "salary_ratio", "department_rate"], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(features.where(~F.col("is_holdout")))


def attrition_model(employees: DataFrame, departments: DataFrame,
                    as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Learned leaving probability for every employee of a known department.

    Columns: employee_id, department_id, tenure_months, salary_percentile,
    label (1 = not active), is_holdout, leave_probability and holdout_auc
    (area under the ROC curve on the held-out employees, the same on every
    row).
    """
    checkpoint_root(employees.sparkSession)
    feats = with_department_rate(attrition_features(employees, departments, as_of).checkpoint()).checkpoint()
    model = fit_attrition_model(feats)
    scored = model.transform(feats)
    held = scored.where(F.col("is_holdout"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(held)
    return scored.select(
        "employee_id", "department_id", F.col("tenure_months").cast("int").alias("tenure_months"),
        "salary_percentile", F.col("label").cast("int").alias("label"), "is_holdout",
        vector_to_array("probability")[1].alias("leave_probability"),
        F.lit(float(auc)).alias("holdout_auc"))


def attrition_scores_vs_rules(employees: DataFrame, departments: DataFrame,
                              as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Learned scores of active staff against their rule-based risk label.

    One row per (department, rule label): employees, mean and highest
    learned probability, and how many of them the model ranks in the top
    quarter of their department's scores.
    """
    scores = attrition_model(employees, departments, as_of).select("employee_id", "leave_probability")
    rules = retention_risk(employees, departments, as_of).select("employee_id", "department_id",
                                                                "retention_risk")
    joined = rules.join(scores, "employee_id")
    pos = value_positions(joined, "department_id", "leave_probability", descending=True)
    top = pos.select("department_id", "leave_probability",
                     (F.col("n_before") < F.col("n_group") * 0.25).alias("_top"))
    return (joined.join(top, ["department_id", "leave_probability"])
            .groupBy("department_id", "retention_risk")
            .agg(F.count("*").alias("employees"),
                 F.avg("leave_probability").alias("mean_leave_probability"),
                 F.max("leave_probability").alias("max_leave_probability"),
                 F.count(F.when(F.col("_top"), 1)).alias("in_top_quarter")))
