"""How likely each listener is to stop listening, learned from the play facts.

A listener churns at an instant if they play nothing in the ``silence_days`` after
it.  The past holds the answers for earlier instants: the model learns from what
listeners had done by some of them and whether they then fell silent, and is applied
to what they have done by now.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
FEATURES = ("idle", "silent", "recent_plays", "plays", "active_days")


def listener_days(songplays: DataFrame) -> DataFrame:
    """(user_id, age, plays, last_play) per listener and day, ``age`` days before the last of all plays."""
    plays = songplays.select("user_id", "start_time").dropna()
    latest = plays.agg(F.max("start_time")).first()[0]
    age = F.floor((F.unix_micros(F.lit(latest)) - F.unix_micros("start_time")) / F.lit(MICROS_PER_DAY))
    return plays.groupBy("user_id", age.alias("age")).agg(
        F.count(F.lit(1)).alias("plays"), F.max("start_time").alias("last_play")
    )


def _habits(since: int, silence_days: int) -> list[Column]:
    """Features of a listener as of ``since`` days ago, and whether they fell silent after it."""
    age, n = F.col("age") - F.lit(since), F.col("plays")
    lately, season = age.between(0, silence_days - 1), age.between(0, 3 * silence_days - 1)
    idle = F.min(F.when(age >= 0, age))
    return [
        F.log1p(idle).alias("idle"),
        (idle >= silence_days).cast("double").alias("silent"),
        F.log1p(F.sum(F.when(lately, n).otherwise(0))).alias("recent_plays"),
        F.log1p(F.sum(F.when(season, n).otherwise(0))).alias("plays"),
        F.log1p(F.count_if(season)).alias("active_days"),
        (F.count_if(age.between(-silence_days, -1)) == 0).cast("double").alias("churned"),
    ]


def predict_churn(songplays: DataFrame, silence_days: int = 30, instants: int = 3) -> DataFrame:
    """(user_id, last_play, churn_probability) for each user with plays.

    The probability is that of no play in the ``silence_days`` after the last of all
    plays.  A logistic regression learns from up to ``instants`` earlier instants,
    ``silence_days`` apart.  Where the past shows only one outcome, or none, everyone
    gets its smoothed share.
    """
    days = listener_days(songplays).checkpoint()

    def as_of(since: int) -> DataFrame:
        return days.groupBy("user_id").agg(F.max("last_play").alias("last_play"), *_habits(since, silence_days))

    past = [as_of(n * silence_days).where("idle is not null") for n in range(1, instants + 1)]
    examples = reduce(DataFrame.unionAll, past).select(*FEATURES, "churned").checkpoint()
    seen, churned = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("churned"), F.lit(0.0))).first()
    now = as_of(0)
    if not 0 < churned < seen:
        return now.select("user_id", "last_play", F.lit((churned + 1) / (seen + 2)).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="churned", regParam=0.001).fit(vectors.transform(examples))
    # The model is a weighted sum, so it is applied as columns.  Its own transform sends
    # the training summary along with each task, which fails once a job of the session
    # has observed a metric.
    weighted = (F.col(name) * F.lit(float(weight)) for name, weight in zip(FEATURES, model.coefficients, strict=True))
    odds = F.exp(reduce(add, weighted) + F.lit(float(model.intercept)))
    return now.select("user_id", "last_play", (1 - 1 / (1 + odds)).alias("churn_probability"))
