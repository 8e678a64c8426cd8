"""Song recommendations learned from the play facts.

Feedback is the number of plays of a song by a user.  Users with similar
listening form taste groups: implicit-feedback ALS (Spark MLlib; Hu, Koren and
Volinsky, ICDM 2008) describes each user by a few numbers, and k-means groups
those.  A user is offered the songs that their group plays most, then the songs
that everyone plays most.

Groups help only where users have tastes of their own.  Selection therefore
withholds each user's latest play, recommends from the rest with and without
groups, and uses groups if their ten recommendations contain more of the withheld
songs (among users for whom the withheld song is new) than chance explains.

Only songs a user never played are recommended, always exactly the best ten by
score.  The first ``10 + songs played`` places of a ranking are sure to hold ten
unplayed songs, so each user is paired with that many places of the group's
ranking and of the common one.  The pairs grow with the plays; users and songs
are never multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.keys import with_rank, with_stable_ids
from playmart.operators.similarity import most_similar_sets
from playmart.sources.storage import shared_dir

TOP_N = 10
# The ranking of songs over all users, beside those of the taste groups 0, 1, ...
EVERYONE = -1


@dataclass(frozen=True)
class TasteSettings:
    groups: int = 16
    rank: int = 32
    reg_param: float = 0.05
    alpha: float = 20.0
    max_iter: int = 12
    seed: int = 7


def play_feedback(songplays: DataFrame) -> DataFrame:
    """(user_id, song_id, plays) over fact rows with both ids present."""
    return (
        songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).cast("double").alias("plays"))
    )


def _index(values: DataFrame, col: str) -> DataFrame:
    indexed = with_stable_ids(values.select(col).distinct(), f"{col}_idx")
    return indexed.select(col, F.col(f"{col}_idx").cast("int").alias(f"{col}_idx"))


def taste_groups(feedback: DataFrame, settings: TasteSettings = TasteSettings()) -> DataFrame:
    """(user_id, taste): users grouped by similar listening.

    The result is checkpointed, so work repeated after a lost executor cannot
    move a user to another group halfway.
    """
    shared_dir(feedback.sparkSession)  # checkpoints go to the shared folder
    users, songs = _index(feedback, "user_id"), _index(feedback, "song_id")
    als = ALS(
        userCol="user_id_idx",
        itemCol="song_id_idx",
        ratingCol="plays",
        implicitPrefs=True,
        rank=settings.rank,
        regParam=settings.reg_param,
        alpha=settings.alpha,
        maxIter=settings.max_iter,
        seed=settings.seed,
        checkpointInterval=5,
    )
    model = als.fit(feedback.join(users, "user_id").join(songs, "song_id"))
    factors = model.userFactors.select("id", array_to_vector("features").alias("factors"))
    directions = Normalizer(inputCol="factors", outputCol="features").transform(factors).select("id", "features")
    grouped = KMeans(k=settings.groups, seed=settings.seed, predictionCol="taste").fit(directions).transform(directions)
    return grouped.join(users, grouped["id"] == users["user_id_idx"]).select("user_id", "taste").checkpoint()


def ranked_songs(feedback: DataFrame, tastes: DataFrame | None) -> DataFrame:
    """(taste, place, song_id, score): the songs of each taste group, and of everyone, best first.

    The score is the number of plays in the group; plays by everyone add less
    than one to it and so decide between equals.  Remaining ties go to the
    lower song_id.
    """
    of_all = feedback.groupBy("song_id").agg(F.sum("plays").alias("_all"))
    total = feedback.agg(F.sum("plays")).first()[0] or 0
    part = F.col("_all") / F.lit(total + 1.0)
    scored = of_all.select(F.lit(EVERYONE).alias("taste"), "song_id", part.alias("score"))
    if tastes is not None:
        of_group = (
            feedback.join(tastes, "user_id").groupBy("taste", "song_id").agg(F.sum("plays").alias("_group"))
        )
        scored = scored.unionByName(
            of_group.join(of_all, "song_id").select("taste", "song_id", (F.col("_group") + part).alias("score"))
        )
    placed = with_rank(scored, [F.col("taste"), F.col("score").desc(), F.col("song_id")], "_at")
    # One row for each group.
    first = placed.groupBy("taste").agg(F.min("_at").alias("_first"))
    return placed.join(F.broadcast(first), "taste").select(
        "taste", (F.col("_at") - F.col("_first") + 1).alias("place"), "song_id", "score"
    )


def recommend_unplayed(feedback: DataFrame, tastes: DataFrame | None = None, top_n: int = TOP_N) -> DataFrame:
    """(user_id, rank, song_id, score): each user's best ``top_n`` songs not yet played.

    Without ``tastes`` these are the songs that everyone plays most.
    """
    ranked = ranked_songs(feedback, tastes)
    readers = feedback.groupBy("user_id").agg((F.count(F.lit(1)) + F.lit(top_n)).alias("_places"))
    common = F.lit(EVERYONE)
    if tastes is None:
        readers = readers.withColumn("taste", common)
    else:
        readers = readers.join(tastes, "user_id").withColumn("taste", F.explode(F.array("taste", common)))
    slots = readers.select("user_id", "taste", F.explode(F.sequence(F.lit(1).cast("bigint"), "_places")).alias("place"))
    # A song in both rankings counts with its score in the group, the higher one.
    offered = slots.join(ranked, ["taste", "place"]).groupBy("user_id", "song_id").agg(F.max("score").alias("score"))
    unplayed = offered.join(feedback.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("song_id"))
    best = unplayed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return best.select("user_id", "rank", "song_id", "score")


def choose_tastes(
    songplays: DataFrame, feedback: DataFrame, settings: TasteSettings = TasteSettings()
) -> DataFrame | None:
    """Taste groups for ``feedback`` if they find clearly more withheld plays of ``songplays``, else None.

    Clearly means by more than two standard deviations of the difference.
    """
    hits = evaluate(songplays, settings)
    gain, spread = hits["tastes"] - hits["popularity"], (hits["tastes"] + hits["popularity"]) ** 0.5
    return taste_groups(feedback, settings) if gain > 2 * spread else None


def recommend_tracks(
    songplays: DataFrame, top_n: int = TOP_N, settings: TasteSettings = TasteSettings()
) -> DataFrame:
    """Ten unplayed songs per user, by taste groups or popularity, whichever wins on withheld plays."""
    shared_dir(songplays.sparkSession)
    # Each step reads the feedback, so it is counted once and kept.
    feedback = play_feedback(songplays).checkpoint()
    return recommend_unplayed(feedback, choose_tastes(songplays, feedback, settings), top_n)


# -- held-out quality -------------------------------------------------------------


def split_latest_play(songplays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training facts, withheld (user_id, song_id)): each user's latest play withheld.

    Latest is the highest start_time, then the highest songplay_id.  It is
    found with a partially aggregated ``max_by`` per user and removed with an
    anti-join on (user_id, songplay_id), so a very active user never sits in
    one task.
    """
    facts = songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    order = F.struct(F.col("start_time"), F.col("songplay_id"))
    latest = facts.groupBy("user_id").agg(
        F.max_by(F.struct("song_id", "songplay_id"), order).alias("_l")
    ).select("user_id", F.col("_l.song_id").alias("song_id"), F.col("_l.songplay_id").alias("songplay_id"))
    train = facts.join(latest.select("user_id", "songplay_id"), ["user_id", "songplay_id"], "left_anti")
    return train.select(*songplays.columns), latest.select("user_id", "song_id")


def _new_to_user(held: DataFrame, train_feedback: DataFrame) -> DataFrame:
    """Withheld plays of users with training history whose song is new to them.

    A user whose only play was withheld has no history to recommend from and
    is left out of every hit rate alike.
    """
    known = train_feedback.select("user_id").distinct()
    new = held.join(train_feedback.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti")
    return new.join(known, "user_id", "left_semi")


def count_hits(recs: DataFrame, held: DataFrame, train_feedback: DataFrame) -> int:
    """Users whose withheld song is new to them and in their ten."""
    judged = _new_to_user(held, train_feedback)
    return judged.join(recs.select("user_id", "song_id"), ["user_id", "song_id"], "left_semi").count()


def hit_rate(recs: DataFrame, held: DataFrame, train_feedback: DataFrame) -> float:
    """Share of users, among those whose withheld song is new to them, who got it in their ten."""
    total = _new_to_user(held, train_feedback).count()
    return count_hits(recs, held, train_feedback) / total if total else 0.0


def popularity_hit_rate(held: DataFrame, train_feedback: DataFrame, top_n: int = TOP_N) -> float:
    """Hit rate of recommending each user the ``top_n`` most played songs they have not played.

    The withheld song h is in that list exactly when fewer than ``top_n`` songs
    that outrank h by popularity are unplayed by the user: (rank of h - 1)
    minus the user's played songs ranked above h.  This needs only a join of
    each user's own songs, never a user-by-song product.
    """
    popularity = train_feedback.groupBy("song_id").agg(F.sum("plays").alias("pop"))
    ranked = with_rank(popularity, [F.col("pop").desc(), F.col("song_id")], "pop_rank")
    judged = _new_to_user(held, train_feedback).join(
        ranked.select(F.col("song_id"), F.col("pop_rank").alias("h_rank")), "song_id", "left"
    )
    total = judged.count()
    if not total:
        return 0.0
    played_ranks = train_feedback.select("user_id", "song_id").join(ranked, "song_id")
    above = (
        judged.join(played_ranks.select("user_id", F.col("pop_rank")), "user_id", "left")
        .groupBy("user_id", "h_rank")
        .agg(F.count_if(F.col("pop_rank") < F.col("h_rank")).alias("played_above"))
    )
    hits = above.where(
        F.col("h_rank").isNotNull() & ((F.col("h_rank") - 1 - F.col("played_above")) < F.lit(top_n))
    ).count()
    return hits / total


def evaluate(songplays: DataFrame, settings: TasteSettings = TasteSettings()) -> dict[str, int]:
    """Withheld songs found with and without taste groups, each user's latest play withheld."""
    train, held = split_latest_play(songplays)
    shared_dir(songplays.sparkSession)
    feedback, held = play_feedback(train).checkpoint(), held.checkpoint()
    if feedback.isEmpty():
        return {"tastes": 0, "popularity": 0}
    ways = {"tastes": taste_groups(feedback, settings), "popularity": None}
    return {name: count_hits(recommend_unplayed(feedback, t), held, feedback) for name, t in ways.items()}


def similar_artists(songplays: DataFrame, top: int = 10, min_shared: int = 2) -> DataFrame:
    """For each artist, the artists whose listeners overlap most with theirs.

    The similarity is the share of listeners of either artist who listen to both;
    pairs with fewer than ``min_shared`` common listeners are left out.
    """
    found = most_similar_sets(songplays, "artist_id", "user_id", top=top, min_shared=min_shared)
    return found.select(
        F.col("item").alias("artist_id"),
        "rank",
        F.col("other").alias("similar_artist_id"),
        "similarity",
        F.col("shared").alias("listeners_shared"),
    )
