"""Models over listening data with Spark MLlib: clusters, recommendations, genres.

Training and scoring run as distributed jobs.  Ids that MLlib needs as integers
are numbered densely by their place in order (no id list passes through the
driver).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators import rollups
from playlog.operators.products import POOL, largest_products
from playlog.operators.ranking import with_place
from playlog.session import scratch_path

FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
            "liveness", "valence", "tempo"]


def _feature_stages():
    imputed = [f"{c}_f" for c in FEATURES]
    return [Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)]


def _as_double(features: DataFrame) -> DataFrame:
    return features.select("track_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def feature_clusters(features: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """One k-means cluster per track, over standardised audio features.

    Missing feature values are replaced by the column median.
    """
    data = _as_double(features)
    model = Pipeline(stages=[*_feature_stages(), KMeans(k=k, seed=seed, featuresCol="features",
                                                        predictionCol="cluster")]).fit(data)
    return model.transform(data).select("track_id", F.col("cluster").cast("int"))


def dense_ids(values: DataFrame, column: str, out: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2, ... (as int); the numbers are written once and stay."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return with_place(distinct, [column], out).withColumn(out, (F.col(out) - 1).cast("int"))


def listener_artist_counts(plays: DataFrame, links: DataFrame) -> DataFrame:
    """Plays per (listener, lead artist): the implicit feedback for recommendations."""
    per_track = plays.groupBy("listener_id", "track_id").agg(F.count("*").alias("n"))
    return (per_track.join(rollups.lead_links(links), "track_id")
            .groupBy("listener_id", "artist_id").agg(F.sum("n").alias("plays")))


def recommend_artists(plays: DataFrame, links: DataFrame, k: int = 10, rank: int = 16, seed: int = 7,
                      max_iter: int = 10, reg: float = 0.1, alpha: float = 10.0, pool: int = POOL) -> DataFrame:
    """Top ``k`` unplayed artists per listener from implicit-feedback ALS.

    Candidates come from an index over the artists' factors: a listener is
    scored against the artists in the nearest cells, which together hold at
    least ``pool`` artists the listener has not played.  A listener gets fewer
    than ``k`` artists only if fewer are left unplayed.
    """
    counts = listener_artist_counts(plays, links)
    users = dense_ids(counts, "listener_id", "user")
    items = dense_ids(counts, "artist_id", "item")
    path = scratch_path(plays.sparkSession, "ratings")
    (counts.join(users, "listener_id").join(items, "artist_id")
     .select("user", "item", F.log1p("plays").alias("rating")).write.parquet(path))
    ratings = plays.sparkSession.read.parquet(path)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    top = largest_products(model.userFactors.withColumnRenamed("id", "query"), model.itemFactors.withColumnRenamed("id", "item"),
                           ratings.select(F.col("user").alias("query"), "item"), k, pool, seed)
    return (top.join(users.withColumnRenamed("user", "query"), "query").join(items, "item")
            .select("listener_id", F.col("rank").cast("int"), "artist_id", "score"))


def lead_genre_labels(features: DataFrame, links: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks with features and the first (normalised) genre of their lowest-id lead artist."""
    genre = F.lower(F.trim(F.col("genres")[0]))
    firsts = (artists.where(F.size("genres") > 0).select(F.col("id").alias("artist_id"), genre.alias("genre"))
              .where(F.col("genre") != ""))
    lead = (rollups.lead_links(links).join(firsts, "artist_id")
            .groupBy("track_id").agg(F.min(F.struct("artist_id", "genre")).alias("_l"))
            .select("track_id", F.col("_l.genre").alias("genre")))
    return _as_double(features).join(lead, "track_id", "left")


def genre_classifier(labelled: DataFrame, seed: int = 7):
    """Fit a multinomial logistic regression from audio features to genre."""
    train = labelled.where(F.col("genre").isNotNull())
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, family="multinomial")
    return Pipeline(stages=[*_feature_stages(), indexer, lr]).fit(train)


def predict_genres(model, data: DataFrame) -> DataFrame:
    labels = model.stages[-2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels)
    # The fitted pipeline indexes the label column too; unlabelled tracks get a
    # placeholder there, which does not affect the prediction.
    filled = data.withColumn("genre", F.coalesce(F.col("genre"), F.lit(labels[0])))
    scored = to_name.transform(model.transform(filled))
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("track_id", "predicted_genre", prob.alias("probability"))
