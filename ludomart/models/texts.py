"""Text classifiers. Both use naive Bayes, which trains in a single pass over the data."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, explode, lit, size

from ludomart.models.features import is_held_out, with_term_frequencies
from ludomart.operators.numbering import number_and_count
from ludomart.session import materialize

# Most hashed features are zero, so add-one smoothing would dominate the counts of a small class.
SMOOTHING = 0.01


def predict_review_sentiment(review_texts: DataFrame) -> DataFrame:
    """Predict the `probability` that each review recommends the game, using only its text."""
    reviews = materialize(
        review_texts.select(
            "appid",
            "review_id",
            is_held_out("review_id").alias("held_out"),
            "voted_up",
            "review",
        )
    )
    is_training = ~col("held_out") & col("voted_up").isNotNull()
    train_count, positive_count = (
        reviews.where(is_training).agg(count("*"), count_if("voted_up")).first()
    )
    if positive_count in (0, train_count):
        # With fewer than two classes the text is uninformative, so use the smoothed prior.
        predictions = reviews.withColumn(
            "probability", lit((positive_count + 1) / (train_count + 2))
        )
    else:
        features_df = with_term_frequencies(reviews, "review")
        train_df = features_df.where(is_training).withColumn(
            "label", col("voted_up").cast("double")
        )
        model = NaiveBayes(smoothing=SMOOTHING, predictionCol="").fit(train_df)
        predictions = model.transform(features_df).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return predictions.select(
        "appid", "review_id", "held_out", "voted_up", "probability"
    )


def suggest_genres(dim_game: DataFrame, game_genre: DataFrame) -> DataFrame:
    """Predict a genre for every game from its description, whether or not it already has one.

    A game with several genres yields one training example per genre, with its weight split evenly.
    Complement naive Bayes estimates each genre from the terms of all other genres, so rare genres
    are estimated as reliably as common ones.
    """
    genres = (
        game_genre.dropna()
        .groupBy("appid")
        .agg(collect_list("genre_id").alias("genres"))
    )
    games = materialize(
        dim_game.join(genres, "appid", "left").select(
            "appid",
            is_held_out("appid").alias("held_out"),
            "genres",
            "short_description",
        )
    )

    def get_training_examples(df: DataFrame) -> DataFrame:
        return df.where(~col("held_out")).withColumn("genre_id", explode("genres"))

    known_genres = get_training_examples(games).select("genre_id").distinct()
    labels, num_classes = number_and_count(known_genres, ["genre_id"], "label", start=0)
    if num_classes < 2:
        predictions = games.withColumn("label", lit(0))
    else:
        features_df = with_term_frequencies(games, "short_description")
        train_df = get_training_examples(features_df).join(labels, "genre_id")
        train_df = train_df.withColumn("share", 1 / size("genres"))
        classifier = NaiveBayes(
            modelType="complement",
            smoothing=SMOOTHING,
            weightCol="share",
            probabilityCol="",
        )
        predictions = classifier.fit(train_df).transform(features_df)
        predictions = predictions.withColumn("label", col("prediction").cast("bigint"))
    return predictions.join(labels, "label", "left").select(
        "appid",
        "held_out",
        col("genres").isNotNull().alias("has_genre"),
        col("genre_id").alias("suggested_genre_id"),
    )
