"""Shared model utilities: a deterministic holdout split and bag-of-words features."""

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 2**17

# Match a word, or a single Han character or symbol, since those are written without spaces.
_TOKEN_PATTERN = r"[\p{IsHan}\p{So}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def is_held_out(key: str) -> Column:
    """Return whether a row is held out from training for evaluation. Such rows are still scored."""
    return col(key) % HOLDOUT_MODULUS == 0


def with_term_frequencies(df: DataFrame, text_col: str) -> DataFrame:
    """Add a `features` column with the term frequencies of the full lowercased text.

    Feature hashing maps terms to a fixed-size vector, so none is dropped and no vocabulary is built.
    """
    tokenizer = RegexTokenizer(
        inputCol="_text", outputCol="_words", pattern=_TOKEN_PATTERN, gaps=False
    )
    tokenized_df = tokenizer.transform(
        df.withColumn("_text", coalesce(text_col, lit("")))
    )
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.transform(tokenized_df).drop("_text", "_words")
