"""Classify products into categories from the words in their names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    isnull,
    log,
    log1p,
    upper,
    when,
    xxhash64,
)

from tillhouse.analytics.products import get_first_non_null_attributes
from tillhouse.functions.parsing import word_set
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key
from tillhouse.workspace import checkpoint_with_metrics

# One in this many labelled products is held out for evaluation.
TEST_SPLIT_MODULUS = 5
# Sentinel token added to every name. Its weights are the categories' log priors.
_PRIOR_TOKEN = ""


def predict_categories(transactions: DataFrame) -> DataFrame:
    """Return each named product's ``predicted_category``, using naive Bayes on its name's words.

    ``role`` is ``train`` for training examples, ``test`` for held-out products and ``unfiled`` for
    products with no known category. Model numbers make the vocabulary grow with the catalogue, so
    the weights stay in a DataFrame and are applied with a join.
    """
    role = (
        when(isnull("product_category"), "unfiled")
        .when(xxhash64("product_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    # Uppercase first so that spellings such as 'ß' and 'SS' normalize to the same token.
    words = array_append(word_set(upper("product_name")), _PRIOR_TOKEN)
    named_products = get_first_non_null_attributes(
        transactions, "product_name", "product_category"
    ).dropna(subset="product_name")
    products, metrics = checkpoint_with_metrics(
        named_products.select(
            "product_id",
            col("product_category").alias("known_category"),
            role.alias("role"),
            words.alias("words"),
        ),
        examples="count_if(role = 'train')",
    )
    product_words = products.withColumn("word", explode("words"))
    weights = _compute_word_log_odds(
        product_words.filter("role = 'train'"), metrics["examples"]
    )
    scores = (
        lookup_join(product_words, weights, ["word"])
        .groupBy("product_id", "predicted_category")
        .agg(F.sum("weight").alias("score"))
    )
    predictions = first_per_key(
        scores, ["product_id"], [desc("score"), "predicted_category"]
    )
    return products.join(predictions, "product_id", "left").drop("words", "score")


def _compute_word_log_odds(product_words: DataFrame, example_count: int) -> DataFrame:
    """Compute the log-odds weight of each observed (word, category) pair.

    Each word is smoothed with one pseudo-count distributed by the priors, so unobserved pairs have
    zero weight. Weights are decimals so that identical names get exactly equal scores.
    """
    counts = product_words.groupBy(
        "word", col("known_category").alias("predicted_category")
    ).count()
    is_prior = col("word") == _PRIOR_TOKEN
    priors = counts.filter(is_prior).select(
        "predicted_category", (col("count") / example_count).alias("prior")
    )
    weight = when(is_prior, log("prior")).otherwise(log1p(col("count") / col("prior")))
    return lookup_join(counts, priors, ["predicted_category"]).select(
        "word", "predicted_category", weight.cast("decimal(8,5)").alias("weight")
    )
