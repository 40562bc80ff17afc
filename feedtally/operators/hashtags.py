"""Hashtags in tweets, and the mood of the tweets that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters, combining marks, decimal digits and underscores behind a number sign.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"


def hashtag_sentiment(tweets: DataFrame) -> DataFrame:
    """Per hashtag in lower case: tweets, positive tweets and distinct authors.

    ``tweets`` has ``text``, ``is_positive`` and ``author``. A tweet counts once
    for each of its hashtags. Tweets are first summed up by hashtag and author,
    which spreads a popular hashtag over many tasks; what is left to add up is
    a row for each of its authors, and that is summed before it is moved, too.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    by_author = tweets.select(F.explode(tags).alias("hashtag"), "author", "is_positive").groupBy("hashtag", "author").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_if("is_positive").alias("tweets_positive")
    )
    return by_author.groupBy("hashtag").agg(
        F.sum("tweets").alias("tweets"), F.sum("tweets_positive").alias("tweets_positive"), F.count("author").alias("authors")
    )
