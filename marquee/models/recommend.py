"""Show recommendations from buyers with similar purchases, by implicit-feedback ALS.

Buyers and shows are embedded by alternating least squares over (buyer, show, tickets) with
implicit preferences, so buyers who bought the same shows get close factors. Recommendations
are the current shows (live in the catalogue, starting after the last order in the data) that
a buyer has not bought, ranked by predicted preference.

Only current shows are scored. Buyers and shows meet in blocks of factors, each pair of blocks is
one matrix product, and only a buyer's best ``n`` shows of a block leave the task. So what is moved
and stored follows the number of buyers, not buyers times shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import global_position
from marquee.plans.clean import current_catalogue, valid_orders
from marquee.session import saved
from marquee.sources.tables import Tables

TOP_N = 10
SEED = 5
# Buyers and shows whose factors make up one block.
BUYERS_PER_BLOCK = 1024
SHOWS_PER_BLOCK = 4096
# Scores of a buyer that are searched together.
RUN = 64


def recommend_shows(orders: DataFrame, catalogue: DataFrame, n: int = TOP_N) -> DataFrame:
    last_order = orders.agg(F.max("buy_ts")).first()[0]
    if last_order is None:  # no buyers to recommend anything to
        return orders.sparkSession.createDataFrame(
            [], "uid bigint, rank int, show_id bigint, score float")
    prefs = saved(orders.groupBy("uid", "show_id").agg(
        F.sum("tickets").cast("float").alias("tickets")), "preferences")
    # ALS needs integer ids: dense indices for buyers and shows, kept for the way back.
    users = saved(_dense_ids(prefs.select("uid").distinct(), "uid", "_u"), "buyers")
    items = saved(_dense_ids(prefs.select("show_id").distinct(), "show_id", "_i"), "shows")
    rows = saved(prefs.join(users, "uid").join(items, "show_id"), "numbered-preferences")
    model = ALS(
        userCol="_u", itemCol="_i", ratingCol="tickets", implicitPrefs=True, rank=16,
        maxIter=10, regParam=0.05, alpha=10.0, seed=SEED, coldStartStrategy="drop",
    ).fit(rows)
    current = catalogue.where(F.col("starts_at") > F.lit(last_order)).select("show_id")
    eligible = items.join(current, "show_id").select("_i")
    bought = rows.join(eligible, "_i").groupBy("_u").agg(F.collect_list("_i").alias("bought"))
    best = best_unbought(
        model.userFactors.withColumnRenamed("id", "_u").join(bought, "_u", "left"),
        model.itemFactors.withColumnRenamed("id", "_i").join(eligible, "_i"), n)
    ranked = best.withColumn("rank", F.row_number().over(
        _per_user()).cast("int")).where(F.col("rank") <= n)
    return ranked.join(users, "_u").join(items, "_i").select("uid", "rank", "show_id", "score")


def best_unbought(buyers: DataFrame, shows: DataFrame, n: int) -> DataFrame:
    """Each buyer's ``n`` best shows of every block of shows: ``_u``, ``_i`` and ``score``.

    ``buyers`` has ``_u``, ``features`` and the shows to leave out, ``bought``; ``shows`` has ``_i``
    and ``features``. Of equal scores the smaller ``_i`` comes first.
    """
    def best(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in pairs:
            for pair in some.itertuples(index=False):
                yield _best_of_block(pair, n)

    buyer_blocks = buyers.groupBy(F.floor(F.col("_u") / BUYERS_PER_BLOCK).alias("_b")).agg(
        F.collect_list(F.struct(
            "_u", "features", F.coalesce("bought", F.array().cast("array<int>")).alias("bought")
        )).alias("_of")
    ).select(
        F.col("_of._u").alias("buyers"), F.col("_of.bought").alias("bought"),
        F.flatten("_of.features").alias("buyer_factors"))
    show_blocks = shows.groupBy(F.floor(F.col("_i") / SHOWS_PER_BLOCK).alias("_s")).agg(
        F.array_sort(F.collect_list(F.struct("_i", "features"))).alias("_of")
    ).select(F.col("_of._i").alias("shows"), F.flatten("_of.features").alias("show_factors"))
    return buyer_blocks.crossJoin(show_blocks).mapInPandas(best, "_u int, _i int, score float")


def _best_of_block(pair: tuple, n: int) -> pd.DataFrame:
    """The best shows of one block for the buyers of another.

    Scores are kept in short runs with the best score of each, so that finding a buyer's next best
    show looks at these and one run, not at the whole block again.
    """
    buyers, shows = pair.buyers, pair.shows
    every, runs = np.arange(len(buyers)), -(-len(shows) // RUN)
    scores = np.full((len(buyers), runs * RUN), -np.inf, dtype=np.float32)
    scores[:, :len(shows)] = pair.buyer_factors.reshape(len(buyers), -1) @ pair.show_factors.reshape(
        len(shows), -1).T
    bought = np.concatenate(pair.bought)
    place = np.searchsorted(shows, bought)
    here = shows[np.minimum(place, len(shows) - 1)] == bought
    scores[np.repeat(every, [len(b) for b in pair.bought])[here], place[here]] = -np.inf
    scores = scores.reshape(len(buyers), runs, RUN)
    best = scores.max(axis=2)
    found = []
    for _ in range(min(n, len(shows))):
        run = best.argmax(axis=1)  # the first of equal scores, here and in the run
        place = scores[every, run].argmax(axis=1)
        score = scores[every, run, place]
        left = score > -np.inf
        found.append(pd.DataFrame({
            "_u": buyers[left], "_i": shows[(run * RUN + place)[left]], "score": score[left]}))
        scores[every, run, place] = -np.inf
        best[every, run] = scores[every, run].max(axis=1)
    return pd.concat(found)


def _dense_ids(keys: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct keys numbered 0..n-1 as ints, by a distributed global numbering."""
    return global_position(keys, [F.col(col)], name).select(col, F.col(name).cast("int"))


def _per_user():
    return Window.partitionBy("_u").orderBy(F.col("score").desc(), F.col("_i"))


def show_recommendations(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """Up to ``n`` current shows per buyer, from the shows bought by similar buyers."""
    t = Tables(spark, root)
    return recommend_shows(valid_orders(t.purchases), current_catalogue(t.show_changes), n)
