"""How the chance of winning an auction rises with the bid."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored

PRICE_SCHEMA = "adplatformproviderid int, bidprice double, bids bigint, wins bigint"


def _pool_starts(bids: pd.Series, wins: pd.Series) -> np.ndarray:
    """For each price in ascending order, the position of the first one that shares its win rate.

    A price that wins less often than the ones below it is pooled with them.
    Rates are compared as products of whole numbers, so no rounding decides.
    """
    pools: list[tuple[int, int, int]] = []
    for at, (n, won) in enumerate(zip(bids.tolist(), wins.tolist())):
        while pools and pools[-1][2] * n >= won * pools[-1][1]:
            at, below, won_below = pools.pop()
            n, won = n + below, won + won_below
        pools.append((at, n, won))
    starts = [at for at, _, _ in pools]
    return np.repeat(starts, np.diff([*starts, len(bids)]))


def _pool_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, prices in batch.groupby("adplatformproviderid"):
            first = prices["bidprice"].to_numpy()[_pool_starts(prices["bids"], prices["wins"])]
            yield prices.assign(pool=first)


def _provider_curve(pools: pd.DataFrame) -> pd.DataFrame:
    pools = pools.sort_values("pool", ignore_index=True)
    whole = pools.groupby(_pool_starts(pools["bids"], pools["wins"]))
    rate = whole["wins"].transform("sum") / whole["bids"].transform("sum")
    return pools[["adplatformproviderid", "pool"]].assign(win_rate=rate)


def bid_win_curve(events: DataFrame) -> DataFrame:
    """Per provider and bid price: ``bids, wins`` and the win rate of a curve that never falls.

    Of all such curves, it is the one closest to the outcomes by least squares
    (isotonic regression). A bid counts with a finite price above 0.

    Pooling neighbours gives the same curve in any order. So the sorted prices
    are first pooled batch by batch, over all tasks, and only the pools that are
    left meet in one task per provider. With pooled rates rising strictly, a batch
    of n bids leaves at most in the order of n^(2/3) pools, and usually a few dozen.
    """
    price, is_bid = F.col("bidprice"), "iseffective = 1 AND isbilling = 1 AND isbid = 1"
    finite = (price > 0) & (price < float("inf"))  # NaN is greater than infinity in Spark
    won = F.count_if((F.col("iswin") == 1) & (F.col("adorderid") != 0))
    prices = events.where(is_bid).where(finite).groupBy("adplatformproviderid", "bidprice").agg(
        F.count(F.lit(1)).alias("bids"), won.alias("wins")
    )
    key = ["adplatformproviderid", "bidprice"]
    in_order = prices.repartitionByRange(*key).sortWithinPartitions(*key)
    pooled = stored(in_order.mapInPandas(_pool_neighbours, f"{PRICE_SCHEMA}, pool double"), "pooled-prices")
    pools = pooled.groupBy("adplatformproviderid", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    curve = pools.groupBy("adplatformproviderid").applyInPandas(
        _provider_curve, "adplatformproviderid int, pool double, win_rate double"
    )
    curve = stored(curve, "win-curve")
    return pooled.join(curve, ["adplatformproviderid", "pool"]).select(*key, "bids", "wins", "win_rate")
