"""How well features rank the returns that follow."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_correlations(matrix: DataFrame, names: Sequence[str], min_symbols: int = 5) -> DataFrame:
    """:func:`daily_correlations` from rows (horizon, trade_date, features, target_reg)."""
    return daily_correlations(matrix.select("trade_date", "features", F.array(F.struct("horizon", "target_reg")).alias("targets")),
                              names, min_symbols)


def daily_correlations(bars: DataFrame, names: Sequence[str], min_symbols: int = 5) -> DataFrame:
    """(horizon, feature, n_days, mean_corr, sd_corr) from rows (trade_date, features, targets),
    where ``targets`` has the return (horizon, target_reg) of each horizon.

    Each day gives one rank correlation per feature, across its symbols; equal values
    share their mean rank.  Days with fewer than ``min_symbols`` symbols are left out, and
    those on which the feature or the return is the same for all.  A day's rows are one
    group, which the number of listed symbols bounds; its features are shuffled once for
    all horizons.
    """
    def one_horizon(horizon: int, features: np.ndarray, returns: np.ndarray) -> pd.DataFrame:
        ranks = pd.DataFrame(np.column_stack([features, returns])).rank().to_numpy()
        ranks -= ranks.mean(axis=0)
        length = np.sqrt((ranks ** 2).sum(axis=0))
        varies = (length[:-1] > 0) & (length[-1] > 0)
        products = ranks[:, :-1].T @ ranks[:, -1]
        found = np.clip(products[varies] / (length[:-1][varies] * length[-1]), -1, 1)
        return pd.DataFrame({"horizon": horizon, "feature": np.array(names, object)[varies], "corr": found})

    def one_day(rows: pd.DataFrame) -> pd.DataFrame:
        features, horizons = np.stack(rows["features"]), np.concatenate(rows["horizons"].to_list())
        returns, place = np.concatenate(rows["returns"].to_list()), np.repeat(np.arange(len(rows)), rows["horizons"].map(len))
        found = [one_horizon(h, features[place[horizons == h]], returns[horizons == h])
                 for h in np.unique(horizons) if (horizons == h).sum() >= min_symbols]
        return pd.concat(found) if found else pd.DataFrame(columns=["horizon", "feature", "corr"])

    days = bars.select("trade_date", "features", F.col("targets.horizon").alias("horizons"),
                       F.col("targets.target_reg").alias("returns")).groupBy("trade_date")
    return (days.applyInPandas(one_day, "horizon int, feature string, corr double").groupBy("horizon", "feature")
            .agg(F.count("*").alias("n_days"), F.avg("corr").alias("mean_corr"), F.stddev_samp("corr").alias("sd_corr")))
