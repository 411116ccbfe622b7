"""Stocks whose rotation runs alike: correlation of their ratios over the days both have one."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rotaflow.plans.rotation import daily_rotation_sql, rotation_daily

LEAST_DAYS = 60
PEERS = 5
BLOCK = 256  # stocks compared at once: two blocks of a year's ratios take a few megabytes
LINKS = "security_code string, peer_code string, correlation double, days long"


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Days in common and Pearson correlation of every row of ``left`` with every row of ``right``.

    Missing values are NaN. Every sum over the common days is one matrix product, so no pair is
    looped over. Ratios lie near 100, which is taken off to keep the sums exact.
    """
    has_l, has_r = (~np.isnan(left)).astype(float), (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left - 100), np.nan_to_num(right - 100)
    days = has_l @ has_r.T
    sum_x, sum_y = x @ has_r.T, has_l @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x = (x * x) @ has_r.T - sum_x * sum_x / days
        spread_y = has_l @ (y * y).T - sum_y * sum_y / days
        defined = (spread_x > 1e-9) & (spread_y > 1e-9)
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    return days.astype(int), np.where(defined, np.clip(found, -1, 1), np.nan)


def _best(links: pd.DataFrame, peers: int) -> pd.DataFrame:
    ordered = links.sort_values(["correlation", "peer_code"], ascending=[False, True])
    return ordered.groupby("security_code").head(peers)


def block_links(least_days: int, peers: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Function that compares the two blocks of stocks in a group, each pair once, for both its stocks.

    Of each stock only its best peers within the block leave the task: no other can be among its
    best overall.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, second = group["first"].iloc[0], group["second"].iloc[0]
        left, right = group[group["block"] == first], group[group["block"] == second]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["security_code", "peer_code", "correlation", "days"])
        days, found = correlations(np.array(left["ratios"].tolist(), float), np.array(right["ratios"].tolist(), float))
        counted = (days >= least_days) & ~np.isnan(found)
        if first == second:
            counted &= np.triu(np.ones_like(counted), 1)
        i, j = np.nonzero(counted)
        one, other = left["security_code"].to_numpy()[i], right["security_code"].to_numpy()[j]
        pairs = {"correlation": np.round(found[i, j], 6), "days": days[i, j]}
        both = [pd.DataFrame({"security_code": a, "peer_code": b, **pairs}) for a, b in ((one, other), (other, one))]
        return _best(pd.concat(both), peers)

    return compare


def closest_peers(ratios: DataFrame, least_days: int = LEAST_DAYS, peers: int = PEERS,
                  block: int = BLOCK) -> DataFrame:
    """The ``peers`` stocks that correlate most with each stock; every pair of stocks is compared.

    ``ratios``: security_code, day, ratio, with the same days for every stock. Stocks are dealt into
    blocks, and each pair of blocks is one task's work.
    """
    series = ratios.groupBy("security_code").agg(
        F.sort_array(F.collect_list(F.struct("day", F.coalesce("ratio", F.lit(float("nan"))).alias("r")))).alias("s"))
    blocks = F.ceil(series.select(F.count("*")).scalar() / block).cast("int")
    series = series.select("security_code", F.transform("s", lambda p: p["r"]).alias("ratios"),
                           blocks.alias("blocks"))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("security_code"), "blocks").cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = dealt.select("security_code", "ratios", "block", partner.alias("partner")).select(
        "security_code", "ratios", "block", F.least("block", "partner").alias("first"),
        F.greatest("block", "partner").alias("second"))
    links = grouped.groupBy("first", "second").applyInPandas(block_links(least_days, peers), LINKS)
    order = Window.partitionBy("security_code").orderBy(F.desc("correlation"), "peer_code")
    return links.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= peers).select(
        "security_code", "rank", "peer_code", "correlation", "days")


def rotation_peers(spark: SparkSession, root: str) -> DataFrame:
    """For every stock, the five stocks whose rotation ran most alike over the past year."""
    return closest_peers(rotation_daily(spark, root).select("security_code", "day", "ratio"))


ROTATION_PEERS_SQL = "WITH r AS (" + daily_rotation_sql() + """),
p AS (SELECT a.security_code, b.security_code AS peer_code, round(corr(a.ratio, b.ratio), 6) AS correlation,
        count(*) AS days
      FROM r a JOIN r b ON a.day = b.day AND a.security_code <> b.security_code
      WHERE a.ratio IS NOT NULL AND b.ratio IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 60)
SELECT security_code, row_number() OVER (PARTITION BY security_code ORDER BY correlation DESC, peer_code) AS rank,
       peer_code, correlation, days
FROM p WHERE correlation IS NOT NULL AND NOT isnan(correlation) QUALIFY rank <= 5
"""
