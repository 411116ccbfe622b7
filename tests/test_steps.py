"""Side effects the jobs promise: tables written, marks recorded, files in order."""

import datetime as dt
import glob
import os

from rotaflow.plans import daily
from rotaflow.session import scratch_path
from tests.conftest import data_dir


def test_movers_file_is_in_rank_order(spark):
    path = scratch_path(spark, "t-movers")
    daily.top_movers(spark, data_dir("sf0.01"), output=path)
    folder = path[len("file:"):] if path.startswith("file:") else path
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    lines = [line for part in parts for line in open(part).read().splitlines()]
    ranks = [int(line.split("\t")[0]) for line in lines]
    assert ranks == list(range(1, len(ranks) + 1))
