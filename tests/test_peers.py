"""Peers of exchange-rate series, against correlations of each pair by itself on series made up for the test."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from shockpanel.plans.fx import comovement_peers


def test_closest_peers_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(60)]
    common = rng.normal(size=60)
    table = {f"T{i:02d}": common * rng.normal() + rng.normal(size=60) for i in range(12)}
    table["T12"] = table["T03"] * 2 + 1  # ties with T03 for every other series
    table["FLAT"] = np.full(60, 0.1)
    table["HALF"] = np.where(np.arange(60) < 30, 0.1, common)
    wide = pd.DataFrame(table)
    wide.loc[rng.random(60) < 0.2, "T05"] = np.nan
    wide.loc[15:, "T06"] = np.nan  # too few days
    wide.loc[30:, "T07"] = np.nan  # HALF is constant on its days
    rows = [(t, day, None if np.isnan(x) else float(x)) for t in wide for day, x in zip(days, wide[t])]
    rows += [("T01", dt.date(2019, 5, 1), 99.0), ("T02", dt.date(2020, 8, 1), float("inf"))]
    expected = []
    for ticker in wide:
        found = []
        for peer in wide:
            both = wide[[ticker, peer]].dropna() if peer != ticker else []
            if len(both) >= 20 and (both.max() > both.min()).all():
                found.append((-round(float(np.corrcoef(both.T.to_numpy())[0, 1]), 12), peer, len(both)))
        expected += [(ticker, rank, peer, pytest.approx(-c), n) for rank, (c, peer, n) in enumerate(sorted(found)[:4], 1)]
    features = spark.createDataFrame(rows, "ticker string, date date, daily_change double")
    for block in (4, 256):
        result = comovement_peers(features, peers=4, block_series=block)
        assert sorted(tuple(r) for r in result.collect()) == sorted(expected, key=lambda r: r[:2])
    assert comovement_peers(features.limit(0)).count() == 0
