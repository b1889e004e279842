"""The report queries without a SQL statement, checked against a plain-Python version of their
rules applied to the rows they are computed from."""

import math
import os

import pytest

from shockpanel.plans import transport
from tests.conftest import data_root

MAGNITUDE = [(1e9, 1e9, 1, "B"), (1e8, 1e6, 0, "M"), (1e7, 1e6, 1, "M"), (1e6, 1e6, 2, "M"),
             (1e5, 1e3, 0, "K"), (1e4, 1e3, 1, "K"), (1e3, 1e3, 2, "K")]
COARSE = {"air": [(1e6, 1e6, 1, "M"), (1e3, 1e3, 0, "K")], "rail": [(1e6, 1e6, 1, "M"), (1e4, 1e3, 0, "K")]}
IMPACT = [(1e6, 1e6, 1, "M"), (1e3, 1e3, 0, "K")]
COLORS = {"Very High": "#ff0000", "High": "#ff9900", "Medium": "#0066cc", "Low": "#00aa00"}


def tiered(x, tiers):
    if x is None:
        return "N/A"
    for lower, divisor, decimals, suffix in tiers:
        if abs(x) >= lower:
            return f"{x / divisor:,.{decimals}f}{suffix}"
    return f"{x:,.0f}"


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def impact_rows(spark, tables):
    return [r.asDict() for r in transport.transport_country_impact_job(spark, tables).collect()]


def key(r):
    return (r["country_name"], r["country_code"], r["continent"])


def test_coarse_labels(spark, tables, impact_rows):
    got = {(key(r), r["mode"]): r for r in (x.asDict() for x in transport.transport_coarse_labels_job(spark, tables).collect())}
    assert len(got) == 2 * len(impact_rows)
    for row in impact_rows:
        for m in ("air", "rail"):
            out = got[(key(row), m)]
            y19, y21 = row[f"{m}_2019"], row[f"{m}_2021"]
            assert out["volume_2019_label"] == tiered(y19, COARSE[m])
            assert out["volume_2021_label"] == tiered(y21, COARSE[m])
            change = None if y19 is None or y21 is None else y21 - y19
            assert out["impact_label"] == tiered(change, IMPACT)


def test_country_report(spark, tables, impact_rows):
    got = {(key(r), r["mode"]): r for r in (x.asDict() for x in transport.transport_country_report_job(spark, tables).collect())}
    for row in impact_rows:
        for m in ("air", "rail"):
            out = got[(key(row), m)]
            y = {year: row[f"{m}_{year}"] for year in (2018, 2019, 2020, 2021)}
            if y[2019] is None:
                period = None
            elif m == "air" or y[2021] is not None:
                period = "2019-2021"
            elif y[2020] is not None:
                period = "2019-2020"
            else:
                period = None
            shown = period is not None
            millions = {year: (y[year] / 1e6 if shown and y[year] is not None else None) for year in (2018, 2019, 2020)}
            millions[2021] = y[2021] / 1e6 if shown and y[2021] is not None and (m == "air" or period == "2019-2021") else None
            current = millions[2020] if period == "2019-2020" else millions[2021]
            difference = None if current is None or millions[2019] is None else current - millions[2019]
            decline = row[f"{m}_decline"] if y[2019] is not None else None
            assert out["comparison_period"] == (period or "N/A")
            assert out["comparison_year"] == (2020 if period == "2019-2020" else 2021)
            for year in (2018, 2019, 2020, 2021):
                assert close(out[f"value_{year}"], millions[year])
            assert close(out["difference_millions"], difference)
            assert out["current_label"] == tiered(None if current is None else current * 1e6, MAGNITUDE)
            assert out["decline_label"] == ("N/A" if decline is None else f"{decline:.1f}%")
            assert out["badge_color"] == COLORS.get(row["priority_level"], "#666666")
            text = row["restrictions"]
            assert out["restrictions_short"] == (None if text is None else (text[:500] + "..." if len(text) >= 500 else text))


def test_continent_report(spark, tables):
    continents = {r.continent: r.asDict() for r in transport.transport_continent_impact_job(spark, tables).collect()}
    report = {r.continent: r.asDict() for r in transport.transport_continent_report_job(spark, tables).collect()}
    assert set(report) == set(continents)
    for name, c in continents.items():
        out = report[name]
        for m in ("air", "rail"):
            latest = c[f"{m}_2021"] if c[f"{m}_2021"] is not None else c[f"{m}_2020"]
            assert out[f"{m}_latest_year"] == (2021 if c[f"{m}_2021"] is not None else 2020)
            assert out[f"{m}_volume_label"] == tiered(latest * 1e6, MAGNITUDE)
            d = c[f"{m}_decline"]
            if d is not None and math.isfinite(d):
                assert out[f"{m}_change_label"] == f"{d:.1f}%"
        assert out["impact_label"] == f"Global Impact: {c['global_impact']:.1f}%"


def test_top_decline_labels(spark, tables):
    top = {(r.mode, r.metric, r.rank): r.asDict() for r in transport.transport_top_declines_job(spark, tables).collect()}
    labels = {(r.mode, r.metric, r.rank): r.asDict() for r in transport.transport_top_decline_labels_job(spark, tables).collect()}
    assert set(labels) == set(top)
    for k, t in top.items():
        out = labels[k]
        mode, metric, _ = k
        expected_bar = f"{t['value'] * 100:.1f}%" if metric == "relative" else f"{t['value']:.1f}{'M' if mode == 'air' else 'K'}"
        assert out["bar_text"] == expected_bar
        assert out["period"] == ("2019-2020" if t["comparison_year"] == 2020 else "2019-2021")


def test_unemployment_pages_follow_the_total_order(spark):
    from shockpanel.plans import labour
    from shockpanel.sources.tables import read_table

    sliced = labour.unemployment_slice(read_table(spark, os.path.join(data_root(), "odd"), "unemployment_obs"))
    rows = [r.asDict() for r in sliced.collect()]

    def order_key(r):
        return tuple((r[c] is None, "" if r[c] is None else r[c]) for c in labour.PAGE_ORDER)

    ordered = sorted(rows, key=order_key)
    shown = ["ref_area_label", "indicator_label", "sex_label", "time", "obs_value", "note_source_label"]
    pages = (len(ordered) + 9) // 10
    for page_no in (1, 2, pages, pages + 1):
        got = labour.unemployment_page(sliced, page_no).orderBy("row_no").collect()
        expected = ordered[10 * (page_no - 1): 10 * page_no]
        assert [r.row_no for r in got] == list(range(10 * (page_no - 1) + 1, 10 * (page_no - 1) + 1 + len(expected)))
        assert [tuple(r[c] for c in shown) for r in got] == [tuple(e[c] for c in shown) for e in expected]


def test_hierarchy_parents_equal_their_children(spark):
    from shockpanel.plans import tourism

    rows = tourism.tourism_hierarchy_job(spark, os.path.join(data_root(), "sf0.01")).collect()
    totals, children = {}, {}
    for r in rows:
        if r.level == "continent":
            totals[r.year] = r.quantity
        else:
            children[r.year] = children.get(r.year, 0.0) + r.quantity
    assert set(totals) == set(children)
    for year, total in totals.items():
        assert math.isclose(total, children[year], rel_tol=1e-12)


def test_yearly_groups_sum_their_months(spark):
    from shockpanel.plans import tourism

    tables = os.path.join(data_root(), "odd")
    monthly = tourism.tourism_group_monthly_job(spark, tables).collect()
    yearly = {(r.group_name, r.year): r.quantity for r in tourism.tourism_group_yearly_job(spark, tables).collect()}
    summed = {}
    for r in monthly:
        summed[(r.group_name, r.year)] = summed.get((r.group_name, r.year), 0.0) + r.quantity
    assert set(summed) == set(yearly)
    assert all(math.isclose(summed[k], yearly[k], rel_tol=1e-12, abs_tol=1e-9) for k in yearly)


def test_surplus_copies_account_for_every_repeat(spark):
    from pyspark.sql import functions as F

    from shockpanel.plans import tourism
    from shockpanel.sources.tables import read_table

    tables = os.path.join(data_root(), "odd")
    raw = read_table(spark, tables, "tourism_arrivals")
    surplus = tourism.arrivals_surplus_duplicates_job(spark, tables).agg(F.sum("surplus")).first()[0] or 0
    assert surplus == raw.count() - raw.distinct().count()


def test_first_rebased_value_is_one(spark):
    from shockpanel.plans import fx

    rows = fx.fx_first_value_rebase_job(spark, os.path.join(data_root(), "odd")).orderBy("ticker", "date").collect()
    first = {}
    for r in rows:
        if r.rebased is not None and r.ticker not in first:
            first[r.ticker] = r.rebased
    assert first and all(v == 1.0 for v in first.values())


@pytest.mark.parametrize("job_name", ["epidemic_indicator_correlations", "employment_correlations"])
def test_correlations_are_symmetric_with_unit_diagonal(spark, job_name):
    from shockpanel.plans import epidemic, labour

    job = getattr(epidemic, f"{job_name}_job", None) or getattr(labour, f"{job_name}_job")
    cells = {(r.col_a, r.col_b): r.corr for r in job(spark, os.path.join(data_root(), "sf0.01")).collect()}
    names = {a for a, _ in cells}
    assert len(cells) == len(names) ** 2
    for (a, b), v in cells.items():
        assert v == cells[(b, a)]
        if a == b:
            assert v in (None, 1.0)
        elif v is not None:
            assert -1.0 - 1e-12 <= v <= 1.0 + 1e-12
