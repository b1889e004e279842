"""Hand-computed cases for cleaning, profiling, aggregation and the transport impact rules."""

import math

import pytest
from pyspark.sql import functions as F

from shockpanel.operators import cleaning
from shockpanel.operators.cleaning import distinct_rows, duplicate_key_rows, first_per_key, last_per_key, surplus_duplicates
from shockpanel.plans import epidemic, transport

INF = float("inf")


def test_duplicates(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 1), ("y", 2), (None, None), (None, None)], "k string, v int")
    groups = {(r.k, r.copies, r.surplus) for r in surplus_duplicates(df).collect()}
    assert groups == {("x", 3, 2), (None, 2, 1)}
    keyed = duplicate_key_rows(df, ["k"]).collect()
    assert sorted((r.k or "", r.key_rows) for r in keyed) == [("", 2), ("", 2), ("x", 3), ("x", 3), ("x", 3)]


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, None), ("b", 5, 1.0), ("a", 0, 7.0)], "k string, pos int, v double"
    )
    first = {r.k: (r.pos, r.v) for r in first_per_key(df, ["k"], "pos").collect()}
    last = {r.k: (r.pos, r.v) for r in last_per_key(df, ["k"], "pos").collect()}
    assert first == {"a": (0, 7.0), "b": (5, 1.0)}
    assert last == {"a": (2, None), "b": (5, 1.0)}


def test_mortality_rules(spark):
    months = spark.createDataFrame(
        [("G", 2020, 1, 0.0, 0.0), ("G", 2020, 2, 0.0, 1.0), ("G", 2020, 3, 50.0, 2.0),
         (epidemic.MORTALITY_EXCLUDED_GROUP, 2020, 2, 10.0, 1.0), (epidemic.MORTALITY_EXCLUDED_GROUP, 2020, 3, 10.0, 1.0)],
        "group_name string, year int, month int, total_cases double, total_deaths double",
    )
    out = {(r.group_name, r.month): r.mortality_rate for r in epidemic.mortality(months).collect()}
    assert out == {("G", 1): 0.0, ("G", 2): INF, ("G", 3): 4.0, (epidemic.MORTALITY_EXCLUDED_GROUP, 3): 10.0}


def impact_inputs(spark):
    # Made-up sheets: country A has air only; country B has rail 2019 and 2020 but no 2021,
    # while country C has a 2021 rail value.
    long = spark.createDataFrame(
        [("air", "A", "AAA", 2019, 2000.0), ("air", "A", "AAA", 2021, 500.0),
         ("rail", "B", "BBB", 2019, 1000.0), ("rail", "B", "BBB", 2020, 400.0),
         ("rail", "C", "CCC", 2019, 10.0), ("rail", "C", "CCC", 2021, 5.0)],
        "mode string, country_name string, country_code string, year int, value double",
    )
    reference = spark.createDataFrame(
        [("A", "AAA", "X"), ("B", "BBB", "X"), ("C", "CCC", "Y")], "country_name string, country_code string, continent string"
    )
    restrictions = spark.createDataFrame(
        [("A", "AAA", "High", "first", "2020-01-01", 0), ("A", "AAA", "Low", "second", "2020-01-02", 1)],
        "adm0_name string, iso3 string, priority_level string, restrictions string, published string, row_pos bigint",
    )
    return long, reference, restrictions


def test_country_impact_rules(spark):
    impact = {r.country_code: r for r in transport.country_impact(*impact_inputs(spark)).collect()}
    a, b = impact["AAA"], impact["BBB"]
    assert a.air_decline == -75.0 and a.air_abs_impact == -1.5 and a.priority_level == "High"
    assert a.total_2019 is None and a.total_decline is None and a.log_passengers is None
    assert b.rail_decline == -60.0 and b.rail_comparison == "2019-2020" and b.rail_abs_impact is None
    assert b.air_decline is None and b.air_comparison == "2019-2021"


def test_absolute_metric_falls_back_with_opposite_sign(spark):
    metric = transport.country_metric(transport.country_impact(*impact_inputs(spark)))
    values = {(r.mode, r.metric, r.country_code): r.value for r in metric.collect()}
    assert values[("rail", "absolute", "BBB")] == 600.0
    assert values[("air", "absolute", "AAA")] == -1.5 / 1000
    assert ("rail", "relative", "BBB") in values and ("air", "relative", "BBB") not in values


def test_continent_sums_treat_missing_years_as_zero(spark):
    impact = transport.country_impact(*impact_inputs(spark))
    x = {r.continent: r for r in transport.continent_impact(impact).collect()}["X"]
    assert x.air_decline == -75.0 and x.rail_decline == -100.0
    assert math.isclose(x.global_impact, 82.5)
    assert x.priority_level == "High" and x.air_unit == "M"


def test_top_declines_rank_smallest_first(spark):
    top = transport.top_declines(transport.country_impact(*impact_inputs(spark)))
    rail_rel = [(r.rank, r.country_code, r.value, r.comparison_year) for r in
                top.where((F.col("mode") == "rail") & (F.col("metric") == "relative")).orderBy("rank").collect()]
    assert rail_rel == [(1, "BBB", -0.6, 2020), (2, "CCC", -0.5, 2021)]


def test_lookup_unknown_code_is_empty(spark):
    impact = transport.country_impact(*impact_inputs(spark))
    assert transport.country_lookup(impact, "ZZZ").count() == 0
    assert transport.country_lookup(impact, "AAA").first().air_decline == -75.0


def test_tokens_to_null_and_wide_years(spark):
    from shockpanel.operators.cleaning import tokens_to_null
    from shockpanel.operators.reshape import years_to_long, years_to_wide

    df = spark.createDataFrame([("a", " ", ""), ("b", "x", None)], "k string, u string, v string")
    out = {r.k: (r.u, r.v) for r in tokens_to_null(df, ["u", "v"], (" ",)).collect()}
    assert out == {"a": (None, ""), "b": ("x", None)}

    sheet = spark.createDataFrame([("A", 1.0, None, 0.0)], "c string, y2019 double, y2020 double, y2021 double")
    long = years_to_long(sheet, ["c"])
    assert sorted((r.year, r.value) for r in long.collect()) == [(2019, 1.0), (2021, 0.0)]
    wide = years_to_wide(long, ["c"], [2019, 2020, 2021, 2022], "v").first()
    assert (wide.v_2019, wide.v_2020, wide.v_2021, wide.v_2022) == (1.0, None, 0.0, None)


def test_impact_does_not_depend_on_partitioning(spark):
    long, reference, restrictions = impact_inputs(spark)
    once = sorted(map(str, transport.country_impact(long, reference, restrictions).collect()))
    spread = sorted(map(str, transport.country_impact(long.repartition(5), reference.repartition(3), restrictions.repartition(2)).collect()))
    assert once == spread


def test_schema_helpers(spark):
    import pytest

    from shockpanel.operators.reshape import first_present_column, numeric_columns, require_columns

    df = spark.createDataFrame([("a", 1, 2.0, True)], "c string, n bigint, x double, b boolean")
    assert numeric_columns(df) == ["n", "x"]
    assert first_present_column(df, ["missing", "x", "n"]) == "x"
    with pytest.raises(ValueError):
        first_present_column(df, ["missing"])
    with pytest.raises(ValueError, match="country_code"):
        require_columns(df, ["c", "country_code"])


@pytest.mark.parametrize("sent", [1 << 22, 0])
def test_repeats_are_found_by_fingerprint(spark, monkeypatch, capsys, sent):
    """Equal rows are found whatever their NULLs and zeros; all others stay where they are."""
    monkeypatch.setattr(cleaning, "SENT_FINGERPRINTS", sent)
    odd = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), (None, None, None), (None, None, None), ("a", "", float("nan")), ("a", "", float("nan"))]
    df = spark.createDataFrame([*odd, *[(str(i), "b", 1.0) for i in range(100)]], "x string, y string, z double")
    distinct = distinct_rows(df)
    assert distinct.count() == df.distinct().count() == 104
    assert sorted((r.x or "", r.copies, r.surplus) for r in surplus_duplicates(df).collect()) == [("", 2, 1), ("a", 2, 1), ("a", 2, 1)]
    distinct.explain()
    assert ("Union" in capsys.readouterr().out) == (sent > 0)
