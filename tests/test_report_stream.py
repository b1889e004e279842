"""The stream of daily epidemic reports, over small files made up for the test."""

from shockpanel.sources.schemas import SCHEMAS
from shockpanel.streaming import epidemic


def publish(spark, folder, reports):
    rows = [dict(zip(epidemic.REPORT_COLUMNS, r)) for r in reports]
    schema = SCHEMAS["epidemic_daily"]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(folder)


def test_revisions_replace_reports_and_move_between_countries(spark, scratch):
    source, target, checkpoint = (f"{scratch}/{name}" for name in ("source", "target", "checkpoint"))

    def totals():
        return {tuple(r[:3]): tuple(r[3:]) for r in epidemic.run_to_end(spark, f"{source}/*", target, checkpoint).collect()}

    publish(spark, f"{source}/1", [("A1", "2020-03-01", "AAA", 5.0, 1.0), ("A1", "2020-03-01", "AAA", 7.0, 1.0), ("A2", "2020-03-02", "AAA", 2.0, None), ("B1", "2020-04-01", "BBB", 1.0, 0.0), ("B1", "soon", "BBB", 9.0, 9.0)])
    first = {("AAA", 2020, 3): (2, 9.0, 1.0), ("BBB", 2020, 4): (1, 1.0, 0.0)}
    assert totals() == first
    assert totals() == first  # a restart without new reports

    publish(spark, f"{source}/2", [("A1", "2020-03-01", "AAA", None, None), ("B1", "2020-04-01", "CCC", 4.0, 0.0)])
    assert totals() == {("AAA", 2020, 3): (2, 2.0, 0.0), ("CCC", 2020, 4): (1, 4.0, 0.0)}
    assert [r.date for r in spark.read.parquet(f"{target}/quarantine").collect()] == ["soon"]

    # The same batch once more, as after a stop before its progress was noted.
    again = spark.read.parquet(f"{source}/2").selectExpr("*", "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS row_pos")
    epidemic.merge_reports(target)(again, 1)
    assert totals() == {("AAA", 2020, 3): (2, 2.0, 0.0), ("CCC", 2020, 4): (1, 4.0, 0.0)}
