"""Data checks on small made-up rows with odd values."""

import datetime

from pitwall.plans import audits

DRIVER_SCHEMA = ("driverId bigint, driverRef string, number int, code string, "
                 "name struct<forename: string, surname: string>, dob date, nationality string, "
                 "url string, file_date string")


def test_snapshot_changes_compare_exactly_and_null_safely(spark):
    d = datetime.date(1990, 1, 2)
    # Made-up driver snapshots over three deliveries.
    rows = [(1, "ace", None, "\\N", ("Ana", "Ruiz"), d, "X", "u", "2021-03-21"),
            (1, "ace", None, "\\N", ("Ana", "Ruiz "), d, "X", "u", "2021-03-28"),
            (1, "ace", 7, "\\N", ("Ana", "Ruiz "), None, "X", "u", "2021-04-18"),
            (2, "bo", None, None, ("Bo", None), None, None, "u", "2021-03-28"),
            (2, "bo", None, None, ("Bo", None), None, None, "u", "2021-04-18")]
    got = sorted(tuple(r) for r in audits.driver_snapshot_changes(
        spark.createDataFrame(rows, DRIVER_SCHEMA)).collect())
    assert got == [(1, "2021-03-28", "surname", "Ruiz", "Ruiz "),
                   (1, "2021-04-18", "dob", "1990-01-02", None),
                   (1, "2021-04-18", "number", None, "7")]


def test_result_rules(spark):
    schema = ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
              "number int, grid int, position int, positionText string, positionOrder int, "
              "points double, laps int, time string, milliseconds int, fastestLap int, "
              "rank int, fastestLapTime string, fastestLapSpeed string, statusId int, "
              "file_date string")
    # Made-up result rows, one clean and the others each breaking rules.
    rows = [(1, 1, 1, 1, 5, 1, 1, "1", 1, 25.0, 50, "1:30:00.000", 5400000, None, None,
             "\\N", "\\N", 1, "d"),
            (2, 1, 2, 1, 6, -1, 3, "2", 2, 4.25, 50, "+1.000", None, None, None, "\\N", "\\N",
             1, "d"),
            (3, 1, None, 1, 7, 3, None, "3", 3, None, 49, "\\N", None, None, None, "\\N", "\\N",
             1, "d")]
    quarantine, passed = audits.validate_results(spark.createDataFrame(rows, schema))
    got = sorted((r.result_id, r.rule) for r in quarantine.collect())
    assert got == [(2, "bad_points"), (2, "negative_count"), (2, "position_mismatch"),
                   (2, "text_mismatch"), (2, "time_without_ms"), (3, "bad_points"),
                   (3, "null_id"), (3, "text_mismatch")]
    assert [r.resultId for r in passed.collect()] == [1]


def test_result_corrections_compare_first_and_latest_send(spark):
    schema = ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
              "number int, grid int, position int, positionText string, positionOrder int, "
              "points double, laps int, time string, milliseconds int, fastestLap int, "
              "rank int, fastestLapTime string, fastestLapSpeed string, statusId int, "
              "file_date string")

    def row(rid, pos, text, order, pts, ms, date, driver=1):
        return (rid, 10, driver, 1, 5, 2, pos, text, order, pts, 50, None, ms, None, None,
                "\\N", "\\N", 1, date)

    # Made-up sends: result 1 re-sent unchanged (NULLs equal), result 2 corrected to
    # unclassified, result 3 sent once, and a higher id for the same car that dedupe drops.
    rows = [row(1, None, "R", 20, 0.0, None, "2021-03-21"),
            row(1, None, "R", 20, 0.0, None, "2021-04-18"),
            row(2, 3, "3", 3, 15.0, 5000, "2021-03-21", driver=2),
            row(2, None, "D", 19, 0.0, 5000, "2021-03-28", driver=2),
            row(2, None, "D", 19, 0.0, 5000, "2021-04-18", driver=2),
            row(3, 4, "4", 4, 12.0, 6000, "2021-03-21", driver=3),
            row(9, 4, "4", 4, 12.0, 6000, "2021-03-28", driver=3),
            row(3, 4, "4", 4, 12.0, 6000, "2021-03-28", driver=3)]
    got = sorted(tuple(r) for r in
                 audits.result_corrections(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, "2021-03-21", "2021-04-18", None, None, 20, 20, 0.0, 0.0, False),
                   (2, "2021-03-21", "2021-04-18", 3, None, 3, 19, 15.0, 0.0, True),
                   (3, "2021-03-21", "2021-03-28", 4, 4, 4, 4, 12.0, 12.0, False)]
