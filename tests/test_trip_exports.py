import datetime as dt

from tessera.functions.numbers import coerce
from tessera.plans import trip_exports as E

# A made-up export: worded headers in another order and case, quoted commas, quotes and line breaks, bad fields.
EXPORT = '''TRIP ID,Company,Trip Seconds,Fare,Pickup Community Area,trip start timestamp,Taxi ID
t1,"Cab, ""Yellow"" \\ Co
second line",9007199254740993.0,12.5,8.0,01/31/2024 12:15:00 AM," x "
t1,"Cab, ""Yellow"" \\ Co
second line",9007199254740993.0,12.5,8.0,01/31/2024 12:15:00 AM," x "
t2,,8.5,1.5f,many,02/30/2024 01:00:00 PM,""
t3,,9223372036854775807,NaN,9223372036854775808,2024-01-31T00:00:00,x
'''


def test_made_up_export(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    for _ in range(2):  # a rerun replaces the table
        table = E.load_export(spark, f"{tmp_path}/export.csv", "made_up_trips")
    rows = {r.trip_id: r for r in table.collect()}
    assert table.columns[2:5] == ["trip_start", "trip_end", "trip_seconds"] and len(table.columns) == 21
    assert sorted(rows) == ["t1", "t2", "t3"] and table.count() == 3
    first = rows["t1"]
    assert first.company == 'Cab, "Yellow" \\ Co\nsecond line' and first.taxi_id == " x "
    assert (first.trip_seconds, first.pickup_community_area, first.fare, first.tips) == (9007199254740993, 8, 12.5, None)
    assert first.trip_start == dt.datetime(2024, 1, 31, 0, 15)
    assert [rows["t2"][c] for c in ("company", "trip_seconds", "fare", "pickup_community_area", "trip_start", "taxi_id")] == [None] * 6
    assert rows["t3"].trip_seconds == 2**63 - 1 and rows["t3"].pickup_community_area is None and rows["t3"].fare != rows["t3"].fare
    (tmp_path / "later.csv").write_text("trip id,fare\nt9,1\n")
    assert [tuple(r)[0] for r in E.load_export(spark, f"{tmp_path}/later.csv", "made_up_trips").collect()] == ["t9"]


def test_whole_numbers_are_read_exactly(spark):
    texts = ["9007199254740993.0", "-9007199254740993", "8.", "8.5", "1e3", "9223372036854775808", "NaN", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(coerce("t", "bigint")).collect()]
    assert got == [9007199254740993, -9007199254740993, 8, None, 1000, None, None, None, None]
