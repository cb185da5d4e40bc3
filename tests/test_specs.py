"""Table spec validation: each check, in order, on rows built here."""

from tidemark.plans.specs import validate
from tidemark.sources.raw import TABLE_SPECS_SCHEMA


def test_validation_reasons_in_order(spark):
    rows = [
        ("ok", "ts", " Month ", "symbol", 128, "seq"),
        ("ok", "ts", " Month ", "symbol", 128, "seq"),  # an identical repeat counts once
        ("twice", "ts", "day", None, None, None),
        ("twice", "ts", "hour", None, None, None),  # a different second spec
        ("blank_ts", "  ", "fortnight", None, -1, None),  # ts check comes before unit and capacity
        ("bad_unit", "ts", "fortnight", None, 0, None),
        ("null_unit", "ts", None, None, None, None),
        ("bad_cap", "ts", "YEAR", "pair", 0, None),
        ("no_index", "ts", "week", None, None, None),
    ]
    got = {r.table_name: r for r in validate(spark.createDataFrame(rows, TABLE_SPECS_SCHEMA)).collect()}
    assert (got["ok"].valid, got["ok"].unit, got["ok"].reason) == (True, "month", None)
    assert (got["twice"].reason, got["twice"].ts_column, got["twice"].unit) == ("conflicting specs", None, None)
    assert got["blank_ts"].reason == "no ts column"
    assert got["bad_unit"].reason == "bad unit" and got["bad_unit"].unit is None
    assert got["null_unit"].reason == "bad unit"
    assert (got["bad_cap"].reason, got["bad_cap"].unit) == ("bad capacity", "year")
    assert got["no_index"].valid
    assert len(got) == 7
