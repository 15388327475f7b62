"""Raw text records: how they are split, typed and judged, and the tables that come out."""
import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from attrition.plans.activity import member_activity_features
from attrition.plans.new_members import features_from_raw_exports_to
from attrition.sources.ingest import ingest_member_tables_to, ingest_records_to
from attrition.sources.records import split_record
from attrition.sources.tables import MEMBER_SCHEMAS


@pytest.mark.parametrize("record,values", [
    ("1,session,x", ["1", "session", "x"]),
    ("", [None]),
    (",,", [None, None, None]),
    ('1,"a, b",c', ["1", "a, b", "c"]),
    ('"say ""hi""",2', ['say "hi"', "2"]),
    ('"two\nlines",3', ["two\nlines", "3"]),
    ('"""",4', ['"', "4"]),
    ('NA,NaN,null,"NA",""', [None] * 5),
    (" NA,na,x ", [" NA", "na", "x "]),
    ('5" screen,1', ['5" screen', "1"]),
    ('"open,1', None),
    ('"a"b,1', None),
    ('1,"' + 'long ""value"", ' * 20_000 + '"', ["1", 'long "value", ' * 20_000]),
])
def test_split(spark, record, values):
    row = spark.createDataFrame([(record,)], "r string").select(split_record(F.col("r")).alias("v")).first()
    assert row.v == values


# Made-up exports: the reason is None for records that are kept.
RECORDS = [
    ("app_usage", "member_id,event_type,timestamp", "malformed member_id"),
    ("app_usage", "5,session,2026-03-01 10:00:00", None),
    ("app_usage", "5,session,2026-03-01T10:01:00.25Z", None),
    ("app_usage", "5,session,2026-03-01T10:01:00.25Z", None),
    ("app_usage", "5,,NA", None),
    ("app_usage", "5,session,2026-02-30 10:00:00", "malformed timestamp"),
    ("app_usage", "5,session,2026-03-01 24:00:00", "malformed timestamp"),
    ("app_usage", "5,session,2026-03-01", "malformed timestamp"),
    ("app_usage", "5,session,2026-03-01 10:00:00\n", "malformed timestamp"),
    ("app_usage", "5,session", "2 values instead of 3"),
    ("app_usage", "5,session,NA,", "4 values instead of 3"),
    ("app_usage", "-5,session,NA", "malformed member_id"),
    ("app_usage", "99999999999999999999,session,NA", "malformed member_id"),
    ("app_usage", "NA,session,NA", "null member_id"),
    ("web_visits", '6,u,"A, ""B""\nC", d ,2026-03-01 10:00:00', None),
    ("web_visits", '6,u,"A,2026-03-01 10:00:00', "unpaired quotes"),
    ("claims", "7, e119,2026-01-02", None),
    ("claims", "7,I10,2026-1-2", "malformed diagnosis_date"),
    ("churn_labels", "5,2025-01-01,1,0", None),
    ("churn_labels", "6,2025-01-01,2,0", "invalid churn"),
    ("churn_labels", "6,null,0,1", None),
    ("churn_labels", "8,null,0,1", "duplicate member_id"),
    ("churn_labels", "8,null,0,1", "duplicate member_id"),
    ("churn_labels", "9,null,0,", "invalid outreach"),
    ("visits", "9,null,0,", "unknown file"),
    (None, "9", "unknown file"),
]


def test_records_are_kept_or_quarantined(spark, tmp_path):
    records = spark.createDataFrame([(i, f, r) for i, (f, r, _) in enumerate(RECORDS)], "record_id long, file string, record string")
    for _ in range(2):
        tables = ingest_records_to(records, str(tmp_path))
    found = {r.record_id: (r.table_name, r.reason, r.record) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert found == {i: (f, why, r) for i, (f, r, why) in enumerate(RECORDS) if why}
    assert all(table.schema == MEMBER_SCHEMAS[name] for name, table in tables.items())
    assert tables.web_visits.first()[:4] == (6, "u", 'A, "B"\nC', " d ")
    assert tables.claims.first()[1:] == (" e119", dt.date(2026, 1, 2))
    assert sorted(r[0] for r in tables.churn_labels.collect()) == [5, 6]
    rows = {r.member_id: r for r in member_activity_features(spark, str(tmp_path)).collect()}
    assert set(rows) == {5, 6, 7}
    assert (rows[5].usage_gap_mean, rows[5].usage_gap_max, rows[5].churn) == (30.125, 60.25, 1)


def _fits(value, kind):
    if value is None or kind == "string":
        return True
    if kind == "timestamp":
        match = re.fullmatch(r"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d{1,6})?Z?", value, re.ASCII)
        value = match and f"{match[1]} {match[2]}"
    else:
        match = re.fullmatch(r"\d{4}-\d\d-\d\d" if kind == "date" else r"\d+", value, re.ASCII)
    try:
        return bool(match) and (kind not in ("date", "timestamp") or bool(dt.datetime.fromisoformat(value)))
    except ValueError:
        return False


def test_supplied_exports(spark, sf_small, tmp_path):
    """As many rows as a plain reading of the records with Python's csv module keeps."""
    want = {name: [] for name in MEMBER_SCHEMAS}
    for r in spark.read.parquet(f"{sf_small}/raw_exports.parquet").collect():
        values = [None if v in ("", "NA", "NaN", "null") else v for v in next(csv.reader(io.StringIO(r.record, newline="")), [""])]
        kinds = [f.dataType.simpleString() for f in MEMBER_SCHEMAS[r.file]]
        if len(values) == len(kinds) and values[0] and all(map(_fits, values, kinds)):
            if r.file != "churn_labels" or {values[2], values[3]} <= {"0", "1"}:
                want[r.file].append(int(values[0]))
    labels = want["churn_labels"]
    want["churn_labels"] = [m for m in labels if labels.count(m) == 1]
    members = {r.member_id for r in features_from_raw_exports_to(spark, sf_small, str(tmp_path)).collect()}
    assert members == set().union(*want.values())
    for name, ids in want.items():
        assert sorted(r.member_id for r in spark.read.parquet(f"{tmp_path}/{name}.parquet").collect()) == sorted(ids)


def test_csv_tables(spark, tmp_path):
    source = tmp_path / "csv"
    source.mkdir()
    rows = {"app_usage": ["5,session,2026-03-01 10:00:00", "x,session,NA"], "web_visits": ['5,u,"A, ""B""",NA,'],
            "claims": ["5,I10,soon", "5,NA,2026-01-02"], "churn_labels": ["5,,1,0"]}
    for name, lines in rows.items():
        (source / f"{name}.csv").write_text("\n".join([",".join(MEMBER_SCHEMAS[name].names), *lines]) + "\n")
    out = str(tmp_path / "out")
    summary = {r.table_name: (r.rows_kept, r.rows_rejected) for r in ingest_member_tables_to(spark, str(source), out, fmt="csv").collect()}
    assert summary == {"app_usage": (1, 1), "web_visits": (1, 0), "claims": (1, 1), "churn_labels": (1, 0)}
    assert spark.read.parquet(f"{out}/web_visits.parquet").first()[2:4] == ('A, "B"', None)
    assert member_activity_features(spark, out).first().title_count == 1
