"""CSV reading and export-line parsing against line-by-line parsers."""

import collections
import csv
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.sources import exports as X
from churnlens.sources.csv_files import read_csv
from tests import brute
from tests.compare import rows_of
from tests.conftest import data_dir

# A small dirty CSV: row b ends in one space, c has an empty field, d has too
# few fields and e too many. Written from the test so that no editor strips
# the trailing blank.
DIRTY_CSV = "id,n,amt\na,1,10.5\nb,2, \nc,3,\nd,4\ne,5,1.0,extra\nf,6,999.9\ng,7,1000.25\n"


@pytest.fixture(scope="module")
def dirty_csv():
    folder = tempfile.mkdtemp(prefix="churnlens-csv-")
    path = os.path.join(folder, "dirty.csv")
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    return path


def test_csv_infers_text_when_one_cell_is_a_space(spark, dirty_csv):
    df = read_csv(spark, dirty_csv)
    assert [(f.name, f.dataType.typeName()) for f in df.schema.fields] == [
        ("id", "string"), ("n", "integer"), ("amt", "string")]


def test_drop_malformed_does_not_depend_on_the_columns_read(spark, dirty_csv):
    df = read_csv(spark, dirty_csv)
    assert df.count() == 5
    assert sorted(r.id for r in df.select("id").collect()) == ["a", "b", "c", "f", "g"]
    assert df.select("n").count() == 5
    row_c = df.where(F.col("id") == "c").first()
    assert row_c.amt is None
    assert df.where(F.col("id") == "b").first().amt == " "


LINES = [
    'a,b,"c,d",e', "a,,c", 'a,"x""y",', ",", ",b", "a,", " a , b ", '"abc"', '""', '"",""',
    'a,"b""",c', 'x,"' + "q," * 2000 + '",y', "plain",
]


def test_field_split_matches_python_csv(spark):
    for line in LINES:
        fields = next(csv.reader([line])) or [""]
        df = spark.createDataFrame([(1, 2, line)], S.EXPORT_LINE_SCHEMA)
        record = X.classify_lines(df, width=len(fields)).first().record
        if line:
            assert record.malformed is None
            assert [record[i] or "" for i in range(len(fields))] == fields


def test_lines_with_a_field_too_few_or_many_are_dropped(spark):
    header = ",".join(S.SUBSCRIBER_COLUMNS)
    lines = [header] + [",".join(f"{name}{i}" for i in range(n)) for n, name in ((20, "x"), (21, "y"), (22, "z"))]
    df = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], S.EXPORT_LINE_SCHEMA)
    assert [(r.line_no, r[S.KEY]) for r in X.drop_malformed(df).collect()] == [(3, "y0")]


def _export_rows(folder):
    return duckdb.sql(
        f"SELECT export_id, line_no, line FROM read_parquet('{folder}/subscriber_exports.parquet')"
    ).fetchall()


TYPES = ["int" if t.typeName() == "integer" else "double" if t.typeName() == "double" else "string"
         for _, t in S.SUBSCRIBER_FIELDS]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_ingest_matches_line_parser(spark, scale):
    folder = data_dir(scale)
    lines = spark.read.parquet(f"{folder}/subscriber_exports.parquet")
    valid, quarantined = X.ingest_exports(lines)
    expected = brute.ingest(_export_rows(folder), TYPES)
    assert sorted(rows_of(valid), key=str) == sorted(expected, key=str)
    kinds = collections.Counter(k for *_, k, _ in brute.classify(_export_rows(folder)))
    assert valid.count() + quarantined.count() == kinds["data"]


def test_every_line_is_accounted_for_once(spark):
    # Made-up export file: header, records of each kind, a repeated header and an empty line.
    header = S.EXPECTED_EXPORT_HEADER
    good = "0001-AAAAA,Female,0,Yes,No,5,Yes,No,DSL,No,No,No,No,No,No,One year,No,Mailed check,20.5, ,No"
    bad_int = good.replace(",5,", ",five,")
    rows = [(1, 1, header), (1, 2, good), (1, 3, ""), (1, 4, header), (1, 5, bad_int),
            (1, 6, good + ",extra"), (1, 7, '"' + good.replace(",", ";") + '"'), (2, 2, good), (2, 1, header)]
    lines = spark.createDataFrame(rows, S.EXPORT_LINE_SCHEMA)
    valid, quarantined = X.ingest_exports(lines)
    assert sorted((r.export_id, r.line_no) for r in valid.collect()) == [(1, 2), (2, 2)]
    reasons = {(r.line_no): r.reason for r in quarantined.collect()}
    assert reasons == {5: X.BAD_INTEGER, 6: X.WRONG_FIELD_COUNT, 7: X.WRONG_FIELD_COUNT}
    assert valid.where(F.col("line_no") == 2).first().TotalCharges == " "
    audit = {r.export_id: r for r in X.audit_exports(lines).collect()}
    a = audit[1]
    assert (a.header_ok, a.n_lines, a.n_empty, a.n_headers, a.n_malformed, a.n_records) == (True, 7, 1, 1, 2, 2)
    assert a.n_lines == 1 + a.n_empty + a.n_headers + a.n_malformed + a.n_records


def test_scan_infers_types_from_the_data(spark):
    folder = data_dir("odd")
    schema, rows = X.scan_exports(spark.read.parquet(f"{folder}/subscriber_exports.parquet"))
    types = {f.name: f.dataType.typeName() for f in schema.fields}
    assert types["SeniorCitizen"] == "integer" and types["tenure"] == "integer"
    assert types["MonthlyCharges"] == "double" and types["TotalCharges"] == "string"
    assert rows.columns == ["export_id", "line_no"] + S.SUBSCRIBER_COLUMNS


def test_csv_round_trip_keeps_blanks_empties_and_nulls(spark):
    from churnlens.plans.study import read_extract
    from churnlens.sources.csv_files import write_csv

    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/subscribers.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="churnlens-csv-"), "extract")
    write_csv(raw, out)
    back = read_extract(spark, out, "csv")
    assert back.schema == S.SUBSCRIBER_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
