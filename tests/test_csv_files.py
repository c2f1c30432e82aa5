"""Reading CSV files with a header: null tokens, quotes and inferred types."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from creditlens.sources.csv_files import read_csv_records, read_csv_table


def test_types_nulls_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up file: quoted commas, doubled quotes, every null token, a 2. decimal.
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("ID,NAME,AMT,EMPTY\n")
        f.write('1,"Smith, J",10,\n')
        f.write('2,"say ""hi""",NA,NaN\n')
        f.write("3,N/A,2.,null\n")
        f.write("4,x,nan,nan\n")
    df = read_csv_table(spark, folder)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {"ID": T.LongType(), "NAME": T.StringType(), "AMT": T.DoubleType(), "EMPTY": T.DoubleType()}
    rows = {r["ID"]: r for r in df.collect()}
    assert rows[1]["NAME"] == "Smith, J" and rows[1]["AMT"] == 10.0
    assert rows[2]["NAME"] == 'say "hi"' and rows[2]["AMT"] is None
    assert rows[3]["NAME"] is None and rows[3]["AMT"] == 2.0
    assert all(r["EMPTY"] is None for r in rows.values())


SCHEMA = T.StructType([T.StructField("ID", T.LongType()), T.StructField("NAME", T.StringType()), T.StructField("AMT", T.DoubleType())])


def test_records_by_header_name_and_bad_ones_by_reason(spark, tmp_path):
    """Files made up for the test."""
    files = {
        "a.csv": 'ID,NAME,AMT\r\n1,"two\nlines, ""quoted""",1.5\r\n2, kept ,NA\r\n3,5" pipe,2\r\n',
        "b.csv": 'AMT,ID,NAME\n7,4,\n,5,"N/A"\nx,6,bad amount\n1,7\n1,8,y,extra\n1.5,9.5,bad id\n',
        "c.csv": "ID,NAME\n10,no amounts\n",
        "d.csv": "ID,NAME,AMT,NOTE\n11,z,3,more\n",
        "e.csv": "ID,NAME,AMT\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = read_csv_records(spark, str(tmp_path), SCHEMA).collect()
    good = {r["ID"]: (r["NAME"], r["AMT"]) for r in rows if r["reason"] is None}
    assert good == {
        1: ('two\nlines, "quoted"', 1.5), 2: (" kept ", None), 3: ('5" pipe', 2.0),
        4: (None, 7.0), 5: (None, None), 11: ("z", 3.0),
    }
    bad = sorted((r["file"][-5:], r["reason"]) for r in rows if r["reason"])
    assert bad == [("b.csv", "fields")] * 2 + [("b.csv", "type")] * 2 + [("c.csv", "header")]
    assert all(r["record"] and r["ID"] is None for r in rows if r["reason"])
