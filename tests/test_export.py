"""The CSV export: reading by header name and per-brand files."""

from __future__ import annotations

import json
import os
import re

from opinio.jobs.export import publish_comment_messages
from opinio.schema import CLEANED
from opinio.session import fresh_dir
from opinio.sources import export as export_io


def test_csv_fields_with_commas_quotes_and_newlines_survive(spark):
    folder = fresh_dir(spark, "test-csv")
    os.makedirs(folder)
    # An invented export with a blank first header, as a saved pandas index gives.
    with open(f"{folder}/comments.csv", "w", encoding="utf-8") as handle:
        handle.write(',Entity,ID,Content\n0,KFC,7,"Good, ""really""\nnice"\n1,Subway, 8 ,plain\n')
    df = export_io.read_comment_csv(spark, folder)
    rows = sorted(df.collect(), key=lambda r: r["_c0"])
    assert df.columns == ["_c0", "Entity", "ID", "Content"]
    assert rows[0]["Content"] == 'Good, "really"\nnice' and rows[0]["ID"] == "7"
    assert rows[1]["ID"] == " 8 "


def test_brand_files_keep_entity_and_text(spark):
    rows = [("1", "KFC", 'a, "b"\nc', "x", "y", "1", "2024-01-01"),
            ("2", "Sub way ", "  spaced  ", None, "y", "", "2024-01-02"),
            ("3", None, "dropped", "x", "y", "1", "2024-01-03")]
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                               "_c0 string, ID string, Entity string, Content string, ID_Comment string, "
                               "ID_User string, Comment_Like string, Date string")
    out = fresh_dir(spark, "test-brands")
    export_io.write_brand_exports(df, out)
    back = {r["ID"]: r for r in export_io.read_brand_exports(spark, out).collect()}
    assert set(back) == {"1", "2"}
    assert back["1"]["Content"] == 'a, "b"\nc' and back["1"]["Entity"] == "KFC"
    assert back["2"]["Content"] == "  spaced  " and back["2"]["Entity"] == "Sub way "
    one_brand = export_io.read_comment_csv(spark, f"{out}/brand=KFC")
    assert "Entity" in one_brand.columns


def test_published_text_holds_every_field_of_every_comment(spark, small_dir):
    names = ["Entity", "Content", "ID_Comment", "ID_User", "Comment_Like", "Date"]
    want = []
    for row in spark.read.parquet(f"{small_dir}/comment_rows.parquet").collect():
        number = re.fullmatch(r"[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*", row.ID or "")
        if number and -2**63 <= int(number[1]) < 2**63:
            message = {"ID": int(number[1])} | {name: row[name] or "" for name in names}
            # Spaces of any kind stay, as do ASCII letters.
            message[CLEANED] = "".join(c for c in message["Content"] if c.isspace() or c.isascii() and c.isalpha()).lower()
            want.append(json.dumps(message, sort_keys=True))
    found = [json.dumps(json.loads(r.message), sort_keys=True) for r in publish_comment_messages(spark, small_dir).collect()]
    assert sorted(found) == sorted(want) and len(want) > 100
