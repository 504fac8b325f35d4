"""The menu CSV loader against a brute-force line parser, over whole tables."""

import re

import pytest

from roastery.sources import feeds, menu_csv
from roastery.plans import jobs

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")


def split_csv(line):
    """Strict CSV split: comma separator, "" inside quotes, no stray quotes. None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            if '"' in line[i:j]:
                return None
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def expected_valid(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    f = split_csv(line)
    if f is None or len(f) != 15 or line.strip() == "":
        return None
    out = {}
    for name, v in zip(menu_csv.MENU_COLUMNS, f):
        if name in menu_csv.INT_COLUMNS:
            if not INT.fullmatch(v) or not -2**31 <= int(v) < 2**31:
                return None
            out[name] = int(v)
        elif name in menu_csv.DOUBLE_COLUMNS:
            if not DEC.fullmatch(v):
                return None
            out[name] = float(v)
        else:
            out[name] = v
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_brute_force(spark, data_dir, scale, scratch):
    folder = f"{data_dir}/{scale}"
    lines = feeds.read_table(spark, folder, feeds.MENU_CSV).collect()
    want, rejected = [], set()
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        if r["line_no"] == 1:
            continue
        v = expected_valid(r["line"])
        if v is None:
            rejected.add((r["file_name"], r["line_no"]))
        else:
            want.append(v)
    got = jobs.menu_csv_load(spark, folder, out_dir=scratch).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, len(want) + 1))
    assert [{c: r[c] for c in menu_csv.MENU_COLUMNS} for r in got] == want
    rej = {(r["file_name"], r["line_no"]) for r in
           menu_csv.menu_csv_rejects(feeds.read_table(spark, folder, feeds.MENU_CSV)).collect()}
    assert rej == rejected


def test_strict_load_refuses_and_keeps_table(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    target = f"{scratch}/table"
    spark.range(3).write.parquet(target)
    if menu_csv.menu_csv_rejects(feeds.read_table(spark, folder, feeds.MENU_CSV)).count() == 0:
        pytest.skip("no invalid line at this scale")
    with pytest.raises(jobs.RejectedInputError):
        jobs.menu_csv_load(spark, folder, strict=True, table_path=target, out_dir=f"{scratch}/out")
    assert spark.read.parquet(target).count() == 3


def test_raw_csv_files_round_trip(spark, scratch):
    import os
    header = ",".join(menu_csv.MENU_COLUMNS)
    # Two made-up export files: one with a byte-order mark and CRLF endings.
    a = "﻿" + header + "\r\n" + '"A ""x""",tall,0,1,350,201,1.5,0.5,0.0,10,100,30.0,1.0,20.0,150\r\n'
    b = header + "\n" + '"B, y",short,5,0,200,99,1.0,0.5,0.0,1,2,3.0,1.0,2.0,3\n' + "bad,line\n"
    os.makedirs(f"{scratch}/csv")
    for name, text in (("a.csv", a), ("b.csv", b)):
        with open(f"{scratch}/csv/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    lines = menu_csv.read_menu_csv_files(spark, f"{scratch}/csv")
    got = sorted((r["file_name"], r["line_no"]) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    rows = menu_csv.valid_menu_rows(lines).orderBy("id").collect()
    assert [(r["id"], r["product_name"]) for r in rows] == [(1, 'A "x"'), (2, "B, y")]
    assert [r["line_no"] for r in menu_csv.menu_csv_rejects(lines).collect()] == [3]
