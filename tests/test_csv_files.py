"""CSV files against Python's own reader. All records are made up."""

import csv
import random

import pytest

from strata.sources.csv_files import read_csv_files
from strata.sources.store import TableStore

COLUMNS = ["a", "b", "c"]


@pytest.mark.parametrize("block", ["64", "1000", "128m"])
def test_records_arrive_as_written_however_blocks_fall(spark, tmp_path, block):
    rng = random.Random(7)
    values = ["", "x", " outer spaces ", "a,b", 'say "hi"', "two\nlines", '"\n"\n', "\\", "é 東京", ",\n,\n,", "cr\r\nlf", "'"]
    files = {f"f {i}.csv": [[rng.choice(values) for _ in COLUMNS] for _ in range(n)] for i, n in enumerate((120, 1, 0, 40))}
    (tmp_path / "in").mkdir()
    for name, rows in files.items():
        with open(tmp_path / "in" / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows([["h\n1", "h2", "h3"], *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_csv_files(TableStore(spark, str(tmp_path / "store")), "lines", str(tmp_path / "in"), COLUMNS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(name, i, *[v or None for v in row]) for name, rows in files.items() for i, row in enumerate(rows, 1)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("record", ["1,2", "1,2,3,4", '1,"2,3'])
def test_a_record_with_other_fields_fails_the_load(spark, tmp_path, record):
    (tmp_path / "f.csv").write_text(f"a,b,c\n1,2,3\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        read_csv_files(TableStore(spark, str(tmp_path / "store")), "lines", str(tmp_path / "f.csv"), COLUMNS).collect()
