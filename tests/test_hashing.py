import datetime as dt
import decimal

from pyspark.sql import functions as F

from gridvault.functions.hashing import hash_diff, hash_key, link_key

# Digests of the documented key vectors (SHA-256, lower-case hex).
PLT = "3c71798cbb4381d443733b3034f03e3032117fedf173c8bdb52805fe038f54be"
SP = "f5aeb0b6798a7470cf56920ff59e499d0e5e8d0eda7049b533a97c5f31c93e8b"
LINK = "ee7e1d924fcb717944023b7cf15d6fafd3de364e9d7373b78e8a90a124c7eefd"
DIFF = "e4cab61b26b063b7329e8a2b9e68b43dcb897ce9a126b104e8cc8803bbf665f0"
ACTIVE = "92340695899bd2d86223e4a007620e0d6502fc0e08809773634c7e0743764a9c"


def test_key_vectors(spark):
    row = spark.createDataFrame([("PLT-001", "SP", "Active")], "a string, b string, s string").select(
        hash_key("a").alias("a"), hash_key("b").alias("b"), link_key(hash_key("a"), hash_key("b")).alias("l"),
        hash_key("s").alias("s")).first()
    assert (row.a, row.b, row.l, row.s) == (PLT, SP, LINK, ACTIVE)


def test_hash_diff_keeps_decimal_scale_and_marks_null(spark):
    df = spark.createDataFrame([("Alpha", "Hydro", decimal.Decimal("100.00"), None, "Acme")],
                               "n string, t string, c decimal(10,2), d date, o string")
    assert df.select(hash_diff(["n", "t", "c", "d", "o"]).alias("h")).first().h == DIFF


def test_hash_diff_text_of_dates_timestamps_and_booleans(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 10, 0, 0), True)],
                               "d date, t timestamp_ntz, b boolean")
    types = {f.name: f.dataType for f in df.schema.fields}
    got = df.select(hash_diff(["d", "t", "b"], types).alias("h")).first().h
    want = df.select(F.sha2(F.lit("2026-07-01|2026-07-01 10:00:00|true"), 256).alias("h")).first().h
    assert got == want


def test_keys_are_case_and_space_sensitive(spark):
    rows = spark.createDataFrame([("SUB-1",), ("sub-1",), ("SUB-1 ",)], "k string").select(hash_key("k").alias("h"))
    assert rows.distinct().count() == 3
