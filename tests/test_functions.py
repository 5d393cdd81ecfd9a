"""Column functions: ids, names, dates and key months, on small hand-built rows."""

from datetime import date, datetime

from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids, names, xml


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_party_id(spark):
    got = one_col(
        spark,
        ["1000003000100.0", "01.000.003/0001-00", " 00000005000137\t", "12345678901", "123456789012", None, ""],
        ids.clean_party_id,
    )
    assert got == ["01000003000100", "01000003000100", "00000005000137", "12345678901", None, None, None]


def test_match_id_pads_without_truncating(spark):
    got = one_col(spark, ["12345678901", "123456789012345", "1.0", None], ids.match_id)
    assert got == ["00012345678901", "123456789012345", "00000000000001", None]


def test_folder_name(spark):
    got = one_col(spark, ["ALFA S/A.", ' A:B*C?"D<E>F|G\\H. ', "Ação Ltda..", "X"], names.folder_name)
    assert got == ["ALFA S_A", 'A_B_C__D_E_F_G_H', "Ação Ltda", "X"]


def test_match_name(spark):
    got = one_col(
        spark,
        ["0007_ALFA LTDA", "0007_ALFA_LTDA", "via servicos s/a", "AÇO NORTE INDÚSTRIA ME", "  ", "Metál - ME"],
        names.match_name,
    )
    assert got == ["ALFA", "ALFA LTDA", "VIA SERVICOS", "ACO NORTE INDUSTRIA", "", "METAL"]


def test_manifest_dates(spark):
    got = one_col(
        spark,
        ["03/08/2025", "31/02/2025", "03/08/2025 10:11:12", "2025-08-03 10:11:12", "junk", "", None, " 03/08/2025 "],
        dates.parse_manifest_date,
    )
    d = datetime(2025, 8, 3)
    assert got == [d, None, datetime(2025, 8, 3, 10, 11, 12), datetime(2025, 8, 3, 10, 11, 12), None, None, None, d]


def test_wall_clock_keeps_local_time_and_rejects_z(spark):
    got = one_col(
        spark,
        ["2025-08-31T23:30:00-03:00", "2025-08-31T23:30:00Z", "2025-08-31T23:30:00", "2025-08-31"],
        dates.wall_clock,
    )
    assert got == [datetime(2025, 8, 31, 23, 30), None, datetime(2025, 8, 31, 23, 30), None]


def test_key_month_and_month_label(spark):
    assert one_col(spark, ["35250800000000000000550010000000011000000010", "35251300", "ab"], dates.key_month) == [
        date(2025, 8, 1),
        None,
        None,
    ]
    assert one_col(spark, ["08-2025", "2025-08", "13-2025", "2025/08"], dates.month_label) == [
        date(2025, 8, 1),
        date(2025, 8, 1),
        None,
        None,
    ]


def test_base64_fast_path_equals_lenient_rule(spark):
    # Made-up base64 texts: canonical, unpadded, with stray, URL-safe, white-space,
    # non-ASCII and early-padding characters, empty and null.
    values = ["", "YWJj", "YWJjZA==", "YWJjZGU=", "YWJjZA", "YWJj!ZGVm", "YWJj ZGVm", "YW-j", "YW_j",
              "YQ==YWJj", "YWJj\nZGVm", "=YWJ", "YWJjZA==" * 500, "\u00c0WJj", "YWJjZA=!", None]
    fast = one_col(spark, values, xml.base64_bytes, "string")
    lenient = one_col(spark, values, lambda c: xml.base64_decode(xml.base64_clean(c)), "string")
    assert fast == lenient
    assert fast[1] == b"abc" and fast[4] is None and fast[5] == fast[6] == b"abcdef" and fast[-1] is None
