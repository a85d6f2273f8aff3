"""Column rules on small rows built here, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketry import functions as fx


def test_cart_quantity_coercion(spark):
    raw = ["2", "abc", "3", "1", "0", "2.9", "-1", "", None, "3abc", " 7", "+4", "1e3",
           "0x10", "007", "12 ", "３", "99999999999999999999", "-0", "+", " -5x"]
    expected = [2, 1, 3, 1, 1, 2, -1, 1, 1, 3, 7, 4, 1, 1, 7, 12, 1, 1, 1, 1, -5]
    df = spark.createDataFrame([(r,) for r in raw], "q string")
    got = [r[0] for r in df.select(fx.cart_quantity("q")).collect()]
    assert got == expected


def test_blank_and_utf16_length(spark):
    rows = [("",), (None,), (" ",), ("0",), ("abcdef",), ("\U0001F600" * 3,), ("été",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(fx.is_blank("s"), fx.utf16_length("s")).collect()
    assert [r[0] for r in out] == [True, True, False, False, False, False, False]
    assert [r[1] for r in out] == [0, None, 1, 1, 6, 6, 3]


def test_password_hash_matches_known_value(spark):
    df = spark.createDataFrame([("secret1",)], "p string")
    assert df.select(fx.password_hash("p")).first()[0] == "00cafd126182e8a9e7c01bb2f0dfd00496be724f"


def test_stock_status_boundaries(spark):
    df = spark.createDataFrame([(50,), (10,), (11,), (0,), (1,), (None,), (-1,)], "q int")
    got = [r[0] for r in df.select(fx.stock_status("q")).collect()]
    assert got == ["In Stock", "Low Stock", "In Stock", "Out of Stock", "Low Stock",
                   "Out of Stock", "Out of Stock"]


def test_money_label_and_image_path(spark):
    df = spark.createDataFrame([(Decimal("1234567.00"), "a.png"), (Decimal("0.5"), None),
                                (None, "b c.jpg")], "p decimal(12,2), i string")
    out = df.select(fx.money_label("p"), fx.image_path("i")).collect()
    assert [tuple(r) for r in out] == [("$1234567.00", "/images/a.png"), ("$0.50", None),
                                        (None, "/images/b c.jpg")]


def test_email_shape(spark):
    cases = {"a@example.com": True, "A.B+c@Sub.Example.COM": True, "no-at-sign": False,
             "x@-bad.com": False, "x@bad-.com": False, "x@localhost": True, "": False,
             None: False, "two@@example.com": False, "sp ace@example.com": False,
             "x@example.com\n": False}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = dict(df.select("e", fx.is_email("e")).collect())
    assert got == cases


def test_name_match_is_literal_and_case_blind(spark):
    df = spark.createDataFrame([("50% Cocoa",), ("Apples",), ("Pineapple Juice",), (None,),
                                ("a_b",)], "n string")
    def hits(term):
        return sorted(r[0] for r in df.filter(fx.name_matches("n", term)).collect() if r[0])
    assert hits("APPLE") == ["Apples", "Pineapple Juice"]
    assert hits("%") == ["50% Cocoa"]
    assert hits("_") == ["a_b"]
    assert len(df.filter(fx.name_matches("n", "")).collect()) == 5


def test_landing_page(spark):
    df = spark.createDataFrame([("user",), ("user ",), ("admin",), ("Admin",), (None,)], "r string")
    got = [r[0] for r in df.select(fx.landing_page("r")).collect()]
    assert got == ["/shopping", "/inventory", "/inventory", "/inventory", "/inventory"]


def test_price_text(spark):
    df = spark.createDataFrame([("1.5",), (" 2.00 ",), ("",), ("abc",), ("12345678901",), (None,)], "p string")
    got = [r[0] for r in df.select(fx.parse_price("p")).collect()]
    assert list(map(str, got)) == ["1.50", "2.00", "None", "None", "None", "None"]
