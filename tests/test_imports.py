"""Whole batches imported with their workbooks, held files confirmed, and the conflict list; all rows are made up."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Context, Decimal

from holdwise.functions.labels import number_texts
from holdwise.plans import store

DAY, LATER = dt.date(2024, 9, 2), dt.date(2024, 9, 9)


def by_key(df):
    return {(r.isin, r.report_date, r.account_code): r for r in df.collect()}


def plain_text(value):
    """12 significant digits of the exact value, half to even, written by hand."""
    exact = Context(prec=12, rounding=ROUND_HALF_EVEN).plus(Decimal(value))
    if not exact:
        return "0"
    digits = "".join(map(str, exact.as_tuple().digits)).rstrip("0")
    power = exact.adjusted()
    if -5 < power < 12:
        whole, _, rest = format(abs(exact), "f").partition(".")
        rest = rest.rstrip("0")
        return ("-" if exact < 0 else "") + f"{int(whole):,}" + (f".{rest}" if rest else "")
    return ("-" if exact < 0 else "") + digits[0] + (f".{digits[1:]}" if digits[1:] else "") + f"e{power:+03d}"


def test_number_text_rounds_the_exact_value(spark):
    rnd = random.Random(1)
    values = [0.0, -0.0, 0.0001, 0.00009999999999999, 1e12, 999999999999.5, 999999999998.5, 0.5, 2.5e-7, 1234.5, 100000000000.25, 1e300, -12.0]
    values += [rnd.choice([1, -1]) * rnd.random() * 10.0 ** rnd.randrange(-8, 16) for _ in range(300)]
    got = spark.createDataFrame([(values,)], "v array<double>").select(number_texts("v").alias("t")).first().t
    assert got == [plain_text(v) for v in values]
