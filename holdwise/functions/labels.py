"""Display helpers: chart label shortening, layout labels, totals and number text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.text import _col
from holdwise.schema import LAYOUT_LABELS, UNKNOWN_LAYOUT_LABEL

LABEL_MAX = 48
LABEL_KEEP = 45
ELLIPSIS = "…"


def shorten_label(c: Column | str) -> Column:
    """Names over 48 code points become their first 45 and an ellipsis."""
    v = _col(c)
    return F.when(F.char_length(v) > LABEL_MAX,
                  F.concat(F.substring(v, 1, LABEL_KEEP), F.lit(ELLIPSIS))).otherwise(v)


def layout_label(c: Column | str) -> Column:
    """Custodian label of a detected layout."""
    mapping = F.create_map(*[F.lit(x) for kv in LAYOUT_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit(UNKNOWN_LAYOUT_LABEL))


def total_text(c: Column | str, decimals: int) -> Column:
    """'總計 ' and the number with thousands separators, rounded half away from zero."""
    v = F.round(_col(c), decimals)
    return F.concat(F.lit("總計 "), F.format_number(v, decimals))


@F.pandas_udf(T.ArrayType(T.StringType()))
def number_texts(values: pd.Series) -> pd.Series:
    """Numbers as users read them: 12 significant digits and commas between thousands.

    Rounding looks at the exact value of the double, half to even. Sizes below 0.0001 or from
    1e12 on are in scientific form, and zero has no sign. Spark's own formats round the
    shortest decimal text instead, hence this function; an array takes one call.
    """
    return values.map(lambda numbers: [format(n or 0.0, ",.12g") for n in numbers])
