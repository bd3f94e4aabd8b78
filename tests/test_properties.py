"""Property tests over generated values."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F


DAYS = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 4, 30))


# Unicode White_Space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=WHITE_SPACE + "\u7532\u4e59 ab\u2103-1\u200b", max_size=12), min_size=1, max_size=100))
def test_strip_text_matches_unicode_white_space(spark, values):
    from wxforge.functions import strip_text
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_text(F.col("v"))).collect()]
    assert got == [v.strip(WHITE_SPACE) for v in values]
