"""The price rule against a plain Python statement of it, on generated texts."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.prices import parse_price

RULE = re.compile(r"[0-9]+(\.[0-9]{1,2})?")


def expected(text):
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    if not RULE.fullmatch(core) or len(core.split(".")[0]) > 16:
        return None
    return Decimal(core).quantize(Decimal("0.01"))


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[0-9]{1,6}(\.[0-9]{0,3})?[ \t]{0,2}\Z"),
    st.sampled_from(["", "  ", "N/A", "n/a", "TBD", "$89.99", "1,299.00", "1e3", "12.5.0", "-5", "+5", "٣", "5.", ".5"]),
    st.text(alphabet="0123456789.,$ eE-", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_price_rule_matches_plain_statement(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, price string")
    got = {r.i: r.p for r in df.select("i", parse_price("price").alias("p")).collect()}
    assert got == {i: expected(v) for i, v in enumerate(values)}
