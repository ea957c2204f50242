"""The strict field parsers agree with a plain-Python reading of the rules on random text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cabstat.functions.parse import cleaned, parse_clean
from tests.test_ingest import _parse

# Characters that make near-miss numbers and timestamps: digits (also full-width),
# signs, separators, spaces, line ends, letters and a currency sign.
ALPHABET = "0123456789０１-+.,: $eTx\r\n"
pieces = st.one_of(
    st.text(alphabet=ALPHABET, max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.3f}"),
    st.datetimes().map(lambda d: d.isoformat(sep=" ")),
    st.tuples(
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61),
    ).map(lambda t: "%04d-%02d-%02d %02d:%02d:%02d" % t),
)
fields = st.lists(
    st.tuples(st.sampled_from(["", " ", "  "]), st.one_of(st.none(), pieces), st.sampled_from(["", " ", "\r", "\n"])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(fields)
def test_parsers_match_rules(spark, values):
    texts = [None if v is None else f"{a}{v}{b}" for a, v, b in values]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    kinds = ["int", "bigint", "double", "timestamp_ntz"]
    cols = []
    for kind in kinds:
        parsed = parse_clean(cleaned(df["raw"]), kind)
        bad = cleaned(df["raw"]).isNotNull() & parsed.isNull()
        cols += [parsed.alias(f"v_{kind}"), bad.alias(f"bad_{kind}")]
    rows = df.select("raw", *cols).collect()
    for row in rows:
        for kind in kinds:
            ok, value = _parse(row.raw, kind)
            assert row[f"bad_{kind}"] == (not ok), (row.raw, kind)
            if ok:
                assert row[f"v_{kind}"] == value, (row.raw, kind)
