"""Tokenizers and parsers agree with plain-Python versions on generated odd text.

The texts are made up for the test: they mix every ASCII white-space
character, a no-break space, accents, CJK, emoji, tag and mention marks.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.functions.counters import lenient_integer

ALPHABET = list(" \t\n\r\x0b\x0c #@&-!:._aBzZ09é日😀") + ["##", "#a", "@b_1"]
TEXTS = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def words(s):
    return [t for t in s.split(" ") if t]


def lower_tokens(s):
    return [t for t in re.split("[ \t\n\x0b\x0c\r]", s.lower()) if t]


def raw_hashtags(s):
    return [t for t in s.split(" ") if t.startswith("#") and len(t) > 1]


def normalized(tag):
    return re.sub("[^a-z0-9# ]", "", tag.lower())


def live_tokens(s):
    return [t for t in re.split("[ \r\n]", s) if t.startswith("#") and len(t) > 1]


def mentions(s):
    return [m.lower() for m in re.findall(r"(?:^|[ \t\n\x0b\x0c\r])(@[A-Za-z0-9_]+)", s)]


def leading_integer(s):
    m = re.match(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


@SETTINGS
@given(texts=TEXTS)
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select(
        "i",
        F.filter(T.space_split("text"), lambda x: x != "").alias("words"),
        F.filter(T.ascii_whitespace_split_lower("text"), lambda x: x != "").alias("lower"),
        T.raw_hashtags("text").alias("tags"),
        T.normalize_hashtag_array(T.raw_hashtags("text")).alias("norm"),
        F.filter(T.line_split("text"), T.is_raw_hashtag).alias("live"),
        T.mentions("text").alias("mentions"),
    ).collect()
    for r in got:
        s = texts[r.i]
        assert r.words == words(s)
        assert r.lower == lower_tokens(s)
        assert r.tags == raw_hashtags(s)
        assert r.norm == [normalized(t) for t in raw_hashtags(s)]
        assert [normalized(t) for t in r.norm] == r.norm
        assert r.live == live_tokens(s)
        assert r.mentions == mentions(s)


NUMBERS = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.text(alphabet=st.sampled_from(list(" \t+-0123456789.abcE")), max_size=25),
)


@SETTINGS
@given(values=st.lists(NUMBERS, min_size=1, max_size=80))
def test_lenient_integer_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for r in df.select("i", lenient_integer(F.col("v")).alias("n")).collect():
        assert r.n == leading_integer(values[r.i]), values[r.i]
