"""The stop-word lists equal their construction from Spark's English list."""

from __future__ import annotations

from trendlens.functions.stopwords import BASE_STOP_WORDS, DEFAULT_STOP_WORDS, REPORT_EXTRA_STOP_WORDS
from trendlens.operators import tokens

# Words of Spark's English list that the base list leaves out.
LEFT_OUT = (
    "aren't can can't cannot couldn't didn't doesn't don don't hadn't hasn't haven't isn't just mustn't "
    "no not now off s shan't shouldn't t wasn't weren't will won't wouldn't"
).split()


def test_lists_have_the_documented_sizes():
    assert len(DEFAULT_STOP_WORDS) == len(set(DEFAULT_STOP_WORDS)) == 205
    assert len(BASE_STOP_WORDS) == 184
    assert len(REPORT_EXTRA_STOP_WORDS) == 21
    assert set(REPORT_EXTRA_STOP_WORDS) <= set(DEFAULT_STOP_WORDS)


def test_base_list_derives_from_the_spark_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    english = StopWordsRemover.loadDefaultStopWords("english")
    kept = [w for w in english if w not in set(LEFT_OUT)]
    twins = [w.replace("'", "’") for w in kept if "'" in w and w not in ("it's", "why's")]
    assert set(kept) | set(twins) == set(BASE_STOP_WORDS)
    assert set(BASE_STOP_WORDS) | set(REPORT_EXTRA_STOP_WORDS) == set(DEFAULT_STOP_WORDS)


def test_base_list_keeps_the_report_additions(spark):
    # Made-up tokens: report additions, a base stop word and a curly contraction.
    df = spark.createDataFrame([(t,) for t in ["can", "not", "great", "the", "don’t", "cat"]], "token string")
    with_default = {r.token for r in tokens.remove_stop_words(df).collect()}
    with_base = {r.token for r in tokens.remove_stop_words(df, BASE_STOP_WORDS).collect()}
    assert with_default == {"cat"}
    assert with_base == {"can", "not", "great", "don’t", "cat"}
