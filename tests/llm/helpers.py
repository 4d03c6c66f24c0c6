"""Small tables for the tests of the training-text operators."""

LONG = "word " * 30_000

#: Odd texts, made up for the tests: null, blank, repeated, very long, accented.
ODD = [None, "", " \n\t", "a", "A", "ÉA éa", LONG, "the cat sat on the mat by the door", "the cat sat on the mat by the door"]

CLASHING = "doc_id long, text string, id string, count int, digest string, component string, word string"


def documents(spark, texts):
    """Documents with these texts and further columns whose names operators use inside."""
    return spark.createDataFrame([(n, text, "x", 1, "y", "z", "w") for n, text in enumerate(texts)], CLASHING)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
