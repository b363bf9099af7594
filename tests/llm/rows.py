"""Small tables with odd rows, made up for the tests of the training-data operators."""

LONG_WORDS = " ".join(f"w{i % 997}" for i in range(30_000))


def documents(spark, texts, first_id=0):
    """Documents with an extra column whose name clashes with those of results."""
    rows = [(first_id + i, text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def odd_documents(spark):
    """Null, empty, blank, very long, repeated and non-Latin texts, and a row that is there twice."""
    texts = [None, "", "  \n\t ", LONG_WORDS, "x" * 70_000, "same text here", "same text here", "日本語 текст é", "12 34"]
    found = documents(spark, texts)
    return found.union(found.where("doc_id = 5"))
