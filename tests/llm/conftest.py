import pytest

LONG = "the apache license and some other words, again " * 20_000

# Made-up texts with the oddities that crawled documents have.
ODD_TEXTS = [None, "", " \n\t ", "!!! ???", "One", "Mit License", "mit license MIT LICENSE.", "É è ünï 123 ßa\x00b",
             "it's 'tis we'll don't x's <|endoftext|> a b c é \x1c\x85 日本語 ½ 10²", LONG, "One", "One"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with repeated rows, and columns named like the operators' own."""
    rows = [(i % 10, t, "x", 1, 2.0, "y") for i, t in enumerate(ODD_TEXTS)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, found string, shard int, score double, lang string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
