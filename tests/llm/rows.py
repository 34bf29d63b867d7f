"""Small document tables for the tests."""

from pyspark.sql import SparkSession

#: Made-up texts with the cases that jobs must survive: null, empty, blank, repeated, accented and long ones.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "Two words.", "Hello  wörld's <|endoftext|>it's 123 İ x",
             "a\x1cb \x85  c ΑΣ 漢字 é \x00", "a  b   c \n d\n e \n\n  f  ", "tail \n", "aaaaaaaaaa aaa aaaa",
             "I'll they'D <|startoftext|>", "the cat sat on the mat\n" * 40, "word " * 5000, "x" * 3000]


def documents(spark: SparkSession, texts: list, first_id: int = 0):
    """A documents table of the given texts, with columns that jobs must leave alone or ignore."""
    rows = [(first_id + i, t, "en", "src", None, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "shard int, rank string").repartition(3)
