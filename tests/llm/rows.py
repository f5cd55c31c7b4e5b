"""Small invented document tables with odd rows, shared by the tests."""

ODD = [
    (1, "plain words of a small text", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, "plain words\tof a  small text", "en", "b"),
    (5, " \n\t ", "de", None),
    (5, " \n\t ", "de", None),
    (6, "é́ß 😀   plain words", "fr", "b"),
    (7, "long " * 30_000, "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows=None, partitions=3):
    """A table with an extra column whose name and content could clash with an operator's own."""
    frame = spark.createDataFrame(ODD if rows is None else rows, SCHEMA).repartition(partitions)
    return frame.selectExpr("*", "'other' AS kept", "0 AS start", "'x' AS id", "1 AS n")
