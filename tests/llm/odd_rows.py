"""Rows made up for the tests: nulls, empty and long texts, repeated rows and clashing columns."""

LONG = "\n".join(f"line {i} tells of harbour number {i * 7919} and its ships" for i in range(3000))
DOCUMENTS = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today."),
             (2, None), (3, ""), (4, "  \n\t "), (5, LONG), (5, LONG), (None, "A text without an id."),
             (6, "ééé ßß 漢字 <|endoftext|> !!"), (7, "aaaa" * 200)]
CLASHING = ["n_words", "set", "spans", "length", "row", "bands", "block", "data"]


def odd_documents(spark):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    return docs.selectExpr("*", *(f"'x' AS `{c}`" for c in CLASHING))


def no_documents(spark):
    return odd_documents(spark).limit(0)
