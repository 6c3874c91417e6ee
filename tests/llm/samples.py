"""Odd documents made up for the tests: nulls, empty and very long texts, repeated rows, clashing columns."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, n_words string"


def odd_documents():
    texts = [None, "", " \n\t ", "one", "word " * 100_000, "w" * 200_000, "ein Satz.\nein Satz.\nein Satz.", "é\x00\x1c a b | # <x>",
             "plain words that say a little more than nothing " * 12]
    rows = [(i, t, None if i % 2 else "en", None if i == 3 else f"s{i % 3}", None, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[8], rows[8], (None, texts[8], None, None, None, None, None, None), (None,) * 8]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
