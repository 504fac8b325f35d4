import pytest

# Documents with everything that real tables hold: nulls, blanks, repeated rows, ties, a very long text, a very long run of blanks,
# written-out special tokens, clashing column names.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, _doc int"


@pytest.fixture()
def odd_docs(spark):
    line = "the quick brown fox jumps over the lazy dog near the quiet river bank today"
    texts = [line, line, line.upper(), "", None, "  \n\t ", "a b c", "A b  c", "*** !!! 123", line + " again", "x" * 300_000, (line + "\n") * 3000, "déjà vu à Ça", " " * 1_100_000 + "a<|endoftext|>", "one  <|endoftext|> two<|endoftext|>"]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else "host", None, "s", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], rows[4]], SCHEMA)
