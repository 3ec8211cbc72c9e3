"""Documents made up for the tests, with nulls, repeats, ties, a very long text and clashing columns."""

WORDS = "the river rose by noon and old mill gate stood open while rain fell on Lower fields all night Über été".split()
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, rank string, score string"


def prose(i: int, n: int) -> str:
    return " ".join(WORDS[(i * 7 + j * j + j // 3) % len(WORDS)] + ("" if (i + j) % 5 else str(i)) for j in range(n))


def documents(spark, n: int = 60):
    texts = [prose(i, 5 + 3 * i) for i in range(n)]
    texts += [None, "", " \t\n ", texts[7], texts[7], "x" * 3000 + " y", prose(5, 6000), "a  b\n\n c \n\td   e'll 12.5% — ok"]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "c", "")[i % 5], None, "7", "no", "1") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[9], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
