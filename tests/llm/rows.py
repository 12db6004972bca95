"""Small tables for the corpus tests. All texts, urls and credentials in them are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

LINE = "Every page of this site ends with the same long line."
STORY = "the quick brown fox jumps over the lazy dog while seven wizards brew some jade ink for a letter"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """A ``documents`` table; sources alternate, and every fifth row has none."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, "en", None if i % 5 == 4 else f"src{i % 3}", None if text is None else len(text))
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and white texts, a long text, ties and repeated rows."""
    pairs: list[tuple[int | None, str | None]] = [
        (1, STORY),
        (2, STORY),
        (2, STORY),
        (3, None),
        (4, ""),
        (5, " \t\n "),
        (None, STORY),
        (None, None),
        (6, f"{LINE}\nÉté à la plage, naïve façade.\n{LINE}"),
        (7, f"{LINE}\nsomething else"),
        (8, f"  {LINE.upper()}\t\nmore words here"),
        (9, " ".join(f"word{i % 977}" for i in range(60_000))),
    ]
    return documents(spark, pairs)


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Further columns under names that the operators use themselves."""
    from pyspark.sql import functions as F

    names = ("fingerprint", "component", "size", "start", "slot", "line", "others", "length", "score", "range", "target")
    return docs.withColumns({name: F.lit("clash") for name in names})
