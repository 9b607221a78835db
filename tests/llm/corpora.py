"""Small invented corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "der the of and in Haus maison éclair, river. token 42 tree, sky. light stone! x-ray  don't".split(" ")


def texts(n: int = 60, seed: int = 7) -> list[str]:
    """Random prose with copies, near copies and odd cases."""
    rnd = random.Random(seed)
    plain = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 80))) for _ in range(n)]
    copies = [plain[0], plain[0].replace(" ", "\n"), plain[1], f"{plain[2]} end", plain[3].upper()]
    odd = ["", " ", "\t\n", "a", "a" * 5000, "é" * 300, "中文 テスト", "x <|endoftext|> y", " no-break　wide\x1cunit", "tail  \n "]
    return plain + copies + odd + [" ".join(rnd.choices(WORDS, k=9000))]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table with columns named like those the operations use inside."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clashing = {"content": F.lit("c"), "text_key": F.lit(1), "kept": F.lit(True), "document": F.lit(2), "secrets": F.lit("s"), "score": F.lit(0.5)}
    return docs.withColumns({"lang": F.lit("en"), "source": F.concat(F.lit("src"), F.col("doc_id") % 5), "n_chars": F.length("text").cast("long")} | clashing)


def numbered() -> list[tuple[int | None, str | None]]:
    """The texts with ids, null ids and texts, and repeated rows."""
    rows: list[tuple[int | None, str | None]] = [(n * 3, text) for n, text in enumerate(texts())]
    return [*rows, rows[0], rows[5], (7, None), (None, None), (None, rows[4][1]), (9, rows[9][1]), (9, "another text")]
