"""Cell parsing and label stripping against Python on generated strings."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from monthgrid.functions import parse_cell, strip_unicode

WHITESPACE = ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", " ", "\x85", "\xa0", " ", " ",
              " ", " ", " ", " ", " ", "　"]
NOT_WHITESPACE = ["​", "﻿", "_", "-"]
PIECES = ["0", "1", "7", "12", ".", "e", "E", "+", "-", "inf", "INF", "Infinity", "nan", ",", "%", "x", "d",
          "١", "_"]
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)


def expected_value(raw):
    """The parsing rule, stated directly in Python."""
    if raw is None:
        return None
    s = raw.strip()
    if DECIMAL.fullmatch(s):
        return float(s)
    if INFINITY.fullmatch(s):
        return -math.inf if s.startswith("-") else math.inf
    return None


def test_generated_cells_parse_like_the_rule(spark):
    rnd = random.Random(5)
    cells = set()

    def pad() -> str:
        return "".join(rnd.choice(WHITESPACE + NOT_WHITESPACE[:1]) for _ in range(rnd.randint(0, 2)))

    for _ in range(3000):
        body = "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 4)))
        cells.add(pad() + body + pad())
    cells = sorted(cells) + [None]
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", parse_cell("raw").alias("v")).collect()}
    for c in cells:
        want = expected_value(c)
        assert got[c] == want or (want is not None and got[c] is not None and math.isclose(got[c], want)), repr(c)


def test_generated_labels_strip_like_python(spark):
    rnd = random.Random(9)
    labels = set()
    for _ in range(2000):
        core = rnd.choice(["Evasões", "a b", "", "x​y", "RMI - 2024"])
        left = "".join(rnd.choice(WHITESPACE + NOT_WHITESPACE) for _ in range(rnd.randint(0, 3)))
        right = "".join(rnd.choice(WHITESPACE + NOT_WHITESPACE) for _ in range(rnd.randint(0, 3)))
        labels.add(left + core + right)
    labels = sorted(labels)
    df = spark.createDataFrame([(s,) for s in labels], "label string")
    got = {r["label"]: r["c"] for r in df.select("label", strip_unicode(F.col("label")).alias("c")).collect()}
    for s in labels:
        assert got[s] == s.strip(), repr(s)
