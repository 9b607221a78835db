"""Quality scores, vector search, pseudonyms, page verdicts and the pipeline."""

from __future__ import annotations

import math
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from monthgrid.llm.personal_data import luhn, permuted, pseudonymised, replace_personal_data
from monthgrid.llm.quality import fit, score
from monthgrid.llm.queries import RULES, document_quality
from monthgrid.llm.url_reputation import domain_and_suffix, judge_pages
from monthgrid.llm.vector_search import search
from tests.llm.corpora import documents, numbered


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = document_quality(spark, sf001).collect()
    judged = [r.predicted == labels[r.doc_id] for r in found if r.held_out and r.doc_id in labels]
    assert sum(judged) / len(judged) > 0.9
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_of_odd_texts(spark):
    docs = documents(spark, numbered())
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (9, None), (None, 1), (0, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        found = docs.select(score(fit(docs, known), F.col("text")).alias("s")).collect()
        assert len(found) == docs.count() and all(0 <= r.s <= 1 for r in found)


def test_repeated_ids_count_once_for_quality(spark):
    rows = [(n, f"text number {n}") for n in range(4)] + [(0, f"other text {n}") for n in range(50)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(4)], "doc_id long, quality int")
    models = [fit(spark.createDataFrame(r, "doc_id long, text string"), labels) for r in (rows, rows[::-1])]
    assert [sorted(m.labels) for m in models] == [[0, 0, 1, 1]] * 2
    first, second = (np.sort(m.vectors @ m.vectors.T, axis=None) for m in models)
    assert np.allclose(first, second, atol=1e-3)


def test_search_equals_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = [(n, rnd.normal(0, 0.2, 40).tolist()) for n in range(600)] + [(n, [0.5] * 40) for n in range(600, 640)]
    odd = [(700, None), (701, [None] * 40), (702, [math.nan] * 40), (703, [math.inf] * 40), (704, [1.0] * 3), (750, [0.5] * 3)]
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in [*vectors, *odd[-2:]]}
    expected = set()
    for i, query in whole.items():
        if i % 50 == 0:
            others = sorted((-int(v @ query), j) for j, v in whole.items() if j != i and len(v) == len(query))[:5]
            expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(others)}
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in search(table, F.col("vec_id") % 50 == 0).collect()} == expected
    assert not search(table.where("false"), F.lit(True)).collect()


def test_permutation_is_one_to_one():
    for size in range(1, 70):
        assert sorted(permuted(n, size, b"k", "test") for n in range(size)) == list(range(size))


def test_pseudonyms_keep_the_format():
    # All personal data here is made up for the test.
    card = "411111111111111" + str(luhn("411111111111111"))
    text = f"Mail ann.lee7@mail.example.com, call +1 (555) 010-7788, card {card}, born 1980-02-29, at 10.20.30.40, id 123-45-6789."
    new, kinds = pseudonymised(text, b"key")
    assert kinds == ["email", "phone", "card", "date", "address", "social"]
    assert re.fullmatch(r"Mail [a-z]{3}\.[a-z]{3}\d@mail\.example\.com, call \+1 \(\d{3}\) \d{3}-\d{4}, card \d{16}, born \d{4}-\d\d-\d\d, at [\d.]+, id \d{3}-\d\d-\d{4}\.", new)
    digits = re.search(r"card (\d+)", new)[1]
    assert luhn(digits[:-1]) == int(digits[-1]) and digits != card
    assert pseudonymised(f"again {card}", b"key")[0] == f"again {digits}"
    assert pseudonymised(f"again {card}", b"other")[0] != f"again {digits}"


def test_what_fails_its_check_stays():
    text = "card 4111111111111112, date 2023-02-30, address 300.1.1.1, id 000-12-3456, plain 12345"
    assert pseudonymised(text, b"key") == (text, [])


def test_personal_data_beside_other_numbers():
    # All personal data here is made up for the test.
    values = {"card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005", "41111111 11111111"], "phone": ["+1 (826) 555-4081", "+44 20 7946 0958", "+420777123456"], "address": ["190.137.223.20"]}
    for kind, texts in values.items():
        for value in texts:
            alone, _ = pseudonymised(value, b"key")
            assert alone != value
            for form in ("{} 12/27", "order 12 {}", "{} 2024", "7 {} 123", "{}, 5"):
                assert pseudonymised(form.format(value), b"key") == (form.format(alone), [kind]), (form, value)
    both = [pseudonymised(v, b"key")[0] for v in ("+1 (826) 555-4081", "190.137.223.20", "4111111111111111")]
    assert pseudonymised("+1 (826) 555-4081 190.137.223.20 4111111111111111", b"key") == (" ".join(both), ["phone", "address", "card"])


def test_forms_of_dates_and_phone_numbers():
    # All personal data here is made up for the test.
    def new(text):
        return pseudonymised(text, b"key")[0]

    year, month, day = new("2020-03-25").split("-")
    assert (new("03/25/2020"), new("25.03.2020")) == (f"{month}/{day}/{year}", f"{day}.{month}.{year}") and int(day) > 12
    year, month, day = map(int, new("2020-05-03").split("-"))
    assert (new("3/5/2020"), new("03/05/2020")) == (f"{day}/{month}/{year}", f"{day:02d}/{month:02d}/{year}") and day <= 12
    digits = re.sub(r"\D", "", new("(415) 555-0123"))
    area, exchange, line = digits[:3], digits[3:6], digits[6:]
    for form in ("{}-{}-{}", "{}.{}.{}", "{} {} {}", "1-{}-{}-{}", "call {}-{}-{} 2024", "{}-{}-{}."):
        assert pseudonymised(form.format("415", "555", "0123"), b"key") == (form.format(area, exchange, line), ["phone"])
    for text in ("13/13/2020", "1.2.3.2020", "3/5/20201", "12-415-555-0123", "415-555-01234", "100 200 3000"):
        assert pseudonymised(text, b"key") == (text, [])


def test_long_names_and_runs():
    # All addresses here are made up for the test.
    name = "abcdefgh" * 10
    new = pseudonymised(f"{name}@x.example", b"key")[0].partition("@")[0]
    assert len(new) == 80 and sum(a == b for a, b in zip(name, new, strict=True)) < 20 and new[:8] != name[:8]
    began = time.process_time()
    for text in ("a" * 1_000_000 + " @", "1" * 1_000_000 + " @", "a" * 500_000 + "@x.example"):
        assert len(pseudonymised(text, b"key")[0]) == len(text)
    assert time.process_time() - began < 5


def test_keys_of_any_length(spark):
    docs = spark.createDataFrame([(1, "mail me.1@x.example")], "doc_id long, text string")
    found = {replace_personal_data(docs, key).first().text for key in (b"", b"k", b"k" * 100, b"k" * 101)}
    assert len(found) == 4


def test_pseudonyms_for_a_table(spark):
    found = replace_personal_data(documents(spark, [*numbered(), (1000, "mail me.1@x.example")]), b"k").collect()
    assert sum(r.text is None for r in found) == 2
    assert [r.kinds for r in found if r.doc_id == 1000] == [["email"]]


def test_page_verdicts(spark):
    urls = ["http://a.example.org/x", "http://EXAMPLE.org/es/1", "https://b.example.com/de/1?q", "//none", None, "x://bad.example.net/a#b", "x://good.example.net/", "x://new.example.net", "x://notcom/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rnd = random.Random(1)
    outcomes = [("bad.example.net", rnd.random() < 0.05) for _ in range(80)] + [(f"{h}.example.net", rnd.random() < 0.95) for h in ("good", "fine", "nice") for _ in range(80)]
    found = {r.page_id: r for r in judge_pages(pages, spark.createDataFrame(outcomes, "host string, good boolean"), RULES).collect()}
    assert [found[n].rule for n in range(9)] == ["org/", "example.org/es/", "com/de/", None, None, None, None, None, None]
    assert [found[n].verdict for n in range(9)] == ["allow", "block", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert (found[5].host, found[5].path, found[4].host) == ("bad.example.net", "/a", "")
    nothing = spark.createDataFrame([], "host string, good boolean")
    assert {r.verdict for r in judge_pages(pages, nothing).collect()} == {"allow"}


def test_hosts_of_unjudged_domains(spark):
    bad = [(f"www.b{n}.xyz", n == 0) for n in range(20) for _ in range(20)] + [("hot.co.uk", False)] * 3000
    good = [(f"www.g{n}.{suffix}", n > 0) for suffix in ("com", "co.uk") for n in range(20) for _ in range(20)]
    expected = {"new.xyz": "block", "a.new.com": "allow", "new.com:8080": "allow", "new.co.uk": "allow", "a.hot.co.uk": "block", "new.museum": "allow"}
    pages = spark.createDataFrame([(n, f"http://{host}/") for n, host in enumerate(expected)], "page_id long, url string")
    found = judge_pages(pages, spark.createDataFrame(bad + good, "host string, good boolean")).collect()
    assert {r.host: r.verdict for r in found} == expected
    assert all(r.bound is not None for r in found)


def test_registered_domains(spark):
    expected = {"a.b.example.com": ("example.com", "com"), "a.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.com.br:80": ("shop.com.br", "com.br"), "co.uk": ("co.uk", "uk"), "localhost": ("localhost", "localhost"), "": ("", ""), "10.1.2.3": ("10.1.2.3", "0.0.0.0")}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *domain_and_suffix(F.col("host"))).collect()} == expected
