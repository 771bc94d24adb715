"""Hard negatives, secrets and periodic runs against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from quizlake.llm import periodic_runs, secret_scan


def mined_by_brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [(i, label, np.floor(256 * np.array(vector, float)).astype(int)) for i, vector, label, _ in rows
            if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector)]
    found = []
    for own, name, anchor in rows:
        if own % 50:
            continue
        scored = sorted((-int(anchor[: len(v)] @ v[: len(anchor)]), i, label) for i, label, v in rows if i != own)
        for positive, i, _ in [x for x in scored if x[2] == name][:5]:
            fits = [x for x in scored if x[2] != name and 50 * -positive <= 100 * -x[0] <= 95 * -positive][:3]
            found += [(own, i, rank, x[1], -positive, -x[0]) for rank, x in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rnd.normal(size=12)).tolist(), int(rnd.integers(4)), "kept") for i in range(400)]
    rows += [(i, rows[50][1], i % 3, "a vector that many share") for i in range(400, 520)]
    return [*rows, (600, None, 1, ""), (601, [1.0] * 12, None, ""), (602, [1.0, None], 1, ""), (603, [float("nan")] * 12, 1, ""),
            (604, [float("inf")] * 12, 1, ""), (650, [], 1, ""), (651, [3.0], 2, "short"), (None, [1.0] * 12, 1, "")]


# --- secrets: all made up for these tests ---------------------------------------------------

LITERAL = {"assign": secret_scan.KINDS["assign"], "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}


def drawn(rnd: random.Random, letters: str, size: int) -> str:
    return "".join(rnd.choice(letters) for _ in range(size))


def test_known_secrets_equal_matches_one_by_one(spark):
    rnd = random.Random(3)
    part = lambda: rnd.choice([
        drawn(rnd, "0123456789abcdef", rnd.randint(10, 20)), "token=", "Api_Key: ", "𝒳é\n", "AKIA" + drawn(rnd, string.ascii_uppercase, rnd.choice([5, 14])),
        drawn(rnd, string.ascii_letters + string.digits, rnd.choice([5, 24, 40]))])
    texts = [None, "", "token=secret: abcdefghijklmnop", "PASSWORD : x1234567890==", "é token=abc token='ABCDEFGHIJKLMNO' x",
             *[" ".join(part() for _ in range(size)) for size in [3] * 20 + [40] * 10 + [3000]]]
    table = spark.createDataFrame([(i, text, "given") for i, text in enumerate(texts + texts[:3])], "doc_id long, text string, kind string")
    for row in secret_scan.find_secrets(table).collect():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(LITERAL.items())
                 for m in re.finditer(pattern, row.text or "", re.ASCII) if len(m.group(group)) >= least]
        assert [tuple(x) for x in row.secrets if x.kind != "random"] == [(kind, start, end) for start, _, kind, end in sorted(spans)]
        assert row.kind == "given"


def test_the_battery_tells_random_strings_from_words(spark):
    rnd = random.Random(4)
    keys = [f"see {drawn(rnd, letters, size)}, please" for letters, size in (
        (string.ascii_letters + string.digits, 32), ("0123456789ABCDEF", 32), (string.ascii_letters + string.digits + "+/", 44)) for _ in range(60)]
    syllables = "con ter ma ple ver ein ung sta ment ity pro ga lo".split()
    words = ["".join(rnd.choice(syllables) for _ in range(9)) + str(rnd.randint(1, 2030)) for _ in range(180)] + [
        "2021-03-04-annual-report-summary", "1" * 40, "A1" * 20, "path/to/some/file2/index_html"]
    count = lambda texts: secret_scan.find_secrets(spark.createDataFrame([(x,) for x in texts], "text string")).where(
        "exists(secrets, x -> x.kind = 'random')").count()
    assert count(keys) >= 0.95 * len(keys)
    assert count(words) <= 0.02 * len(words)


def test_an_empty_table_has_no_secrets(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# --- periodic runs ----------------------------------------------------------------------------


def runs_by_brute_force(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_a_scan_of_all_periods(spark):
    rnd, texts = random.Random(8), [None, "", " \n ", "one", "x " * 12, "x " * 11, "ab " * 5000, "Ab ab " * 9]
    for _ in range(250):
        words = [f"w{rnd.randrange(rnd.choice([1, 2, 3, 50]))}" for _ in range(rnd.choice([5, 13, 40, 200]))]
        for _ in range(rnd.choice([0, 1, 3])):
            start, period = rnd.randrange(len(words)), rnd.randint(1, 20)
            for i in range(start + period, min(len(words), start + rnd.randint(1, 5) * period + 3)):
                words[i] = words[i - period]
        texts.append("".join(word + rnd.choice([" ", "\t\n"]) for word in words) + rnd.choice(["", "é"]))
    texts += texts[:12]
    table = spark.createDataFrame([(i, text, 3) for i, text in enumerate(texts)], "doc_id long, text string, runs int")
    for row in periodic_runs.find_periodic_runs(table).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = runs_by_brute_force(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_run_digests_name_the_longest_run(spark):
    table = spark.createDataFrame([(1, "a b " * 10 + "c " * 20), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in periodic_runs.run_digests(periodic_runs.find_periodic_runs(table)).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 20, 2, 10_000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
