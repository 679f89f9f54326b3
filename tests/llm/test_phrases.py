"""Collocations against a brute-force count of small, made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitalspark.llm import phrases

MIN_COUNT = 4


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for language, text in rows:
        language = language or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for size in range(1, 5):
                counts.update((language, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    found = defaultdict(list)
    for (language, phrase), a in frequent.items():
        cuts = [(phrase[:k], phrase[k:]) for k in range(1, len(phrase))]
        score, _, l, r = min((2_000_000 * a // (counts[language, x] + counts[language, y]), k, counts[language, x], counts[language, y])
                             for k, (x, y) in enumerate(cuts))
        longer = [b for (other, p), b in frequent.items() if other == language and len(p) > len(phrase)
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if not any(100 * b >= 80 * a for b in longer):
            found[language].append((-score, -a, " ".join(phrase).encode(), l, r))
    return {(language, rank, phrase.decode(), -a, l, r, totals[language], -score)
            for language, best in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)}


def made_up_rows():
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "ÉTÉ", "the", "a\xa0b", "\x1c", "x", "Hall"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"])
                                                              for _ in range(draw.randrange(30)))) for _ in range(150)]
    return rows + [("en", None), ("fr", ""), ("en", " \t."), ("en", "new york city hall " * 40)] + [("de", "gut und schlecht")] * 9


@pytest.mark.parametrize("share, bits, top", [(0.1, 26, 2000), (0.5, 6, 5), (1.0, 26, 3), (0.0, 12, 2000)])
def test_collocations_equal_a_plain_count(spark, share, bits, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(3)
    frequent = phrases.frequent_phrases(docs, MIN_COUNT, sample_share=share, bits=bits)
    got = [tuple(row) for row in phrases.collocations(frequent, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_collocations(rows, MIN_COUNT, top)


def test_no_documents_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(phrases.frequent_phrases(docs)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**17 + 1
    frequent = spark.createDataFrame([("en", None, 10**18), ("en", "a", a), ("en", "b", a + 1), ("en", "a b", a)],
                                     "lang string, phrase string, n long")
    assert phrases.collocations(frequent).select("score").first()[0] == 2_000_000 * a // (2 * a + 1)


def test_the_stored_documents(spark, mid_dir):
    got = phrases.phrases(spark, mid_dir)
    rows = spark.read.parquet(f"{mid_dir}/documents.parquet").select("lang", "text").collect()
    assert {tuple(row) for row in got.collect()} == plain_collocations([tuple(row) for row in rows], 30, 2000)
    assert got.where(F.col("rank") < 1).count() == 0
