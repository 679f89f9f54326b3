"""Operators on single texts and on small tables with odd rows."""

import collections
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalspark.llm import (byte_bpe, exact_copies, language, near_copies, packing, personal_data, quality,
                            shuffled_shards, token_files, toxicity, vocabularies, word_pieces)

WORDS = vocabularies.vocabulary_path("word_bpe_49k.json")
BYTES = vocabularies.vocabulary_path("byte_bpe_50k.tiktoken")

# Made-up texts: null, empty, white space alone, repeats, wide spaces, special-token names, a long word.
ODD = [None, "", " \n\t ", "one two three four five six", "One  two three\nfour five six", "one two three four five six",
       "a  b  c 　", "<|endoftext|> <|ENDOFTEXT|> Don't", "ab" * 40_000, "É é. 日本語 Σας 'll x's  ",
       "word " * 300, "mail a.b@c.example.org, +1 (555) 010-0200 or 10.0.0.255"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en", 1.0) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def random_texts(letters: str, count: int, longest: int) -> list[str]:
    draw = random.Random(11)
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(longest))) for _ in range(count)]


def test_byte_bpe_equals_tiktoken_and_decodes():
    coder = byte_bpe.coder(open(BYTES, encoding="utf-8").read())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ids, special_tokens={})
    texts = [t or "" for t in ODD] + random_texts("the andi \n's1.é ", 2000, 60) + random_texts("abcdeht", 3, 9000)
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_very_long_words_take_time_in_proportion():
    coder = byte_bpe.coder(open(BYTES, encoding="utf-8").read())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ids, special_tokens={})
    # Made-up words: a repeated word, and two whose letters are swapped in an order that sums of powers cannot tell apart.
    order = "".join("ab"[i.bit_count() & 1] for i in range(1024))
    texts = ["soft" * 20_000, order, order.translate(str.maketrans("ab", "ba"))]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [plain.encode_ordinary(t) for t in texts]

    def seconds(word: bytes) -> float:
        begin = time.process_time()
        coder.merge([word])
        return time.process_time() - begin
    assert min(seconds(b"soft" * 80_000) for _ in range(3)) < 10 * min(seconds(b"soft" * 20_000) for _ in range(3))


def test_word_pieces_equal_the_library():
    library = Tokenizer.from_file(WORDS)
    texts = [t or "" for t in ODD] + random_texts("the And'sI \n1.,É|<", 1000, 60)
    for text, ids in zip(texts, word_pieces.WordPieces(open(WORDS, encoding="utf-8").read()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_base_kinds_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15}[kind]
    for text in random_texts("a@.b1+2 -(9.3", 5000, 90) + [t or "" for t in ODD]:
        wanted = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        found = [span for span in personal_data.find(text) if span[0] in patterns]
        assert found == sorted(wanted, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_whole_identifiers_are_masked():
    # Made-up identifiers and secrets; the account numbers are published examples.
    for cue, item in [("IBAN ", "DE89 3704 0044 0532 0130 00"), ("iban: ", "GB82 WEST 1234 5698 7654 32"),
                      ("Account No. ", "AT61 1904 3002 3457 3201"), ("Iban ", "DE89370400440532013000"),
                      ("token = ", "a1" * 500), ("secret: ", "x" * 90 + "7"), ("API key: ", "sk_live_" + "4eC39HqL" * 3),
                      ("Token ", "ghp_" + "Ab3" * 12), ("User ID ", "jd-20417"), ("Customer ID: ", "C0042917"),
                      ("\u0130 PassWord=", "abcd1234"), ("", "AKIA" + "Q7" * 8)]:
        assert personal_data.mask(f"{cue}{item} and more") == f"{cue}[account] and more"
    for text in ["IBAN DE88 3704 0044 0532 0130 00", "akia" + "q7" * 8, "token " + "-tokenA" * 100_000]:
        assert personal_data.mask(text) == text


def test_personal_data_counts_agree_with_spans(spark, mid_dir):
    rows = personal_data.personal_data(spark, mid_dir).collect()
    for kind in personal_data.BASE_KINDS:
        assert all(r[f"n_{kind}"] == len(re.findall(rf"\b{kind}:", r.spans)) for r in rows)
    assert sum(r.n_email for r in rows) > 0


def test_masking_keeps_other_columns(odd):
    rows = {r.doc_id: r for r in personal_data.mask_personal_data(odd).collect()}
    assert rows[0].text is None and rows[3].text == ODD[3] and rows[3].score == 1.0
    assert rows[11].text == "mail [email], [phone] or [ip]"


def test_exact_copies_with_tiny_pages(odd):
    rows = {r.doc_id: r for r in exact_copies.find_exact_copies(odd, page_rows=1).collect()}
    groups = collections.defaultdict(list)
    for i, text in enumerate(ODD):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    for members in groups.values():
        stays = min(members, key=lambda i: (-len(ODD[i] or ""), i))
        assert all(rows[i].keep_id == stays and rows[i].group_size == len(members) for i in members)
    assert len(rows) == len(ODD) and sum(r.kept for r in rows.values()) == len(groups)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = list(ODD)
    for _ in range(12):  # made-up families of edited copies around the threshold
        base = [str(draw.randrange(500)) for _ in range(draw.randrange(6, 90))]
        for _ in range(draw.randrange(2, 25)):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = str(draw.randrange(500))
            texts.append(" ".join(copy))
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_copies.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_compare_each_set_once(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "MARKS", 1 << 15)
    first = near_copies.mark_of(F.lit(0).cast("long"))
    alike = [r.id for r in spark.range(1 << 19).where(near_copies.mark_of("id") == first).collect()]
    words = [f"w{i}" for i in range(40)]  # made-up text, copied exactly and with one word more
    rows = [(i, " ".join(words)) for i in alike] + [(1 << 20, " ".join([*words, "end"]))]
    links, connect = [], near_copies.connected_components
    monkeypatch.setattr(near_copies, "connected_components", lambda x: links.extend(x.collect()) or connect(x))
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near_copies.find_near_copies(docs).collect()} == {0}
    assert len(alike) > 5 and len(links) == 1


def test_token_files_round_trip_and_single_reads(spark, odd, tmp_path):
    files = token_files.write_token_files(odd, str(tmp_path / "tokens"), WORDS)
    library, place = Tokenizer.from_file(WORDS), 0
    for row in sorted(token_files.read_token_files(files).collect()):
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (place, ids)
        place += len(ids)
    path = files.where("n_documents > 0").first().file
    with fs.LocalFileSystem().open_input_file(path) as source:
        first = next(token_files.read_token_file(source))
        assert [d for d, _, _ in token_files.read_token_file(source, {first[0]})] == [first[0]]
    damaged = bytearray(open(path, "rb").read())
    damaged[-12] ^= 255  # the last checksum
    with pa.BufferReader(bytes(damaged)) as source, pytest.raises(ValueError, match="damaged"):
        list(token_files.read_token_file(source))


def test_pieces_fill_every_sequence(odd):
    rows = packing.pack_documents(odd, WORDS, sequence_tokens=64).collect()
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.ids))
    for number, pieces in sequences.items():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist()
        assert ends[-1] == 64 or number == max(sequences)
    library = Tokenizer.from_file(WORDS)
    for i, text in enumerate(ODD):
        ids = np.frombuffer(b"".join(content for _, content in sorted(documents[i])), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_shards_are_even_and_gapless(odd, tmp_path):
    rows = shuffled_shards.write_shards(odd, str(tmp_path / "shards"), shards=5).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(ODD))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(ODD) // 5, len(ODD) // 5 + 1} and len(slots) == 5


def test_quality_measures(spark):
    words = [f"w{i}" for i in range(20)]
    # Made-up texts: repeated windows, repeated lines and symbols.
    texts = [" ".join(words + words[:6]), "a b\n\na b\n \n \nc #|", None, " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, np.zeros(quality.BUCKETS)).collect()}
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].base_failed) == (26, 12, True)
    assert (rows[1].n_dup_lines, rows[1].n_symbols, rows[1].word_chars) == (1, 2, 7)
    assert rows[2].n_words == 0 and not rows[2].kept and rows[3].kept


def test_all_good_documents_are_trusted(spark, tmp_path, monkeypatch):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'abcd' as text")  # two n-grams each
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 6 > 0) as quality").write.parquet(str(tmp_path / "labels.parquet"))
    counts, ratios = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda *both: counts.extend(x.sum() for x in both) or ratios(*both))
    quality.quality(spark, str(tmp_path))
    assert counts == [50_000, 60_000]


def test_held_out_accuracy(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = toxicity.toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.9
    found = language.language(spark, mid_dir).where("held_out").join(documents, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.85
    kept = quality.quality(spark, mid_dir).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in kept]) > 0.95


def test_odd_and_empty_tables(odd, empty, tmp_path):
    dictionaries = language.learn_dictionaries(odd)
    assert language.learn_dictionaries(empty) == {}
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, dictionaries).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[3] == "en"
    assert toxicity.learn_toxicity(odd, odd.selectExpr("doc_id", "0 as toxic")) is None
    for result in (personal_data.find_personal_data(empty), byte_bpe.encode_documents(empty, BYTES),
                   toxicity.score_toxicity(empty, None), language.identify_languages(empty, dictionaries),
                   quality.judge_quality(empty, quality.log_ratios(*[quality.count_ngrams(empty)] * 2)),
                   exact_copies.find_exact_copies(empty), near_copies.find_near_copies(empty),
                   packing.pack_documents(empty, WORDS), shuffled_shards.write_shards(empty, str(tmp_path / "none")),
                   token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "no"), WORDS))):
        assert result.count() == 0
