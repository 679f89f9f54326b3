"""Language identification by compression.

Each language has a dictionary of raw text.  A text is encoded with every
dictionary, and the language whose dictionary makes it smallest is chosen.
Case is ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from vitalspark.llm.texts import map_texts
from vitalspark.sources.tables import read_table

UNKNOWN = "und"

# A dictionary holds this many bytes of text at most, in equal shares from this
# many documents of its language.
DICTIONARY_BYTES = 1 << 17
DICTIONARY_DOCUMENTS = 128

# Texts are encoded in blocks, so that a dictionary counts in long ones too.
BLOCK_BYTES = 1 << 13
LEVEL = 3

# Between the two best languages, a lead below this share of the size is narrow.
NARROW = 0.01


def learn_dictionaries(examples: DataFrame) -> dict[str, bytes]:
    """Raw text per value of ``lang``, from rows with ``doc_id``, ``text`` and
    ``lang``.

    A seeded hash of ``doc_id`` picks up to DICTIONARY_DOCUMENTS documents per
    language; the driver receives no more than DICTIONARY_BYTES of each.
    Rows without a language or text are ignored.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id")
    share = DICTIONARY_BYTES // DICTIONARY_DOCUMENTS
    picked = (examples.where("lang is not null and length(text) > 0")
              .select("lang", "doc_id", F.substring("text", 1, share).alias("text"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= DICTIONARY_DOCUMENTS))
    texts: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "place").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts).lower().encode()[:DICTIONARY_BYTES] for lang, parts in texts.items()}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                                    write_dict_id=False)))
    return made


def identify(text: str | None, models: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """The language of a whole text, a score from 0 to 1 that grows with its
    lead over the second language, and whether the lead is clear."""
    if not text or not models or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    data = text.lower().encode()
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(model.compress(block)) for block in blocks), lang) for lang, model in models)
    best, lang = sizes[0]
    second = sizes[1][0] if len(sizes) > 1 else best + len(data)
    return lang, 1 - math.exp((best - second) / 8), second - best > NARROW * best


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``clear`` of every document.

    ``clear`` is false where the margin is too narrow to trust; such texts are
    to be rejected by filters on language.  Null texts and texts without a
    letter are ``und`` with score 0; ties go to the first language by name.
    """
    models = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))
    return map_texts(docs, lambda texts: list(zip(*(identify(text, compressors(models.value)) for text in texts)))
                     or [[], [], []],
                     [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                      StructField("clear", BooleanType())])


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by
    their id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "clear")
