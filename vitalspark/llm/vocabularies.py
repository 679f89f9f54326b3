"""Tokenizer vocabularies: where they lie and how tasks get them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The text of a vocabulary file, sent to every executor once.  Such files
    hold a fixed number of tokens, a few MB, whatever the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
