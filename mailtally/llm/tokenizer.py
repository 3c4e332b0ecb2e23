"""Broadcast a tokenizer and load it on Spark workers."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from mailtally.llm.kernels.pretokens import CachedEncoder, Encoding, Vocabulary


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def broadcast_tokenizer(spark: SparkSession, *paths: str) -> Broadcast:
    """Broadcast the contents of tokenizer files, which only need to exist on the driver."""
    contents = [Path(path).read_bytes() for path in paths]
    return spark.sparkContext.broadcast(
        {"contents": contents, "key": secrets.randbits(64)}
    )


def get_worker_encoder(
    tokenizer: Broadcast, factory: Callable[..., Encoding] = Vocabulary
) -> CachedEncoder:
    """Return this worker's encoder, stored in the broadcast value to reuse its cache across tasks."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = CachedEncoder(factory(*state["contents"]), key=state["key"])
    return state["encoder"]
