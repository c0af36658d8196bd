"""Path resolution for public tokenizer vocabulary files."""

import os
from pathlib import Path

BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
