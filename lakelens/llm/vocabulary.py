"""Locate and read tokenizer files."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 128 * 1024 * 1024


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_vocabulary(path: Path | str) -> bytes:
    """Read a local tokenizer file. Callers broadcast the content, so executors do not need their own copy."""
    if (size := os.path.getsize(path)) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; at most {MAX_VOCABULARY_BYTES} are broadcast"
        )
    return Path(path).read_bytes()
