"""Locate and read tokenizer vocabulary files."""

import os

from chesslake.sources.files import read_bytes


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{directory}/{name}"


def read_tokenizer(path: str) -> bytes:
    """Read a vocabulary file. The bytes are shipped to tasks, so executors need no access to it."""
    return b"".join(read_bytes(path if ":" in path else os.path.abspath(path)))
