"""Load tokenizer files. They are read on the driver and broadcast, so executors need no local copy."""

import os
from pathlib import Path

from pantrylake.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_BYTES = 64 * 2**20


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file of at most 64 MiB. Relative paths are resolved against $TOKENIZER_DIR, if set."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not file.is_file():
        raise InputError(
            f"{file} does not exist; give the vocabulary's full path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if file.stat().st_size > MAX_BYTES:
        raise InputError(f"{file} is too large to be a vocabulary")
    return file.read_text(encoding="utf-8")
