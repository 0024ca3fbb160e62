"""Locate and load tokenizer files for the `tokenizers` library."""

import os

from tokenizers import Tokenizer


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file in `directory`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the driver.
    """
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )


def without_truncation_or_padding(tokenizer: Tokenizer) -> Tokenizer:
    """Return a copy of `tokenizer` with truncation and padding disabled."""
    copy = Tokenizer.from_str(tokenizer.to_str())
    copy.no_truncation()
    copy.no_padding()
    return copy
