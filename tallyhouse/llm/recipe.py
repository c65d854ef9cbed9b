"""Training corpus settings, shared by the named queries and the pipeline."""

import os
from pathlib import Path

# Scores at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Near-duplicate detection: words per shingle and maximum Hamming distance between matching fingerprints.
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Minimum length, in bytes, of a repeated substring to remove.
REPEAT_BYTES = 100

# A document is contaminated if it shares this many consecutive words with a benchmark item.
BENCHMARK_WINDOW = 10

# Data mix: source weights (assigned round-robin), size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Tokenizer file name and end-of-document token id.
TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1

# URL rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Nearest-neighbour search: vectors whose id is divisible by QUERY_EVERY are queried for NEIGHBOURS results each.
QUERY_EVERY, NEIGHBOURS = 20, 20


def get_selection_settings() -> dict[str, object]:
    """Return the settings that control row selection. A run reuses stage checkpoints only if these match."""
    return {
        "toxicity": TOXICITY_THRESHOLD,
        "near_duplicates": (SHINGLE_WORDS, MAX_BIT_DISTANCE),
        "benchmark": BENCHMARK_WINDOW,
        "mix": (SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS),
    }


def get_tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return Path(folder) / TOKENIZER_NAME
