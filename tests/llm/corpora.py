"""Synthetic test documents and plain Python reference implementations."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Nulls in each column, blank and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "a"),
    (902, " \t\n\r ", "en", None),
    (903, "Wörd Émile 😀 ǅ", None, "a"),
    (904, " ".join(f"long{i % 7919}x{i % 13}" for i in range(30_000)), "en", "b"),
    (905, "the same row twice over and over again", "en", "b"),
    (905, "the same row twice over and over again", "en", "b"),
    (906, "one id with a first text", "en", "b"),
    (906, "one id with quite another", "de", "a"),
    (None, "a row that has no id at all", "en", "a"),
]


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        new_tokens = [f"e{rng.randrange(10**6)}"]
        tokens[index : index + 1] = rng.choice(
            [new_tokens, [tokens[index], *new_tokens], []]
        )
        tokens = tokens or new_tokens
    return " ".join(tokens)
