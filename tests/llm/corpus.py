"""Small corpora for the tests. All text is synthetic."""

import random
import re
import string

SYLLABLES = [
    "an",
    "ble",
    "er",
    "ha",
    "ing",
    "nt",
    "on",
    "re",
    "sh",
    "th",
    "tion",
    "ü",
    "語",
]
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "size",
    "digest",
    "kept",
    "n_words",
    "_words",
    "shard",
    "spans",
    "content",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (``doc_id``, ``text``, ``source``) rows with nulls, duplicates, ties, and empty and very long texts."""
    duplicate_row = (20, generate_text(20, 60), "web")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "books"),
        (4, "One", "web"),
        (5, "one", "web"),
        (
            6,
            "É\N{NO-BREAK SPACE} é\N{IDEOGRAPHIC SPACE} \x1c x\x85 \U0001f600 \x00 it's  <|endoftext|> ok.\n\n",
            "",
        ),
        (7, generate_text(7, 30_000), "books"),
        (8, "x" * 5_000 + " " + "7" * 6_000, None),
        (None, generate_text(9, 40), "web"),
        (None, None, None),
        (-(2**63), generate_text(10, 40), "web"),
        (2**63 - 1, generate_text(11, 40), "Web"),
        duplicate_row,
        duplicate_row,
        (20, generate_text(21, 60), "web"),
    ]
