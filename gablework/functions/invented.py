"""Synthetic names, addresses and placeholder text generated from small word lists."""

from __future__ import annotations

from gablework.functions.draws import SeededRandom

# Syllables give 70 ** 5 * 8 full names, enough cardinality for billions of distinct accounts.
SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfghjklmnprst" for vowel in "aeiou"
)
SURNAME_ENDINGS = ("berg", "dal", "maa", "mets", "ner", "saar", "son", "vik")
NAME_SEPARATORS = ("", ".", "_")
STREET_SUFFIXES = (
    "Avenue",
    "Close",
    "Court",
    "Lane",
    "Road",
    "Square",
    "Street",
    "Way",
)

# Use reserved domains so generated addresses never reach a real mailbox or host.
MAIL_DOMAINS = (
    "example.com",
    "example.net",
    "example.org",
    "mail.example",
    "post.example",
)
IMAGE_HOST = "images.example.com"

# A placeholder sentence takes one phrase from each of these lists.
SENTENCE_PARTS = (
    (
        "Airy",
        "Bright",
        "Calm",
        "Compact",
        "Generous",
        "Modern",
        "Restored",
        "Sheltered",
        "Warm",
    ),
    (
        "attic",
        "balcony",
        "cellar",
        "courtyard",
        "garden",
        "hallway",
        "kitchen",
        "sauna",
        "study",
    ),
    (
        "adjoins",
        "backs onto",
        "faces",
        "leads to",
        "lies beside",
        "opens onto",
        "overlooks",
    ),
    (
        "a birch grove",
        "a quiet lane",
        "the harbour",
        "the market",
        "the old town",
        "the park",
    ),
)


def _random_word(draws: SeededRandom, tag: str, n_syllables: int) -> str:
    parts = [draws.choice(f"{tag} {i}", SYLLABLES) for i in range(n_syllables)]
    return f"concat({', '.join(parts)})"


def _random_name(draws: SeededRandom, tag: str, n_syllables: int) -> str:
    first_syllable = draws.choice(
        f"{tag} initial", [syllable.title() for syllable in SYLLABLES]
    )
    return f"concat({first_syllable}, {_random_word(draws, tag, n_syllables - 1)})"


def username(draws: SeededRandom) -> str:
    """Generate a username with a suffix from 0 to 9999, such as ``Mari_Kolasuberg417``."""
    parts = [
        _random_name(draws, "first name", 2),
        draws.choice("name separator", NAME_SEPARATORS),
        _random_name(draws, "surname", 3),
        draws.choice("surname ending", SURNAME_ENDINGS),
        f"string({draws.integer('name number', 0, 9999)})",
    ]
    return f"concat({', '.join(parts)})"


def email(draws: SeededRandom) -> str:
    """Generate an email address at a reserved domain, independent of the row's username."""
    parts = [
        _random_word(draws, "mail first name", 2),
        draws.choice("mail separator", NAME_SEPARATORS),
        _random_word(draws, "mail surname", 3),
        draws.choice("mail ending", SURNAME_ENDINGS),
        f"string({draws.integer('mail number', 0, 99)})",
        "'@'",
        draws.choice("mail domain", MAIL_DOMAINS),
    ]
    return f"concat({', '.join(parts)})"


def password_hash(draws: SeededRandom) -> str:
    """Generate a fake 32-character hex digest that is not derived from any password."""
    halves = [
        f"lpad(hex({draws.bits(f'password {half}')}), 16, '0')" for half in (1, 2)
    ]
    return f"concat({', '.join(halves)})"


def random_street_address(draws: SeededRandom, number: str | None = None) -> str:
    """Generate an address such as ``214 Tolima Lane``. The house number is random unless given."""
    number = f"string({number or draws.integer('house number', 1, 999)})"
    suffix = draws.choice("street kind", STREET_SUFFIXES)
    return f"concat_ws(' ', {number}, {_random_name(draws, 'street', 3)}, {suffix})"


def random_sentences(draws: SeededRandom, count: int) -> str:
    """Generate ``count`` placeholder sentences, each capitalised and ending with a period."""

    def build_sentence(number: int) -> str:
        phrases = [
            draws.choice(f"sentence {number} part {i}", options)
            for i, options in enumerate(SENTENCE_PARTS)
        ]
        return f"concat_ws(' ', {', '.join(phrases)})"

    return (
        f"concat(concat_ws('. ', {', '.join(map(build_sentence, range(count)))}), '.')"
    )
