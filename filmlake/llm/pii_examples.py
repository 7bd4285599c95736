"""Generate PII training data from an unlabeled corpus by injecting synthetic entities into its passages.

Each entity appears once with a context cue and may recur without one, which teaches the tagger to propagate
labels to distant mentions. Hard negatives look the same but lack such a cue, so the tagger cannot rely on
capitalization and digits alone.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from filmlake.llm.batches import sanitize_utf8, with_row_columns
from filmlake.llm.expressions import uniform
from filmlake.llm.pii import SAMPLE_SIZE, SPANS_SCHEMA

# Phrases that introduce a person in English, German, French and Spanish.
_NAME_CUES = (
    *(
        "Mr. {}",
        "Mr {}",
        "Mrs. {}",
        "Mrs {}",
        "Ms. {}",
        "Dr. {}",
        "Dr {}",
        "Prof. {}",
        "Dear {},",
    ),
    *(
        "my name is {}",
        "signed by {}",
        "written by {}",
        "Name: {}",
        "Author: {}",
        "Regards, {}",
    ),
    *(
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
    ),
    *("Señor {}", "Señora {}", "me llamo {}"),
)
# Config keys for credentials, config keys for non-sensitive values, and assignment syntax for both.
_SECRET_KEY_NAMES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "access_key",
    "Passwort",
    "contraseña",
)
_NON_SECRET_KEY_NAMES = (
    "commit",
    "checksum",
    "version",
    "order",
    "id",
    "build",
    "model",
    "isbn",
)
_ASSIGNMENT_TEMPLATES = (' = "{}"', " = '{}'", " = {}", "={}", ": {}", '": "{}"', " {}")

_CUE_WORDS = [
    re.escape(cue.partition("{}")[0].strip(" .,:"))
    for cue in (*_NAME_CUES, *_SECRET_KEY_NAMES)
]
_CUE_PATTERN = rf"(?iu)\b({'|'.join(_CUE_WORDS)})\b"

Segment = tuple[str, str, str | None]


def generate_synthetic_examples(
    documents: DataFrame, max_examples: int = SAMPLE_SIZE, passage_chars: int = 1500
) -> DataFrame:
    """Return up to ``max_examples`` rows of ``text`` and ``spans``, each built from a different document."""
    seed = xxhash64("doc_id", "text")
    start = pmod(seed, greatest(length("text") - passage_chars, lit(1))).cast("int") + 1
    passage = substring(sanitize_utf8("text"), start, lit(passage_chars))
    # Sample about twice the requested rows first, so the sort stays small regardless of corpus size.
    sampled_df = documents.filter(
        uniform(seed) * documents.count() < 2 * max_examples + 10
    )
    passages_df = (
        sampled_df.select(seed.alias("seed"), passage.alias("text"))
        .orderBy("seed")
        .limit(max_examples)
    )
    return with_row_columns(
        passages_df,
        plant,
        f"text string, spans {SPANS_SCHEMA}",
        col("text"),
        col("seed"),
    ).drop("seed")


def plant(passage: str, seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject synthetic entities and hard negatives between words, and return the new text and entity spans.

    Existing cues are stripped first; otherwise the real entities after them would be learned as negatives.
    """
    rng = random.Random(seed)
    words = re.sub(_CUE_PATTERN, "", passage).split(" ")
    insertions: dict[int, list[Segment]] = {}
    for generate, probability in (
        (_generate_name, 0.8),
        (_generate_name, 0),
        (_generate_name, 0),
        (_generate_assignment, 0.5),
        (_generate_heading, 0.5),
    ):
        segments = generate(rng, rng.random() < probability)
        for position, segment in zip(
            sorted(rng.choices(range(len(words)), k=len(segments))), segments
        ):
            insertions.setdefault(position, []).append(segment)

    text, spans = "", []
    for position, word in enumerate(words):
        for template, value, kind in insertions.get(position, []):
            if kind:
                start = len(text) + template.index("{}")
                spans.append((kind, start, start + len(value)))
            text += template.format(value) + " "
        text += word + " "
    return text, spans


def _generate_name(chance: random.Random, is_person: bool) -> list[Segment]:
    """Generate a full name and up to three full or partial repeats. Negatives mimic place or product names."""
    parts = [
        _generate_word(chance).capitalize() for _ in range(chance.choice((1, 2, 2, 3)))
    ]
    kind = "name" if is_person else None
    segments = [
        (chance.choice(_NAME_CUES) if is_person else "{}", " ".join(parts), kind)
    ]
    for _ in range(chance.randrange(4)):
        mention = chance.choice(
            (parts[-1], parts[-1], parts[0], " ".join(parts), parts[-1].upper())
        )
        position = len(segments) if chance.random() < 0.85 else 0
        segments.insert(position, (chance.choice(("{}", "{},", "{}'s")), mention, kind))
    return segments


def _generate_assignment(chance: random.Random, is_secret: bool) -> list[Segment]:
    """Generate a key-value assignment with a random value, sometimes repeating the value without its key."""
    alphabet = string.digits + chance.choice(
        ("abcdef", "ABCDEF", string.ascii_letters, string.ascii_uppercase)
    )
    characters = [
        chance.choice(string.digits),
        *chance.choices(alphabet, k=chance.choice((6, 9, 13, 19, 31, 39))),
    ]
    value = "".join(chance.sample(characters, len(characters)))
    key_name = chance.choice(_SECRET_KEY_NAMES if is_secret else _NON_SECRET_KEY_NAMES)
    assignment = chance.choice((key_name, key_name, key_name.upper())) + chance.choice(
        _ASSIGNMENT_TEMPLATES
    )
    return [
        (template, value, "secret" if is_secret else None)
        for template in (assignment, "{}")[: chance.randint(1, 2)]
    ]


def _generate_heading(chance: random.Random, is_shouted: bool) -> list[Segment]:
    """Generate an uppercase or title-case heading as a negative example. Words may repeat."""
    vocabulary = [_generate_word(chance) for _ in range(chance.randint(1, 20))]
    words = " ".join(chance.choices(vocabulary, k=chance.randint(2, 12)))
    return [("{}", words.upper() if is_shouted else words.title(), None)]


def _generate_word(chance: random.Random) -> str:
    return "".join(
        chance.choice("bdfghklmnprstvz") + chance.choice("aeiou")
        for _ in range(chance.randint(2, 5))
    )
