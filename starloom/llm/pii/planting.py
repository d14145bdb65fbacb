"""Generate training examples from an unlabelled corpus by injecting synthetic names and credentials into its text."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from starloom.llm.pii.patterns import Span
from starloom.llm.pii.tagger import CUES

WORDS_PER_EXAMPLE = 120
FALLBACK_TEXT = "The report was sent on time. It lists the open questions, and the answers follow in the next part."

Phrase = list[tuple[str | None, str]]
"""Ordered ``(kind, text)`` segments. ``kind`` is ``None`` for segments that are not labelled as PII."""


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``num_examples`` labelled passages from ``texts``, each with a synthetic entity and hard negatives."""
    chance = random.Random(seed)
    examples = []
    for index in range(num_examples):
        words = (texts[index % len(texts)] if texts else FALLBACK_TEXT).split(" ")
        start = chance.randrange(max(1, len(words) - WORDS_PER_EXAMPLE))
        phrases: list[Phrase] = [
            [(None, word)] for word in words[start : start + WORDS_PER_EXAMPLE]
        ]
        (generate_entity,) = chance.choices(
            (_generate_person, _generate_credential, _generate_access_key),
            weights=(4, 4, 1),
        )
        for phrase in generate_entity(chance) + _generate_hard_negatives(chance):
            phrases.insert(chance.randint(0, len(phrases)), phrase)
        text, spans = "", []
        for kind, segment_text in (
            segment for phrase in phrases for segment in (*phrase, (None, " "))
        ):
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment_text)))
            text += segment_text
        examples.append((text, spans))
    return examples


def _random_string(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))


def _random_word(chance: random.Random) -> str:
    return _random_string(chance, string.ascii_lowercase, 4, 9)


def _random_cue(
    chance: random.Random, cue_type: str, separators: Sequence[str]
) -> tuple[None, str]:
    return None, chance.choice((str.lower, str.title))(
        chance.choice(CUES[cue_type])
    ) + chance.choice(separators)


def _value(chance: random.Random, kind: str) -> str:
    word = _random_word(chance)
    digits = _random_string(chance, string.digits, 8, 16)
    values_by_kind = {
        "secret": (
            _random_string(chance, string.hexdigits, 20, 40),
            f"{word.title()}{digits[:3]}",
            word + digits[:1],
            word,
        ),
        "handle": (word, word + digits[:2], f"{word[0]}_{word}"),
        "number": (
            digits,
            f"{digits[:3]}-{digits[3:5]}-{digits[5:]}",
            word[:2].upper() + digits,
        ),
    }
    return chance.choice(values_by_kind[kind])


def _generate_person(chance: random.Random) -> list[Phrase]:
    """Generate a name introduced once by a title, form field or email address, plus mentions without a context cue."""
    first_name = _random_word(chance).title()
    last_name = _random_word(chance).title()
    full_name = f"{first_name} {last_name}"
    introduced_name = chance.choice((full_name, full_name, last_name))
    introductions = (
        [_random_cue(chance, "title", (" ", ". ")), ("name", introduced_name)],
        [_random_cue(chance, "name", (": ", " = ")), ("name", introduced_name)],
        [(None, f"{first_name}.{last_name}@example.com".lower())],
    )
    mentions = chance.choices(
        (
            introduced_name,
            last_name,
            last_name,
            introduced_name.split()[0],
            last_name.upper(),
        ),
        k=chance.randint(0, 4),
    )
    return [
        chance.choice(introductions),
        *([("name", mention)] for mention in mentions),
    ]


def _generate_credential(chance: random.Random) -> list[Phrase]:
    kind = chance.choice(("secret", "handle", "number"))
    value_phrase = [(kind, _value(chance, kind))]
    separators = (": ", " ") if kind == "number" else (": ", "=", " = ")
    return [
        [_random_cue(chance, kind, separators), *value_phrase],
        *[value_phrase] * chance.randint(0, 2),
    ]


def _generate_access_key(chance: random.Random) -> list[Phrase]:
    """Generate an access key that is identifiable only by its prefix."""
    key = chance.choice(("ghp_", "sk-")) + _random_string(
        chance, string.ascii_letters + string.digits, 24, 40
    )
    return [[("secret", key)]] * chance.randint(1, 2)


def _generate_hard_negatives(chance: random.Random) -> list[Phrase]:
    """Generate non-PII phrases that resemble PII: non-person names, codes without a cue, and ordinary uses of cues."""
    case_funcs = chance.choices(
        (str.title, str.upper), weights=(3, 1), k=chance.randint(1, 3)
    )
    non_person_name = " ".join(
        case_func(_random_word(chance)) for case_func in case_funcs
    )
    code = _value(chance, chance.choice(("secret", "handle", "number")))
    cue = chance.choice(CUES[chance.choice(("name", "secret", "handle", "number"))])
    negatives = [
        *[non_person_name, code] * chance.randint(1, 3),
        f"{_random_word(chance)}: {chance.choice((non_person_name, code))}",
        f"{cue} {chance.choice((_random_word(chance).title(), _random_word(chance).upper(), chance.randint(1, 9999)))}",
        f"{chance.randint(1, 99)}.{chance.randint(0, 9)} {chance.choice(('v2', 'A', 'I', 'x86'))}",
    ]
    return [[(None, negative)] for negative in negatives]
