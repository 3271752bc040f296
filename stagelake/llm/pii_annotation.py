"""Synthetic annotations for training the PII tagger on an unlabelled corpus.

Regex patterns label whatever they match. So that the model learns context, synthetic names, secrets and numbers
are inserted into the texts after a cue phrase and repeated elsewhere. Values in the same format after neutral
phrases serve as negative examples.
"""

from __future__ import annotations

import random
import re
import string

from stagelake.llm.pii_patterns import Span, sort_spans, is_card_number, pattern_spans

# Cue phrases for each PII kind, in English, German, French and Spanish.
_PII_TEMPLATES = {
    "name": (
        "my name is {}|Dear {},|Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Name: {}|signed by {}|contact {}|Regards,\n{}"
        "|Herr {}|Frau {}|ich heiße {}|Monsieur {}|Madame {}|je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "secret": (
        'token = "{}"|password: {}|password = "{}"|api_key={}|secret: {}|Bearer {}|Passwort: {}|the password is {}'
    ),
    "phone": "call {}|phone: {}|Tel. {}|phone number is {}|Telefon {}|téléphone {}|teléfono {}",
    "card": "card number {}|card: {}|Kreditkarte {}|tarjeta {}",
    "email": "{}",
}
# Templates for negative examples, where a value in the same format is not PII.
_NON_PII_TEMPLATES = '{}|{}|{}|in {}|the {}|from {}|by {}|is {}|commit {}|order {}|version {}|number {}|id = "{}"|title: {}'
# Number formats, with # as a digit placeholder.
_NUMBER_FORMATS = {
    "phone": ("###-###-####", "###.###.####", "###-####", "0#########"),
    "card": ("################", "####-####-####-####"),
}

_ASSIGNED_SECRET = re.compile(
    r"""(?i)(?:token|secret|password|api_key)\s*[:=]\s*["']?([A-Za-z0-9_+/-]{8,})"""
)


def _random_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 5))
    )
    return "".join(syllables)[rng.randrange(2) :].capitalize()


def _random_sentence(rng: random.Random) -> str:
    """Generate a filler sentence, so that even a small corpus has examples of sentence starts."""
    words = (_random_word(rng)[: rng.randint(1, 12)] for _ in range(rng.randint(1, 12)))
    return " ".join(words).capitalize() + rng.choice(
        [". ", ". ", ". ", ".\n", "? ", "! "]
    )


def _random_number(rng: random.Random, *formats: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char
        for char in rng.choice(formats)
    )


def _generate_value(kind: str, rng: random.Random) -> tuple[str, list[str]]:
    """Generate a value of the given kind, plus the variants to use for repeat mentions."""
    first, last = _random_word(rng), _random_word(rng)
    if kind == "name":
        value = rng.choice([last, f"{first} {last}"])
        return value, [value, last, last, value.split()[0], last.upper()]
    if kind == "email":
        return f"{first}.{last}@{_random_word(rng)}.example".lower(), [
            f"{first}.{last}".lower(),
            first + last,
        ]
    if kind == "secret":
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        value = "".join(
            rng.choices(alphabet, k=rng.choice([8, 12, 16, 24, 32, 40]))
        ) + rng.choice("123")
        return value, [value]
    value = _random_number(rng, *_NUMBER_FORMATS[kind])
    return value, [value, value, re.sub(r"\D", "", value)]


def _generate_mentions(rng: random.Random) -> list[list[tuple[str, str | None]]]:
    """Generate the mentions of one value, each as a list of (text, kind) fragments."""
    if rng.random() < 0.03:
        # Two adjacent numbers, which the patterns would match as one and reject as too long.
        stem = _random_number(rng, "#" * 15)
        card = next(
            stem + digit for digit in string.digits if is_card_number(stem + digit)
        )
        if rng.random() < 0.4:
            return [
                [
                    (
                        _random_number(rng, "+# (###) ###-####", "+## ### #######"),
                        "phone",
                    ),
                    (" ", None),
                    (card, "card"),
                ]
            ]
        return [
            [
                (card, "card"),
                (" ", None),
                (_random_number(rng, "#####", "#" * 13), None),
            ][:: rng.choice([1, -1])]
        ]
    if rng.random() < 0.08:
        # Capitalized words that are not names: a heading or a single repeated word.
        word = _random_word(rng) + rng.choice(["", "", ",", "."])
        count = rng.randint(4, 12)
        words = " ".join(
            rng.choice([[word] * count, [_random_word(rng) for _ in range(count)]])
        )
        return [[(rng.choice([words, words, words.upper()]), None)]]
    (kind,) = rng.choices(list(_PII_TEMPLATES), weights=[9, 4, 3, 2, 3])
    value, variants = _generate_value(kind, rng)
    label = kind if rng.random() < (0.3 if kind == "email" else 0.6) else None
    if kind == "email" and not label:
        value = value.partition("@")[0]
    prefix, suffix = rng.choice(
        (_PII_TEMPLATES[kind] if label else _NON_PII_TEMPLATES).split("|")
    ).split("{}")
    repeats = [
        [(rng.choice(variants), label)] for _ in range(rng.choice([0, 0, 1, 1, 2, 4]))
    ]
    return [[(prefix, None), (value, label), (suffix, None)], *repeats]


def annotate(text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the words of a text; return the augmented text and all known spans."""
    rng = random.Random(seed)
    base_text = "".join(_random_sentence(rng) for _ in range(2 if text else 20)) + text
    groups = [[(word, None)] for word in base_text.split(" ")]
    for _ in range(5):
        for mention in _generate_mentions(rng):
            groups.insert(rng.randint(0, len(groups)), mention)
    fragments, spans, offset = [], [], 0
    for group in groups:
        for fragment, kind in [*group, (" ", None)]:
            if kind:
                spans.append(Span(kind, offset, offset + len(fragment)))
            fragments.append(fragment)
            offset += len(fragment)
    augmented_text = "".join(fragments)[:-1]
    secret_spans = (
        Span("secret", *match.span(1))
        for match in _ASSIGNED_SECRET.finditer(augmented_text)
    )
    return augmented_text, sort_spans(
        {*spans, *secret_spans, *pattern_spans(augmented_text)}
    )
