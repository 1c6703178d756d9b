"""Synthetic examples for training PII detection without manual annotations.

Synthetic entities and hard negatives (non-PII look-alikes) are inserted into corpus lines. All
values are randomly generated and do not describe real people.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from molinete.llm import lexicon
from molinete.llm.semi_crf import LabelledLine
from molinete.llm.spans import Span

# Template syntax: <...> entity span, # digit, ? uppercase letter, % hex digit, {name} placeholder.
ENTITY_TEMPLATES = {
    "email": (
        "<{word}@{word}.{tld}>",
        "<{word}.{word}@{word}.{tld}>",
        "<{word}_{word}##@{word}.{word}.{tld}>",
        "<{word} at {word} dot {tld}>",
        "<{word}.{word} at {word} dot {tld}>",
        "<{word} dot {word} at {word} dot {tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}.{word} [at] {word} [dot] {tld}>",
        "<{word}(at){word}(dot){tld}>",
        "<{word} (at) {word} (dot) {tld}>",
    ),
    "ip": (
        "<{octet}.{octet}.{octet}.{octet}>",
        "<2###:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%>",
    ),
    "card": ("<{card}>", "<{grouped_card}>"),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "{phone_cue} <(###) ###-####>",
        "{phone_cue} <###-###-####>",
        "{phone_cue} <### ### ####>",
        "{phone_cue} <0## #### ####>",
        "{phone_cue} <0# ## ## ## ##>",
        "{phone_cue} <###-####>",
        "{phone_cue} <##########>",
    ),
    "name": (
        "<{given} {Word}>",
        "<{given} ?. {Word}>",
        "{honorific} <{Word}>",
        "{honorific} <{Word} {Word}>",
        "{honorific} <{given} {Word}>",
        "{name_cue} <{given} {Word}>",
        "{name_cue} <{Word} {Word}>",
        "<{given} ?'{Word}>",
        "{honorific} <?'{Word}>",
        "{honorific} <{WORD}>",
        "{honorific} <{caseless}>",
        "{name_cue} <{GIVEN} {WORD}>",
        "{name_cue} <{WORD} {WORD}>",
        "{name_cue} <{caseless}>",
        "{name_cue} <{caseless} {caseless}>",
    ),
    "address": (
        "<{house} {Word} {street}>",
        "<{house} {Word} {Word} {street}>",
        "<{calle} {Word} {house}>",
    ),
    "birth_date": (
        "{birth_cue} <{day}/{month_number}/{year}>",
        "{birth_cue} <{day}.{month_number}.{year}>",
        "{birth_cue} <{year}-{month_number}-{day}>",
        "{birth_cue} <{day} {month} {year}>",
        "{birth_cue} <{month} {day}, {year}>",
    ),
    "national_id": (
        "<###-##-####>",
        "{identity_cue} <###-##-####>",
        "{passport_cue} <?########>",
        "{passport_cue} <##.###.###>",
    ),
    "iban": (
        "<??## #### #### #### #### ##>",
        "<??## ???? #### #### #### ##>",
        "<??####################>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "{impersonal_cue} #.#.##",
    "{impersonal_cue} ##########",
    "{impersonal_cue} ###-####",
    "{impersonal_cue} ?########",
    "ISBN 978-#-####-####-#",
    "{year}-{month_number}-{day}",
    "{day}/{month_number}/{year}",
    "{day}.{month_number}.{year}",
    "{day} {month} {year}",
    "{month} {day}, {year}",
    "{year}-{year}",
    "##:##:##",
    "$#,###.##",
    "##.###.###",
    "{house}",
    "{house} {Word}",
    "{house} {house} {house} {house}",
    "### ### ####",
    "9##.{octet}.{octet}.3##",
    "{bad_card}",
    "%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%",
    "????#???##??????#???",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{Word} {Word}, {Word} #.#",
    "@{word}",
    "at {word}",
    "{word} dot {word}",
    "{name_cue} {word}",
    "{WORD}",
    "{WORD} {WORD}",
    "{caseless} {caseless}",
)

_WORD_LISTS = {
    "tld": lexicon.TOP_LEVEL_DOMAINS,
    "given": lexicon.GIVEN_NAMES,
    "street": lexicon.STREET_SUFFIXES,
    "calle": lexicon.STREET_PREFIXES,
    "month": lexicon.MONTHS,
}
_CUE_LISTS = {
    "name_cue": lexicon.NAME_CUES,
    "phone_cue": lexicon.PHONE_CUES,
    "birth_cue": lexicon.BIRTH_CUES,
    "identity_cue": lexicon.IDENTITY_CUES,
    "passport_cue": lexicon.PASSPORT_CUES,
    "impersonal_cue": lexicon.IMPERSONAL_CUES,
}
_IDEOGRAPHS = range(0x4E00, 0x9FA6)
_NUMBER_RANGES = {
    "octet": (0, 255),
    "day": (1, 28),
    "month_number": (1, 12),
    "year": (1930, 2030),
}


def passes_luhn(digits: str) -> bool:
    doubled = (2 * digit - 9 * (digit > 4) for digit in map(int, digits[-2::-2]))
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def generate_synthetic_examples(
    contexts: Sequence[str], n_examples: int, seed: int
) -> list[LabelledLine]:
    """Generate lines that embed a synthetic entity or hard negative in words from `contexts`."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, variants in ENTITY_TEMPLATES.items()
        for template in variants
    ]
    templates += [("", template) for template in HARD_NEGATIVE_TEMPLATES]
    examples = []
    for _ in range(n_examples):
        words = rng.choice(contexts).split() if contexts else []
        if len(words) < 4 or rng.random() < 0.2:
            words = [_sample_placeholder_value("word", rng) for _ in range(8)]
        position, (kind, template) = rng.randint(0, len(words)), rng.choice(templates)
        cue, _, entity = _fill_template(template, rng).removesuffix(">").rpartition("<")
        prefix = " ".join([*words[max(position - 4, 0) : position], cue])
        suffix = " ".join(
            [rng.choice(("", "", ",", ".")), *words[position : position + 4]]
        )
        spans = [Span(len(prefix), len(prefix) + len(entity), kind)] if kind else []
        examples.append(LabelledLine(prefix + entity + suffix, spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "?": string.ascii_uppercase,
        "%": string.hexdigits[:16],
    }

    def fill_placeholder(match: re.Match[str]) -> str:
        return (
            _sample_placeholder_value(match[1], rng)
            if match[1]
            else rng.choice(alphabets[match[0]])
        )

    return re.sub(r"\{(\w+)\}|[#?%]", fill_placeholder, template)


def _sample_placeholder_value(name: str, rng: random.Random) -> str:
    if name.isupper():
        return _sample_placeholder_value(name.lower(), rng).upper()
    if name == "caseless":
        return "".join(map(chr, rng.choices(_IDEOGRAPHS, k=rng.randint(2, 4))))
    if name in _WORD_LISTS:
        return rng.choice(_WORD_LISTS[name])
    if name in _CUE_LISTS:
        cue = rng.choice(_CUE_LISTS[name])
        return rng.choice((cue, cue.title())) + rng.choice(
            ("", "", ":", " is", " on", " number:")
        )
    if name in _NUMBER_RANGES:
        return str(rng.randint(*_NUMBER_RANGES[name])).zfill(
            1 if name == "octet" else rng.randint(1, 2)
        )
    if name == "honorific":
        return rng.choice(lexicon.HONORIFICS) + rng.choice(("", "."))
    if name == "house":
        return str(rng.randint(1, 10 ** rng.randint(1, 4)))
    if name.endswith("card"):
        prefix = _fill_template(rng.choice("345") + "#" * 14, rng)
        check_digits = [
            d for d in string.digits if passes_luhn(prefix + d) != (name == "bad_card")
        ]
        separator = rng.choice(" -.") if name == "grouped_card" else ""
        return separator.join(re.findall("....", prefix + rng.choice(check_digits)))
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
    return word.title() if name == "Word" else word
