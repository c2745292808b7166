"""Synthetic training examples for bootstrapping a PII tagger without manually labelled data."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.llm.pii_features import GIVEN_NAMES, MONTHS, STREET_WORDS, TITLES
from costloom.llm.pii_rules import luhn_sum, rule_spans
from costloom.llm.planting import (
    fill_pattern,
    generate_synthetic_examples,
    sample_context,
)

_ENTITY_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_ENTITY_TYPE)})

# Each ``_FORMATS`` entry is (kind, context prefixes, value templates). Fields in braces are
# expanded by ``_generate_field_value``, and "#", "^" and "%" by ``fill_pattern``.
_DATE_FORMATS = (
    "19##-0#-1#|0#/2#/19##|1#.0#.19##|{month} 1#, 19##|2# {month} 19##|{month} #, 200#"
)
_FORMATS = [
    ("email", "|||Email: |write to ", "{word}@{word}.{tld}|{word}.{word}@{word}.{tld}"),
    ("email", "", "{word}##@{word}.{word}.{tld}|{word}.##@{word}#.{word}.{tld}"),
    ("email", "|contact ", "{word} [at] {word} [dot] {tld}|{word}(at){word}.{tld}"),
    (
        "email",
        "|contact ",
        "{word}.{word} [at] {word}.{tld}|{word} (at) {word} (dot) {tld}",
    ),
    ("ip", "||from |IP ", "{byte}.{byte}.{byte}.{byte}"),
    (
        "ip",
        "|from ",
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    ("card", "|card ", "4###############|5### #### #### ####|4###-####-####-####"),
    (
        "phone",
        "||Phone: ",
        "+1 (###) ###-####|+## ### #######|+## # ## ## ## ##|+###########",
    ),
    (
        "phone",
        "|call |Tel. |Phone: ",
        "(###) ###-####|###-###-####|###.###.####|1-###-###-####",
    ),
    (
        "phone",
        "call |Tel. |Phone: |mobile ",
        "0## #### ####|0# ## ## ## ##|0### #######",
    ),
    ("name", "||by |Dear |Name: ", "{given} {Word}|{given} {Word}|{given} ^. {Word}"),
    ("name", "{title}. |{title} ", "{Word}|{Word} {Word}|{given} {Word}"),
    ("name", "my name is |My name is |Name: |signed by ", "{Word} {Word}"),
    (
        "address",
        "|at |Address: ",
        "{byte} {Word} {street}|{byte}# {Word} {Word} {street}",
    ),
    ("national_id", "|SSN |SSN: |social security number ", "###-##-####"),
    (
        "iban",
        "|IBAN |IBAN: ",
        "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##",
    ),
    ("iban", "|IBAN |IBAN: ", "DE####################|GB##^^^^##############"),
    ("birth_date", "born |born on |DOB: |Date of birth: ", _DATE_FORMATS),
    (None, "|on |since |Updated: |Date: |released on ", _DATE_FORMATS),
    (
        None,
        "|order |ref |invoice ",
        "################|#### #### #### ####|####-####-####-####",
    ),
    (
        None,
        "|order |ISBN |id: ",
        "######|########|##########|978-#-###-#####-#|^^-####",
    ),
    (
        None,
        "|version |Version ",
        "#.#|#.#.##|v#.##|3##.#.4##.##|{byte}.{byte}.9##.{byte}",
    ),
    (
        None,
        "|in |page ",
        "#|##|###|19##|#,###.##|$##.##|1#:##|19##-20##|## {word}|1## {Word}",
    ),
    (
        None,
        "|the |under the |in ",
        "{Word} {Word}|{Word} {Word} {Word}|{Word} {Word}, {Word} #.#",
    ),
    (
        None,
        "|the |Copyright 20## ",
        "{Word} {Word}|{Word} {Word} Inc|^^ ^^-^^ #.#|{Word} {street}",
    ),
    (None, "|follow |key = ", '@{word}|%%%%%%%%|"' + "%" * 32 + '"|www.{word}.{tld}'),
]
_WORDS = """
    river stone garden market north window paper silver forest harbor public general data open
    miller baker parker fisher weber martin garcia rossi tanaka novak the and of to with for is
""".split()


def bootstrap_examples(docs: DataFrame, n_examples: int = 4000) -> DataFrame:
    """Generate about ``n_examples`` labelled texts from at most ``n_examples`` documents.

    Each example is a document excerpt with synthetic PII or hard negatives inserted. Rule matches
    in the original excerpt are labelled too.
    """
    return generate_synthetic_examples(
        docs, _generate_examples, EXAMPLE_SCHEMA, n_examples
    )


def _generate_examples(random: Random, text: str, count: int) -> list[dict]:
    return [_generate_example(random, text) for _ in range(count)]


def _generate_example(random: Random, source_text: str) -> dict:
    text, right_context = sample_context(random, source_text)
    words = _WORDS + re.findall("[a-z]{2,}", f"{text} {right_context}")
    text += "".join(
        f" {word}" for word in random.choices(words, k=random.randint(0, 2))
    )
    right_context = (
        "".join(f"{word} " for word in random.choices(words, k=random.randint(0, 2)))
        + right_context
    )
    spans = [span[:3] for span in rule_spans(text)]
    text += random.choice([" ", " ", " ", "\n", ". ", ", "]) if text else ""
    for kind, prefixes, templates in random.choices(
        _FORMATS, k=random.choice([1, 1, 1, 2])
    ):
        text += _expand_template(random, prefixes, words)
        value = _expand_template(random, templates, words)
        digits = re.sub("[^0-9]", "", value)
        if kind in ("card", None) and len(digits) >= 13 and value[-1].isdigit():
            # Give cards a valid Luhn check digit, and long non-PII numbers an invalid one.
            value = value[:-1] + str(
                ((kind is None) - luhn_sum(digits[:-1] + "0")) % 10
            )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + random.choice(
            [f" {random.choice(words)} "] * 3 + [", ", ". ", ".\n", "\n"]
        )
    spans += [
        (kind, len(text) + start, len(text) + end)
        for kind, start, end, _ in rule_spans(right_context)
    ]
    return {"text": text + right_context, "spans": spans}


def _expand_template(random: Random, templates: str, words: list[str]) -> str:
    pattern = fill_pattern(random, random.choice(templates.split("|")))
    return re.sub(
        r"{(\w+)}",
        lambda match: _generate_field_value(random, match[1], words),
        pattern,
    )


def _generate_field_value(random: Random, field_name: str, words: list[str]) -> str:
    values_by_field = {
        "word": words,
        "given": GIVEN_NAMES,
        "title": TITLES,
        "street": STREET_WORDS,
        "month": MONTHS,
        "tld": ["com", "org", "net", "edu", "de", "fr", "es", "io"],
        "byte": range(256),
    }
    value = str(random.choice(values_by_field[field_name.lower()]))
    return value.title() if field_name.istitle() else value
