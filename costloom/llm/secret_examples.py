"""Generate training data to bootstrap a secret scanner without manual labelling."""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.llm.char_cnn import AFTER, BEFORE
from costloom.llm.planting import (
    fill_pattern,
    generate_synthetic_examples,
    sample_context,
)
from costloom.llm.secret_rules import find_candidate_spans, rule_spans

FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

# Publicly documented access token prefixes.
_PREFIXES = (
    "ghp_ github_pat_ glpat- xoxb- sk_live_ sk- AIza ya29. npm_ hf_ SG. eyJ".split()
)
# Context cues that precede secrets and non-secret values.
_SECRET_CUES = [
    *"pwd=|pwd: |pass = |passphrase: |password is |The password is |password: |DB_PASS=".split(
        "|"
    ),
    *"auth: |Bearer |key = |private_key: |ACCESS_KEY=|credentials: |secret is |token = ".split(
        "|"
    ),
]
_NON_SECRET_CUES = (
    "id: |request_id=|version |file: |path = |order |see |class |build |ref ".split("|")
)
# Placeholders that commonly appear in place of a real secret.
_PLACEHOLDERS = """
    ******** xxxxxxxx <your-password> <API_KEY> ${SECRET_KEY} $DB_PASSWORD {{token}} required
    incorrect missing expired invalid optional undefined os.environ config.get settings.SECRET
""".split()
_WORDS = """
    user data file service client config handler request index value manager report test main
    build table stream cache image source output parser default version update number summer
""".split()


def bootstrap_findings(docs: DataFrame, n_findings: int = 6000) -> DataFrame:
    """Generate about ``n_findings`` labelled findings from at most that many documents.

    The findings are synthetic secrets and hard negatives inserted into document text, plus the
    first secret matched by the assignment rule in each document.
    """
    return generate_synthetic_examples(
        docs, _generate_findings, FINDINGS_SCHEMA, n_findings
    )


def _generate_findings(random: Random, text: str, count: int) -> list[dict]:
    findings = [_generate_synthetic_finding(random, text) for _ in range(count)]
    assignment_spans = [span for span in rule_spans(text) if span.kind == "assign"]
    for span in assignment_spans[:1]:
        snippet = text[max(span.start - BEFORE, 0) : span.end + AFTER]
        findings += [
            (snippet[:a], snippet[a:b], snippet[b:], True)
            for a, b in find_candidate_spans(snippet)[-1:]
        ]
    return [
        dict(zip(FINDINGS_SCHEMA.names, finding, strict=True)) for finding in findings
    ]


def _generate_synthetic_finding(
    random: Random, text: str
) -> tuple[str, str, str, bool]:
    before, after = sample_context(random, text)
    words = _WORDS + re.findall("[a-z]{3,}", before + after)
    if random.random() < 0.3:
        # Values also appear in lists and tables, so adjacent values must not bias the prediction.
        before = f"{before} {_random_adjacent_value(random)}"
        after = f"{_random_adjacent_value(random)} {after}"
    is_secret = random.random() < 0.5
    variant_draw = random.random()
    if is_secret and variant_draw < 0.1:
        scheme = random.choice(["postgres", "mysql", "https", "redis", "ftp"])
        user, host = random.choices(words, k=2)
        return (
            f"{before} {scheme}://{user}:",
            _random_password(random, words),
            f"@{host}.example",
            True,
        )
    if is_secret and variant_draw < 0.4:
        cue = random.choice(_SECRET_CUES)
        value = _random_password(random, words)
    elif is_secret:
        cue = random.choice([random.choice(_SECRET_CUES), ""])
        value = _random_token(random)
    elif variant_draw < 0.3:
        cue = random.choice(_SECRET_CUES)
        value = random.choice(_PLACEHOLDERS + words[-20:])
    else:
        cue = random.choice([random.choice(_NON_SECRET_CUES), ""])
        value = _random_hard_negative(random, words)
    quote = random.choice(["", "", '"', "'"])
    separators = random.choice(" \n"), random.choice([" ", " ", "\n", ", ", ". "])
    return (
        before + separators[0] + cue + quote,
        value,
        quote + separators[1] + after,
        is_secret,
    )


def _random_adjacent_value(random: Random) -> str:
    return fill_pattern(
        random,
        random.choice(["", "#" * 16, "(###) ###-####", "1##.##.1##.##", "%" * 12]),
    )


def _random_token(random: Random) -> str:
    alphabet = (
        string.ascii_letters
        + string.digits
        + random.choice(["", "", "+/", "_-", "._-"])
    )
    body = "".join(random.choices(alphabet, k=random.randint(18, 64)))
    return random.choice(
        [random.choice(_PREFIXES) + body, body + "=" * random.randint(0, 2)]
    )


def _random_password(random: Random, words: list[str]) -> str:
    word, symbol = random.choice(words), random.choice(["", *"!#$%&*?_-"])
    alphabet = string.ascii_letters + string.digits * 2 + symbol * 4
    return random.choice(
        [
            "".join(random.choices(alphabet, k=random.randint(8, 20))),
            random.choice([word, word.title()])
            + fill_pattern(random, "#" * random.randint(1, 4))
            + symbol,
            word.title().translate(str.maketrans("aeios", "43105"))
            + symbol
            + random.choice(words),
            fill_pattern(random, "%" * random.randint(16, 40)),
        ]
    )


def _random_hard_negative(random: Random, words: list[str]) -> str:
    parts = random.choices(words, k=random.randint(2, 5))
    patterns = [
        parts[0] + "".join(map(str.title, parts[1:])) + random.choice(["", "V#", "##"]),
        "".join(map(str.title, parts)) + random.choice(["", "HTTP", "#"]),
        random.choice("_-.").join(
            [*parts, random.choice(["v#", "20##", "##", "#.#.##"])]
        ),
        "_".join(parts).upper() + "_#",
        "/"
        + "/".join(parts)
        + random.choice(["/v#/index.html", "_###.png", "/20##/##/##"]),
        f"//www.{parts[0]}.com/" + "-".join(parts) + "-#####",
        f"{parts[0]}#.{parts[1]}." + random.choice(["com", "org", "example.com"]),
        "".join(parts) + random.choice([".##", "#", ".#"]),
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        "#" * 16,
        "#" * random.randint(17, 24),
        random.choice(
            ["20##-0#-1#T1#.##.##Z", "1##.1##.1##.1##/##", "#.###############"]
        ),
        random.choice(
            ["^^^-20##-########", "978-#-####-####-#", "####-####-####-####"]
        ),
    ]
    return fill_pattern(random, random.choice(patterns))
