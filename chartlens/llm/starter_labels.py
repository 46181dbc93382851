"""Synthetic training data to bootstrap the PII tagger and the secret filter when no reviewed labels exist.

All surnames, numbers and credentials are randomly generated. Reviewed findings from the real corpus produce better
models and can be appended to these rows.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlens.llm.pii import GIVEN_NAMES
from chartlens.llm.secret_scan import DICTIONARY

_HEX_DIGITS = "0123456789abcdef"
_COMMON_WORDS = """
    the of and to in is that it for was on with as by at from this be are or an a my name call number dot street
    road mail contact signed order version de la le les des et que un el los en der die das und von mit ist
""".split()
_NAME_CUES = "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|my name is|Name:|signed by|Regards,|Herr|Frau|Madame|Señor".split(
    "|"
)
_ADDRESSEES = (
    "Customer Sir Madam Team Colleagues Friends Reader User Member All".split()
)

# Template placeholders: # is a digit, ~ a hex digit, ^ an uppercase letter or digit, & a letter or digit, {word} and
# {Word} are random pseudo-words, and {term} is a dictionary word.
_PII_FORMATS = {
    "email": [
        "{word}@{word}.example",
        "{word}.{word}##@{word}.example.org",
        "{Word}_{Word}@{word}#.example",
        "{word} at {word} dot com",
        "{word}.{word} [at] {word} [dot] org",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ],
    "ip": [
        "1##.##.#.1##",
        "##.1##.1##.##",
        "#.##.##.#",
        "~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "###############",
    ],
    "national_id": ["###-##-####"],
    "address": [
        "## {Word} Street",
        "### {Word} {Word} Road",
        "#### {Word} Avenue",
        "# {Word} Lane",
        "## rue {Word}",
    ],
    "name": ["{Word}", "{Word} {Word}", "{Word} {Word}", "{Word}-{Word} {Word}"],
}
_NON_PII_FORMATS = [
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "##########",
        "#.#",
        "#.##.#",
        "##:##",
        "####-##-##",
        "##/##/####",
    ),
    *(
        "(####)",
        "##-##",
        "^^^^-^^",
        "{word}={word}",
        "{word}.{word}",
        "{word}-{word}",
        "~" * 18,
        "~" * 40,
        "^" * 20,
    ),
    *(
        "{Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word} {Word}",
        "## {Word}",
        "{Word}{Word}",
        "{word}_" + "&" * 30,
    ),
]

_RANDOM_SECRET_FORMATS = [
    "~" * 16,
    "~" * 20,
    "~" * 32,
    "~" * 40,
    "~" * 64,
    "&" * 12,
    "&" * 24,
    "&" * 40,
    "&" * 43 + "=",
]
_PROVIDER_SECRET_FORMATS = [
    "AKIA" + "^" * 16,
    "ghp_" + "&" * 36,
    "sk_live_" + "&" * 24,
    "xoxb-############-" + "&" * 24,
]
_PASSWORD_FORMATS = ["{Word}##!", "{word}####", "{Word}{Word}#"]
_PLACEHOLDER_FORMATS = [
    *(
        "your_{term}_here",
        "<{term}-{term}>",
        "${{term}_{term}}",
        "{term}.{term}.{term}",
        "get_{term}()",
        "changeme",
    ),
    *(
        "x" * 8,
        "x" * 32,
        "*" * 10,
        "0" * 32,
        "1234567890",
        "abcdef123456",
        "ghp_" + "x" * 36,
        "AKIA" + "X" * 16,
    ),
]
_DIGEST_FORMATS = [
    "~" * 32,
    "~" * 40,
    "~" * 64,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "&" * 43 + "=",
]
_IDENTIFIER_FORMATS = [
    "{term}_{term}_{term}_{term}_v#",
    "{term}/{term}/####/{word}-{term}",
    "{word}-{word}-{term}-####",
    "#" * 22,
]
_ASSIGNMENT_CUES = [
    'token = "',
    "password=",
    "PASSWORD: ",
    'API_KEY="',
    "secret: '",
    "export ACCESS_KEY=",
    '"pwd": "',
]
_OTHER_SECRET_CUES = [
    "Authorization: Bearer ",
    "postgres://{word}:",
    "-----BEGIN RSA PRIVATE KEY-----\n",
]
_DIGEST_CUES = [
    "commit ",
    "sha256: ",
    "checksum = ",
    'etag: "',
    "request id ",
    "trace_id=",
    "revision ",
    "",
]
_PRODUCTION_PATHS = [
    "config/production.env",
    "deploy/settings.yaml",
    "src/{word}.py",
    "{word}.example",
    "{word}#",
    "",
]
_TEST_PATHS = ["tests/fixtures/{word}.json", "spec/mocks/{word}.js"]
_ALL_PATHS = [
    *_PRODUCTION_PATHS,
    *_TEST_PATHS,
    "docs/tutorial.md",
    "README.md",
    "vendor/{word}.lock",
]
# Each entry is (value formats, preceding cues, paths, is_secret label).
_FINDING_TEMPLATES = [
    (
        _RANDOM_SECRET_FORMATS,
        _ASSIGNMENT_CUES + _OTHER_SECRET_CUES,
        [*_PRODUCTION_PATHS, "README.md"],
        True,
    ),
    (
        _RANDOM_SECRET_FORMATS + _PASSWORD_FORMATS,
        _ASSIGNMENT_CUES,
        _PRODUCTION_PATHS,
        True,
    ),
    (
        _PROVIDER_SECRET_FORMATS,
        _ASSIGNMENT_CUES + [""] * len(_ASSIGNMENT_CUES),
        _ALL_PATHS,
        True,
    ),
    (_PLACEHOLDER_FORMATS, _ASSIGNMENT_CUES + _OTHER_SECRET_CUES, _ALL_PATHS, False),
    (_DIGEST_FORMATS + _IDENTIFIER_FORMATS, _DIGEST_CUES, _ALL_PATHS, False),
    (
        _RANDOM_SECRET_FORMATS,
        ['dummy_token = "', "fake_password=", 'test_api_key: "', *_ASSIGNMENT_CUES[:2]],
        _TEST_PATHS,
        False,
    ),
]


def _word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghlmnprstvz")
        + rng.choice("aeiouéü")
        + rng.choice(["", "n", "r"])
        for _ in range(4)
    )
    return "".join(syllables)[rng.randrange(2) :][: rng.randint(2, 12)]


def _fill_template(rng: Random, formats: list[str]) -> str:
    alphabets = {
        "#": digits,
        "~": _HEX_DIGITS,
        "^": ascii_uppercase + digits[2:8],
        "&": ascii_letters + digits,
    }
    word_generators = {
        "{word}": _word,
        "{Word}": lambda rng: _word(rng).capitalize(),
        "{term}": lambda rng: rng.choice(DICTIONARY),
    }

    def fill_placeholder(match: re.Match) -> str:
        return (
            rng.choice(alphabets[match[0]])
            if match[0] in alphabets
            else word_generators[match[0]](rng)
        )

    return re.sub(
        "|".join(map(re.escape, [*alphabets, *word_generators])),
        fill_placeholder,
        rng.choice(formats),
    )


def _generate_filler_text(rng: Random, n_words: int) -> str:
    """Generate words and non-PII look-alikes as prose, a heading or very short sentences, with a trailing space."""
    text = ""
    capitalize_prob = rng.choice([0.05, 0.05, 0.3, 1])
    period_weight = rng.choice([2, 2, 20])
    for _ in range(n_words):
        sample = rng.random()
        word = (
            rng.choice(_COMMON_WORDS)
            if sample < 0.4
            else _word(rng) if sample < 0.88 else _fill_template(rng, _NON_PII_FORMATS)
        )
        if text.endswith(". ") or rng.random() < capitalize_prob:
            word = word[0].upper() + word[1:]
        [separator] = rng.choices(
            [" ", ", ", ". ", "! ", "* "], [20, 3, period_weight, 0.5, 0.5]
        )
        text += (word.upper() if rng.random() < 0.05 else word) + separator
    return text


def _generate_name_hard_negative(rng: Random) -> str:
    """Generate a generic salutation, or a word that is also a given name but is not followed by a surname."""
    if rng.random() < 0.2:
        return f"Dear {rng.choice(_ADDRESSEES)}{rng.choice([', ', ' '])}"
    word = rng.choice([str.title, str.title, str.lower, str.upper])(
        rng.choice(GIVEN_NAMES)
    )
    return word + _fill_template(
        rng,
        [" {word} ", " {word} ", ", {word} ", ". {Word} ", "! {Word} ", "* {word} "],
    )


def generate_pii_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` with labelled PII ``spans``, in the schema that ``train_pii_tagger`` expects."""
    rng, rows = Random(seed), []
    for _ in range(count):
        text = _generate_filler_text(rng, rng.choice([0, 1, 3, 6, 12, 24]))
        spans = []
        text += _generate_name_hard_negative(rng) if rng.random() < 0.2 else ""
        for kind in rng.choices([*_PII_FORMATS, "name"], k=rng.randint(0, 2)):
            value = _fill_template(rng, _PII_FORMATS[kind])
            if kind == "name":
                is_common_name = rng.random() < 0.5
                value = (
                    _fill_template(rng, [rng.choice(GIVEN_NAMES).title() + " {Word}"])
                    if is_common_name
                    else value
                )
                text += (
                    ""
                    if is_common_name and rng.random() < 0.7
                    else f"{rng.choice(_NAME_CUES)} "
                )
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += (
                value
                + rng.choice([" ", " ", ", ", ". ", "! "])
                + _generate_filler_text(rng, rng.randint(0, 5)).lower()
            )
        rows.append(
            {
                "text": (
                    text + _generate_filler_text(rng, rng.choice([0, 0, 2, 6]))
                ).rstrip(),
                "spans": spans,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_secret_findings(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings in the schema that ``train_secret_filter`` expects."""
    rng, rows = Random(seed), []
    for value_formats, cues, paths, is_secret in rng.choices(
        _FINDING_TEMPLATES, k=count
    ):
        before = _generate_filler_text(rng, rng.randint(0, 5)) + _fill_template(
            rng, cues
        )
        after = " " + _generate_filler_text(rng, rng.randint(0, 6))
        context = {"before": before, "after": after, "path": _fill_template(rng, paths)}
        rows.append(
            {
                "value": _fill_template(rng, value_formats),
                **context,
                "is_secret": is_secret,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
