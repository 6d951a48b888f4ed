"""Synthetic labelled findings to bootstrap secret scanning until a team has its own reviewed findings.

Every value is generated from a hash of its row number; none is or was a real credential.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    lit,
    pmod,
    size,
    split,
    split_part,
    transform,
    when,
    xxhash64,
)

from visitcast.functions.columns import nested_literal
from visitcast.llm.secret_features import DICTIONARY, HARMLESS_WORDS, SECRET_WORDS

_SETTINGS_FILES = [".env", "config/app.yml", "deploy/start.sh"]
_OTHER_FILES = [
    "",
    "crawl",
    "src/main.py",
    "tests/data.py",
    "docs/readme.md",
    "yarn.lock",
]

# In a template, ``<name low high>`` expands to between ``low`` and ``high`` samples from the named list.
_TEMPLATE_CHOICES = {
    "hex": list("0123456789abcdef"),
    "digit": list(string.digits),
    "upper": list(string.ascii_uppercase + string.digits),
    "mixed": list(string.ascii_letters + string.digits),
    "base64": list(string.ascii_letters + string.digits + "+/"),
    "typed": list(string.ascii_letters + string.digits + "!#%+-?^_"),
    "word": DICTIONARY,
    "Word": [word.title() for word in DICTIONARY],
    "WORD": [word.upper() for word in DICTIONARY],
    "syllable": [consonant + vowel for consonant in "bdghlmnrst" for vowel in "aeiou"]
    + ["th", "nd", "st", "sch"],
    "SYLLABLE": [consonant + vowel for consonant in "BDGHLMNRST" for vowel in "AEIOU"]
    + ["TH", "ND", "ST", "SCH"],
    "secret": SECRET_WORDS + [f"API_{word.upper()}" for word in SECRET_WORDS],
    "harmless": HARMLESS_WORDS,
    "is": ["=", " = ", ": ", '="', ' = "', '": "', "='"],
    "next": [" ", "\n", '"', "'", ", ", ". ", "@db"],
    "any_file": _SETTINGS_FILES + _OTHER_FILES,
    "settings_file": _SETTINGS_FILES,
    "other_file": _OTHER_FILES,
}

_PROSE_CONTEXT = "<syllable 1 4> <syllable 1 4> <syllable 1 4> "
_ASSIGNMENT_CONTEXT = "<syllable 1 4> <secret 1 1><is 1 1>"
_URL_CONTEXT = "postgres://<word 1 1>:"
_IDENTIFIER_CONTEXT = "<syllable 1 4> <harmless 1 1><is 1 1>"
_NEUTRAL_CONTEXTS = ["<SYLLABLE 1 3>_<SYLLABLE 1 3><is 1 1>", "<syllable 1 4><is 1 1>"]

_KEYS = [
    "AKIA<upper 16 16>",
    "ASIA<upper 16 16>",
    "AIza<mixed 35 35>",
    "ghp_<mixed 36 36>",
    "sk-<mixed 20 48>",
    "sk_live_<mixed 24 32>",
    "xoxb-<digit 11 12>-<mixed 24 24>",
    "eyJ<mixed 16 30>.<mixed 20 90>.<mixed 43 43>",
    "-----BEGIN RSA PRIVATE KEY-----\n<base64 20 400>\n-----END RSA PRIVATE KEY-----",
]
_PASSWORDS = [
    "<hex 8 24>",
    "<hex 16 64>",
    "<mixed 8 48>",
    "<base64 20 60>",
    "<typed 8 24>",
    "<syllable 2 5><digit 1 4>",
]
_PLACEHOLDERS = [
    "<word 2 3>",
    "your_<word 1 2>_here",
    "<WORD 1 2>_<WORD 1 2>",
    "${<WORD 1 1>_<WORD 1 2>}",
    "<word 1 1>.<word 1 2>",
    "get<Word 1 3>()",
    "os.environ[",
    "xxxxxxxxxxxxxxxx",
    "********",
    "[REDACTED]",
    "sk-xxxxxxxxxxxxxxxxxxxxxxxx",
]
_IDENTIFIERS = [
    "<hex 16 64>",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
    "<digit 16 24>",
]
_RANDOM_TOKENS = ["<mixed 24 48>", "<base64 24 60>"]
_NAMES = [
    "<word 1 1><Word 3 5><digit 0 2>",
    "<word 1 2>_<word 1 2>_v<digit 1 2>",
    "<syllable 2 4>-<syllable 2 4>-<digit 2 8>",
    "<syllable 3 6>-<syllable 3 6>",
    "<syllable 1 3>/<word 1 2>/<syllable 2 4>/<digit 0 6>",
    "<syllable 3 8><SYLLABLE 1 1><syllable 3 8>",
    "<SYLLABLE 4 8><syllable 1 6>",
    "<syllable 7 12><digit 1 4>",
    "<digit 4 4>-<digit 4 4>-<digit 4 4>-<digit 4 4>",
    "20<digit 2 2>-0<digit 1 1>-1<digit 1 1>T<digit 6 6>Z",
    "<WORD 1 1>-<Word 1 2>-<Word 1 2>",
]

# (label, value templates, preceding context templates). These apply to any file type.
_EXAMPLE_SPECS = [
    (1, _KEYS, [_PROSE_CONTEXT, _ASSIGNMENT_CONTEXT, _IDENTIFIER_CONTEXT]),
    (
        1,
        _PASSWORDS,
        [
            _ASSIGNMENT_CONTEXT,
            "<harmless 1 1> <secret 1 1><is 1 1>",
            _URL_CONTEXT,
            "Authorization: Bearer ",
        ],
    ),
    (0, _PLACEHOLDERS, [_ASSIGNMENT_CONTEXT, _URL_CONTEXT]),
    (
        0,
        _IDENTIFIERS,
        [
            _PROSE_CONTEXT,
            _IDENTIFIER_CONTEXT,
            "<secret 1 1> <syllable 1 3> <harmless 1 1> ",
        ],
    ),
    (
        0,
        ["<base64 24 88>", "<mixed 16 32>"],
        [_IDENTIFIER_CONTEXT, "data:image/png;base64,"],
    ),
    (0, _NAMES, [_PROSE_CONTEXT, "<secret 1 1> <syllable 1 4> "]),
]
# A random string assigned to a neutral name is a secret in a settings file, but ordinary data elsewhere.
_EXAMPLE_SPECS_BY_FILE = {
    "any_file": _EXAMPLE_SPECS,
    "settings_file": [(1, _RANDOM_TOKENS, _NEUTRAL_CONTEXTS)],
    "other_file": [(0, _RANDOM_TOKENS, _NEUTRAL_CONTEXTS)],
}


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 40, seed: int = 0
) -> DataFrame:
    """Generate findings ``(value, before, after, path, label)``, labelling secrets 1 and false positives 0."""
    templates = [
        {
            "label": label,
            "value": value,
            "before": context,
            "path": f"<{file_type} 1 1>",
        }
        for file_type, specs in _EXAMPLE_SPECS_BY_FILE.items()
        for label, values, contexts in specs
        for value in values
        for context in contexts
    ]
    template_array = nested_literal(
        templates,
        "array<struct<label: int, value: string, before: string, path: string>>",
    )
    template = template_array[col("id") % len(templates)]
    fields = {
        "value": template["value"],
        "before": template["before"],
        "after": lit("<next 1 1><syllable 0 4>"),
        "path": template["path"],
    }
    rendered_cols = [
        _render_template(text, xxhash64("id", lit(name), lit(seed))).alias(name)
        for name, text in fields.items()
    ]
    return spark.range(0, rows_per_template * len(templates), numPartitions=1).select(
        *rendered_cols, template["label"].alias("label")
    )


def _render_template(template: Column, seed: Column) -> Column:
    choices = nested_literal(_TEMPLATE_CHOICES, "map<string, array<string>>")

    def render_part(part: Column, part_index: Column) -> Column:
        name, low, high = (
            split_part(part, lit(" "), lit(position)) for position in (1, 2, 3)
        )
        count = low.cast("int") + pmod(
            F.hash(seed, part_index), high.cast("int") - low.cast("int") + 1
        )
        samples = transform(
            array_repeat(name, count),
            lambda key, sample_index: choices[key][
                pmod(F.hash(seed, part_index, sample_index), size(choices[key]))
            ],
        )
        return when(part_index % 2 == 0, part).otherwise(array_join(samples, ""))

    return array_join(transform(split(template, "[<>]"), render_part), "")
