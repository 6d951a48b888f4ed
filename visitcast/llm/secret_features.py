"""Candidate secret detection and feature extraction using only native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from visitcast.llm.frames import let

# Access key prefixes of widely used services.
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ rk_live_ xoxb- xoxp- eyJ".split()
# Context keywords that indicate a credential, and those that indicate a harmless random string.
SECRET_WORDS = "password passwd pwd passphrase secret token apikey key credential credentials auth bearer".split()
HARMLESS_WORDS = """
    commit revision checksum digest hash sha md5 uuid guid etag integrity order request trace build
""".split()
# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth base build cache change class client code config connection context
    controller count create data default dummy element enter environ error event example factory fake false file
    get handler here host index input insert item json key list load local manager message model name none null number
    object option pass password path placeholder private provider public read redacted replace request required
    response result sample secret server service session setting state store string system table test text time token
    true type undefined update user value variable version view word write xxxx your
""".split()
# Path fragments that suggest real credentials, and those that suggest examples or checksums.
SENSITIVE_PATHS = ".env config secret credential settings deploy prod .pem".split()
SAMPLE_PATHS = "test example sample fixture mock docs readme .lock .sum".split()

CONTEXT_CHARACTERS = 32

# Avoid repeated groups: Java's regex engine recurses on each repetition and overflows the stack on long matches.
_KEY_BODY = r"[\s\S]{0,16384}?-----END [A-Z ]{0,48}-----|[\w+/=\r\n]*+"
_KEY_BLOCK = rf"-----BEGIN [A-Z ]{{0,24}}PRIVATE KEY[A-Z ]{{0,8}}-----(?:{_KEY_BODY})"
_SECRET_ASSIGNMENT_PREFIX = (
    rf"""[=:](?<=(?i:{"|".join(SECRET_WORDS)})["']?[ \t]{{0,3}}[=:])>?[ \t]{{0,3}}"""
)
_URL_CREDENTIAL_PREFIX = r"://[^\s/:@]{1,64}:(?=[^\s/@]{3,128}@)"
_ASSIGNED_SECRET = rf"""{_SECRET_ASSIGNMENT_PREFIX}(?:["'][^\s"']{{6,}}+|[^\s"',;&]{{6,}}+)|{_URL_CREDENTIAL_PREFIX}[^@]++"""
_JWT = r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
_PLAIN_WORD = r"(?:[A-Z]{0,2}[a-z]++|(?!A[KS]IA)[A-Z]++)(?![\w+/-])"
_LONG_TOKEN = (
    rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?!{_PLAIN_WORD})[\w+/-]++(?:==?(?![\w\"']))?"
)
CANDIDATE_PATTERN = "|".join([_KEY_BLOCK, _ASSIGNED_SECRET, _JWT, _LONG_TOKEN])

# The prefix that a match includes before the value. A lookbehind at every position would be slow.
_VALUE_PREFIX = r"""^(?:://[^\s/:@]{1,64}:|[=:]>?[ \t]{0,3}["']?)"""
_CHAR_CLASS_TRANSITION = (
    r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
)


def segments(text: Column) -> Column:
    """Split text into ``(gap, value, before, after)`` structs: one per candidate, plus a final one with a null value.

    ``gap`` is all the text since the previous value, so concatenating gaps and values reconstructs the input.
    ``before`` and ``after`` hold the context characters around the value.
    """

    def build_segments(matches: Column, gaps: Column) -> Column:
        def build_segment(unmatched: Column, index: Column) -> Column:
            match = get(matches, index)
            gap = concat(
                unmatched, regexp_extract(coalesce(match, lit("")), _VALUE_PREFIX, 0)
            )
            # Include the previous match: a long variable name may itself have been matched as a candidate.
            preceding_text = concat_ws(
                "", get(gaps, index - 1), get(matches, index - 1), gap
            )
            return struct(
                gap.alias("gap"),
                regexp_replace(match, _VALUE_PREFIX, "").alias("value"),
                substring(
                    preceding_text, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS
                ).alias("before"),
                substring(get(gaps, index + 1), 1, CONTEXT_CHARACTERS).alias("after"),
            )

        return transform(gaps, build_segment)

    def split_on_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return let(gaps, lambda bound_gaps: build_segments(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_on_matches)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature array for the random forest. Nulls are treated as empty strings."""
    value, before, after, path = (
        coalesce(text, lit("")) for text in (value, before, after, path)
    )
    line_before = substring_index(
        substring(before, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS), "\n", -1
    )
    line_after = substring_index(substring(after, 1, CONTEXT_CHARACTERS), "\n", 1)
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return (F.length(value) - F.length(regexp_replace(value, pattern, ""))) / length

    shape_features = [
        length,
        value.rlike(rf"^(?:{_regex_alternation(KEY_PREFIXES)}|-----BEGIN )"),
        value.rlike(r"^[0-9a-fA-F]++$"),
        value.rlike(r"^[$<{%*\[]|[(\[]|^[A-Za-z_]++\.[A-Za-z_.]++$"),
        *map(match_ratio, ("[a-z]", "[A-Z]", "[0-9]", r"[-_/.]")),
    ]
    transition_features = [
        match_ratio(_CHAR_CLASS_TRANSITION),
        match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    lexical_features = [
        match_ratio(f"(?i){_regex_alternation(DICTIONARY)}"),
        match_ratio("(?i)[b-df-hj-np-tv-z][aeiou]"),
    ]
    path_features = [
        path.rlike(f"(?i){_regex_alternation(parts)}")
        for parts in (SENSITIVE_PATHS, SAMPLE_PATHS)
    ]
    context_features = [
        line_before.rlike(
            rf"""(?i)(?:(?:{_regex_alternation(SECRET_WORDS)})(?: is)?["']?[\s=:>]+["']?|://[^\s/]+:)$"""
        ),
        line_before.rlike(f"(?i){_regex_alternation(SECRET_WORDS)}"),
        line_before.rlike(
            f"(?i)(?<![a-z])(?:{_regex_alternation(HARMLESS_WORDS)})(?![a-z])"
        ),
        line_after.rlike(r"""^(?:["']|@\w)"""),
    ]
    all_features = [
        *shape_features,
        *transition_features,
        *lexical_features,
        *path_features,
        *context_features,
    ]
    return array(*(feature.cast("double") for feature in all_features))


def _regex_alternation(words: list[str]) -> str:
    return "|".join(
        word.replace(".", r"\.") for word in sorted(words, key=len, reverse=True)
    )
