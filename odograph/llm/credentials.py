"""Finding secrets, and linking the parts of a credential, in DataFrame functions alone.

A credential is a secret together with an identifier or an endpoint. Some patterns are evidence by themselves. The
others, such as a short password or a host name, are too common for that: they are reported only where a
complementary part stands in the same scope, which is a paragraph or a section of a settings file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import corpus
from odograph.llm.corpus import KEY_COLUMNS
from odograph.llm.spans import let
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BORDER = "border"


class Pattern(NamedTuple):
    """A kind of part. Its span is the expression's first group, which ends where the match ends."""

    kind: str
    role: str
    regex: str
    min_length: int = 1


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"""([^\s"',;]+)"""

# Reported wherever they occur.
STRONG_PATTERNS = (
    Pattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    Pattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    Pattern("hex", SECRET, r"([0-9a-f]{16,})"),
)

# Reported only when linked.
WEAK_PATTERNS = (
    Pattern(
        "password",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
        4,
    ),
    Pattern(
        "opaque",
        SECRET,
        r"(?<![\w+/])(?=[\w+/]{20})(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])(?=[\w+/]*\d)([\w+/]+={0,2})",
    ),
    Pattern(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|uid|account|(?:client|key|app|user)_?id){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
    ),
    Pattern(
        "email",
        IDENTIFIER,
        r"(?<![\w.+-])([\w.+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})",
    ),
    Pattern("url", ENDPOINT, r"""\b([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""),
    Pattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
    ),
    Pattern(
        "address", ENDPOINT, r"(?<![\d.])(\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?)(?!\d)"
    ),
)

# An empty line or a ``[section]`` line ends a scope.
_SCOPE_BOUNDARY_PATTERN = Pattern(
    "border", BORDER, r"(\n[ \t\r]*+(?:\n|\[[\w .-]{1,64}\]))"
)

_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BOUNDARY_PATTERN)

_FINDINGS_TYPE = "array<struct<start:bigint,stop:bigint,kind:string,linked:boolean,match_start:bigint>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``findings``, by start and then in the order of the patterns.

    A finding has a ``kind``, a ``start`` and a ``stop`` in code points, and says whether it is ``linked``: a secret
    to an identifier or an endpoint anywhere in its scope, even around or within it, or one of these to a secret. The
    matches of one kind are leftmost and never overlap. A weak part that only repeats the span of an earlier pattern
    is left out. Null and empty texts have no findings, repeated rows each get the same, and no rows give no rows.

    The span holds the value alone. ``match_start`` is where the whole match begins, as at the ``token=`` before it.
    """
    parts = corpus.materialize_with_empty_check(materialize(_parts(docs)))
    reported = parts.withColumn("linked", _is_linked()).where(
        F.col("linked") | (F.col("pattern") < len(STRONG_PATTERNS))
    )

    kind = F.lit([pattern.kind for pattern in _PATTERNS])[F.col("pattern")].alias(
        "kind"
    )
    ordered = F.sort_array(
        F.collect_list(
            F.struct("start", "pattern", "stop", kind, "linked", "match_start")
        )
    )
    found = reported.groupBy(*KEY_COLUMNS).agg(
        F.transform(ordered, lambda one: one.dropFields("pattern")).alias("findings")
    )
    rows = docs.select("doc_id", *corpus.key_columns()).join(
        prepare_lookup(found), KEY_COLUMNS, "left"
    )
    return rows.select(
        "doc_id",
        F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Every candidate with its ``pattern``, ``start``, ``stop`` and ``scope``. A window sees one document."""
    always = [
        pattern
        for pattern in _PATTERNS
        if pattern in STRONG_PATTERNS or pattern.role == SECRET
    ]
    beside_secrets = [pattern for pattern in _PATTERNS if pattern not in always]
    matches = let(
        F.concat(*map(_find_matches, always)),
        lambda found: F.when(
            F.size(found) > 0, F.concat(found, *map(_find_matches, beside_secrets))
        ),
    )
    rows = (
        docs.select(*corpus.key_columns(), "text")
        .select(*KEY_COLUMNS, F.inline(matches))
        .distinct()
        .repartition(*KEY_COLUMNS)
    )

    rows = rows.withColumn(
        "stop",
        F.sum("advance").over(
            Window.partitionBy(*KEY_COLUMNS, "pattern").orderBy("number")
        ),
    )
    rows = rows.where(
        F.col("length")
        >= F.lit([pattern.min_length for pattern in _PATTERNS])[F.col("pattern")]
    )
    rows = rows.withColumns(
        {"start": F.expr("stop - length"), "match_start": F.expr("stop - match_length")}
    )
    in_order = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "stop", "pattern")
    is_repeat = (
        F.lag(F.struct("start", "stop"))
        .over(in_order)
        .eqNullSafe(F.struct("start", "stop"))
    )
    rows = rows.withColumns(
        {"scope": F.count_if(_has_role(BORDER)).over(in_order), "is_repeat": is_repeat}
    )
    wanted = ~_has_role(BORDER) & (
        (F.col("pattern") < len(STRONG_PATTERNS)) | ~F.col("is_repeat")
    )
    return rows.where(wanted).select(
        *KEY_COLUMNS, "scope", "pattern", "start", "stop", "match_start"
    )


def _find_matches(pattern: Pattern) -> Column:
    """Each match with its ``number``, its span's ``length``, and the ``advance`` from the end of the last match.

    No function gives the places of all matches, but they follow from the lengths of the matches and of the gaps.
    """

    def measured(match: Column, number: Column) -> Column:
        return F.struct(
            F.lit(_PATTERNS.index(pattern)).alias("pattern"),
            number.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["value"]).alias("length"),
            F.length(match["whole"]).alias("match_length"),
        )

    def located(values: Column) -> Column:
        # Most texts have no match, and are searched only once.
        text = F.when(F.size(values) > 0, corpus.text()).otherwise("")
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(values))
        wholes = F.regexp_extract_all(text, F.lit(pattern.regex), 0)
        matches = F.arrays_zip(gaps, wholes, values).cast(
            "array<struct<gap:string,whole:string,value:string>>"
        )
        return F.transform(matches, measured)

    return let(F.regexp_extract_all(corpus.text(), F.lit(pattern.regex), 1), located)


def _is_linked() -> Column:
    """Whether a part's scope holds both a secret and another part.

    No pairs are formed, so even a dump of credentials costs time in proportion to its length.
    """
    scope = Window.partitionBy(*KEY_COLUMNS, "scope")
    return F.bool_or(_has_role(SECRET)).over(scope) & F.bool_or(
        ~_has_role(SECRET)
    ).over(scope)


def _has_role(role: str) -> Column:
    return F.col("pattern").isin(
        [number for number, pattern in enumerate(_PATTERNS) if pattern.role == role]
    )
