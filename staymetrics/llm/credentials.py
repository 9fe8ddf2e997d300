"""Detect and mask credentials, including multi-part credentials.

*Strong* patterns identify a credential on their own. *Weak* patterns, such as a username, an
endpoint or a random-looking string, are common in harmless text. They are reported only when the
other parts of a credential occur nearby in the same *scope*: a paragraph or a ``[section]``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.text import quoted
from staymetrics.llm.corpus import select_texts, sanitize_text
from staymetrics.sources.scratch import materialize

# Maximum distance, in code points, between two parts of one credential.
MAX_LINK_DISTANCE = 200

MASK = "[REDACTED]"


class Rule(NamedTuple):
    """A detection rule. Its single-line pattern ends with its only capture group, the *value*.

    Matches are leftmost and do not overlap. Those whose value fails ``check`` are dropped.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAME = (
    "user(?:_?name|_?id)?|uid|login|(?:client|app|key)_?id|account(?:_?name|_?s?id)?"
)
_ADDRESS_START = rf"(?<![a-z])(?:[a-z]++://|(?:host|server|endpoint){_ASSIGNMENT})"
_MIXED_CASE_AND_DIGIT = "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"

RULES = (
    Rule(
        "assign",
        "secret",
        False,
        rf"(?i)(?:{_SECRET_NAME}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        ".{6}",
    ),
    Rule("access", "identifier", False, "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", "secret", False, "([0-9a-f]{24,})"),
    Rule(
        "account",
        "identifier",
        True,
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAME}){_ASSIGNMENT}([\w@.+-]+)",
    ),
    Rule(
        "opaque",
        "secret",
        True,
        r"(?<![\w+/-])([\w+/-]{20,}={0,2})",
        _MIXED_CASE_AND_DIGIT,
    ),
    Rule(
        "phrase",
        "secret",
        True,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd){_ASSIGNMENT}([^\s"';]+)""",
    ),
    Rule("endpoint", "endpoint", True, rf"(?i){_ADDRESS_START}(\w[\w.:@/%~-]*[\w/])"),
)

BASE_KINDS = tuple(rule.kind for rule in RULES if not rule.weak)

_SCOPE_END = r"\n(?=[\x20\t\r]*\n|\[)"


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: the ``kind``, ``start`` and ``end`` of each match.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    ``RULES`` order. Null or empty texts have no spans. Each row gets the spans of its own text,
    even if its id is null or duplicated. Other columns are ignored.
    """
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "rule", "kind", "end"))
    )
    spans = F.transform(
        sorted_matches,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_df = materialize(
        _find_reportable_matches(docs, reach).groupBy("key").agg(spans.alias("spans"))
    )
    joined_df = docs.select("doc_id", _text_key().alias("key")).join(
        spans_df, "key", "left"
    )
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each value reported by ``find_credentials`` with ``mask``, keeping rows and columns.

    Adjacent or overlapping values share one mask. ``n_chars``, if present, is recomputed for
    modified texts. Rows without credentials, including those with null text, are unchanged.
    """
    match_window = Window.partitionBy("key").orderBy("value_start", "rule")
    prev_max_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_expr = "struct(coalesce(masked_to, 0) AS start, value_start AS end)"
    unmasked_df = materialize(
        _find_reportable_matches(docs, reach)
        .withColumn("masked_to", prev_max_end)
        .selectExpr(
            "key", "end", f"if(value_start <= masked_to, NULL, {segment_expr}) AS piece"
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("piece")).alias("pieces"),
            F.max("end").alias("rest"),
        )
    )

    # Array slices cost O(slice length), whereas each substring would rescan the text from the start.
    def build_masked_text(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        segments = F.transform(
            unmasked_df["pieces"], lambda span: slice_text(span["start"], span["end"])
        )
        return F.array_join(
            F.array_append(segments, slice_text(unmasked_df["rest"], F.size(chars))),
            mask,
        )

    masked_text = F.transform(F.array(F.split(sanitize_text(), "")), build_masked_text)[
        0
    ]
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}

    def build_output_column(name: str) -> Column:
        original = docs[quoted(name)]
        if name not in updates:
            return original
        return (
            F.when(unmasked_df["rest"].isNull(), original)
            .otherwise(updates[name])
            .alias(name)
        )

    return docs.join(unmasked_df, _text_key() == unmasked_df["key"], "left").select(
        *map(build_output_column, docs.columns)
    )


def _text_key() -> Column:
    """Build a composite join key from ``doc_id`` and the text hash, as neither is unique alone."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(sanitize_text()).alias("hash"))


def _find_reportable_matches(docs: DataFrame, reach: int) -> DataFrame:
    matches_df = materialize(_extract_matches(docs))
    columns = ("key", "rule", "kind", "start", "value_start", "end")
    return (
        matches_df.filter("NOT weak")
        .select(*columns)
        .union(_link_weak_matches(matches_df, reach).select(*columns))
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return matches that pass their check, with offsets from cumulative match and gap lengths."""

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        fields = (F.lit(value).alias(name) for name, value in rule._asdict().items())
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        return F.struct(
            F.lit(rule_index).alias("rule"), *fields, matches.alias("matches")
        )

    matches_by_rule = F.inline(
        F.array(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(RULES)))
    )
    metadata_cols = ("key", "rule", "kind", "role", "weak")
    lengths_df = (
        select_texts(docs)
        .select(_text_key().alias("key"), "text", matches_by_rule)
        .filter("size(matches) > 0")
        .selectExpr("* EXCEPT (text)", "split(text, pattern) AS gaps")
        .selectExpr(
            *metadata_cols, "pattern", "check", "posexplode(arrays_zip(gaps, matches))"
        )
        .filter("col.matches IS NOT NULL")
        .withColumn("value", F.expr("regexp_extract(col.matches, pattern)"))
        .select(
            *metadata_cols,
            "pos",
            F.length("col.gaps").alias("gap_length"),
            F.length("col.matches").alias("length"),
            F.length("value").alias("value_length"),
            F.regexp_count("col.gaps", F.lit(_SCOPE_END)).alias("scopes_ended"),
            F.regexp_like("value", "check").alias("passes"),
        )
        .distinct()
    )
    cumulative_window = Window.partitionBy("key", "rule").orderBy("pos")
    return (
        lengths_df.withColumn(
            "end",
            F.expr("sum(gap_length + length)").over(cumulative_window).cast("int"),
        )
        .withColumn("scope", F.sum("scopes_ended").over(cumulative_window))
        .filter("passes")
        .selectExpr(
            *metadata_cols,
            "scope",
            "end - length AS start",
            "end - value_length AS value_start",
            "end",
        )
    )


def _link_weak_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches corroborated by nearby matches, unless a strong match covers their value.

    An identifier and a secret corroborate each other. An endpoint needs both, or a strong secret.
    The range join is binned by text offset, so each match is compared only with nearby matches.
    """
    bin_size = max(reach, 1)
    boundary_bins = f"array_distinct(array(start div {bin_size}, end div {bin_size}))"
    nearby_bins = f"sequence(greatest(start - {reach}, 0) div {bin_size}, (end + {reach}) div {bin_size})"
    weak_df = matches_df.filter("weak").selectExpr(
        "*", f"explode({boundary_bins}) AS cell"
    )
    neighbours_df = matches_df.selectExpr(
        "key",
        "scope",
        f"explode({nearby_bins}) AS cell",
        "struct(role, weak, start, end) AS other",
    )
    is_nearby = f"greatest(other.start - end, start - other.end) BETWEEN 0 AND {reach}"
    conditions = {
        "identifier": f"{is_nearby} AND other.role = 'identifier'",
        "secret": f"{is_nearby} AND other.role = 'secret'",
        "telling_secret": f"{is_nearby} AND other.role = 'secret' AND NOT other.weak",
        "covered": "NOT other.weak AND other.start <= value_start AND end <= other.end",
    }
    return (
        weak_df.join(neighbours_df, ["key", "scope", "cell"])
        .groupBy(*matches_df.columns)
        .agg(
            *(
                F.expr(f"bool_or({condition})").alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter("""NOT covered AND CASE role
                WHEN 'identifier' THEN secret
                WHEN 'secret' THEN identifier
                ELSE telling_secret OR identifier AND secret END""")
    )
