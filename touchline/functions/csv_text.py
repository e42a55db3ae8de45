"""Field splitting, type validation and type inference for incoming CSV files.

Spark's CSV reader supports only one null token, silently repairs malformed quotes and casts
leniently. A strict load must detect these cases, so lines are parsed with string functions instead.
The functions here accept and return SQL expression strings.
"""

from touchline.frames import text_literal

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null")

# Matches one field and its trailing comma: either quoted with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

# Regex for each non-string type, in order of precedence for type inference.
_DECIMAL_DIGITS = 16
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "decimal(18,2)": rf"-?[0-9]{{1,{_DECIMAL_DIGITS}}}(\.[0-9][0-9]?)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "boolean": r"(?i:true|false)",
}
_CHECKED_BY_CAST = ("bigint", "date", "timestamp")


def spark_type(data_type: str) -> str:
    """Map a CSV type to its Spark type. CSV timestamps have no time zone."""
    return "timestamp_ntz" if data_type == "timestamp" else data_type


def split_fields(line: str) -> str:
    """Split a line into unquoted fields; null if a quote is unclosed or closes mid-field."""
    fields = f"regexp_extract_all({line} || ',', {text_literal(_FIELD_PATTERN)})"
    validated_fields = (
        f"get(filter(array({fields}), found -> array_join(found, ',') = {line}), 0)"
    )
    unescaped_field = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = f"""transform({validated_fields}, field -> if(field LIKE '"%', {unescaped_field}, field))"""
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def replace_null_tokens(fields: str) -> str:
    """Replace null tokens in an array of fields with nulls."""
    tokens = ", ".join(map(text_literal, NULL_TOKENS))
    return f"transform({fields}, token -> if(token IN ({tokens}), NULL, token))"


def matches_type(value: str, data_type: str) -> str:
    """Build a predicate checking that a value is valid for `data_type`. Null matches every type."""
    anchored_pattern = rf"\A{TYPE_PATTERNS[data_type]}\z"
    predicate = f"{value} RLIKE {text_literal(anchored_pattern)}"
    if data_type in _CHECKED_BY_CAST:
        predicate += f" AND try_cast({value} AS {spark_type(data_type)}) IS NOT NULL"
    return f"({value} IS NULL OR {predicate})"


def matches_dynamic_type(value: str, data_type: str) -> str:
    """Apply `matches_type` with a per-row type. Any value matches `string` or a null type."""
    cases = " ".join(
        f"WHEN '{name}' THEN {matches_type(value, name)}" for name in TYPE_PATTERNS
    )
    return f"CASE {data_type} {cases} ELSE true END"


def infer_narrowest_type(value: str) -> str:
    """Build an aggregate that infers the first type matching all values, defaulting to `string`.

    Each value maps to a bitmask of its matching types. Only integers match two types, so the first
    check resolves most values.
    """
    type_bits = {name: 2**i for i, name in enumerate(TYPE_PATTERNS)}
    fits_decimal = f"length(ltrim('-', {value})) <= {_DECIMAL_DIGITS}"
    masks = type_bits | {
        "bigint": f"{type_bits['bigint']} + if({fits_decimal}, {type_bits['decimal(18,2)']}, 0)"
    }
    mask_cases = " ".join(
        f"WHEN {matches_type(value, name)} THEN {mask}" for name, mask in masks.items()
    )
    common_mask = (
        f"bit_and(CASE WHEN {value} IS NULL THEN NULL {mask_cases} ELSE 0 END)"
    )
    type_cases = " ".join(
        f"WHEN {common_mask} & {bit} != 0 THEN '{name}'"
        for name, bit in type_bits.items()
    )
    return f"CASE {type_cases} ELSE 'string' END"
