"""JSON payload parsing.

A job declares the fields it needs, and ``with_fields`` extracts them all with one parse per
payload. Parsing never fails: missing, wrongly typed or malformed values become null, and
``quality.quarantine`` reports them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# ISO 8601 with seconds and a time zone. Year 0000 is not a valid calendar year.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
# Up to 18 digits always fit a BIGINT, and so does the sum of two such counts.
COUNT_PATTERN = r"\A\d{1,18}\z"

# Parser options that disable the non-standard JSON extensions Spark accepts by default.
STRICT_JSON = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# Spark rewrites numbers with a fraction or exponent as doubles. To preserve their digits, they are
# parsed as strings prefixed with a random marker that will not collide with payload content.
NUMBER_MARKER = uuid.uuid4().hex
NUMBER_PREFIX_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d*+)(?![.eE]))*+)'
)
NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"


@dataclass(frozen=True)
class Field:
    """A payload field: its dotted path, its type in the parse schema and its extraction SQL."""

    path: str
    parsed_as: str
    sql: str


def text(path: str) -> Field:
    """Extract the string, number or boolean at ``path`` as text; null for anything else."""
    return Field(path, "string", _scalar_sql(f"_payload.{path}", _variant_sql(path)))


def time(path: str) -> Field:
    """Extract the timestamp at ``path``, applying its UTC offset."""
    return _build_validated_field(path, TIME_PATTERN, "TIMESTAMP_LTZ")


def count(path: str) -> Field:
    """Extract the unsigned integer at ``path``, quoted or not."""
    return _build_validated_field(path, COUNT_PATTERN, "BIGINT")


def array_length(path: str) -> Field:
    """Extract the length of the array at ``path``; null if there is no array."""
    return Field(path, "array<variant>", f"array_size(_payload.{path})")


def element_text(path: str, index: int, key: str) -> Field:
    """Extract ``key`` as text from element ``index`` (zero-based) of the array at ``path``."""
    return Field(
        path, "array<variant>", member_text_sql(f"get(_payload.{path}, {index})", key)
    )


def has_key(key: str) -> Field:
    """Check whether the payload has a top-level key, even if its value is JSON null."""
    return Field(key, "variant", f"_payload.{key} IS NOT NULL")


def json_text(path: str) -> Field:
    """Extract ``path`` as compact JSON, preserving key order; null if missing or JSON null."""
    value = f"_payload.{path}"
    key = path.rpartition(".")[2]
    # The parser unquotes strings, so they need requoting. A regex on the key limits the type
    # check to the few candidate rows.
    is_string = _is_string_sql(
        _variant_sql(path), provided=rf"""data RLIKE r'"{key}"\s*:\s*"'"""
    )
    compact_json = (
        f"if({is_string}, to_json({_variant_sql(path)}), {unescape_unicode_sql(value)})"
    )
    return Field(path, "string", f"if({value} IS NULL, NULL, {compact_json})")


def with_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse the payload in the ``data`` column and add ``is_damaged`` and the given fields.

    Unless the payload is exactly one complete JSON object, ``is_damaged`` is true and all its
    fields are null. Spark's parser ignores content after the first value, so the payload is wrapped
    in an array that must end with a sentinel element holding the payload's length.

    Parsing happens in a generator because Catalyst inlines a projected expression into every
    filter pushed past it, which would reparse the payload for each predicate.
    """
    schema = _struct_sql(
        {"_length": "int", **{f.path: f.parsed_as for f in fields.values()}}
    )
    wrapped = (
        """concat('{"_parts":[', data, ',{"_length":', octet_length(data), '}]}')"""
    )
    options = f"map({STRICT_JSON}, 'columnNameOfCorruptRecord', '_irregular')"
    parsed = (
        f"from_json({wrapped}, '_parts array<{schema}>, _irregular string', {options})"
    )
    # The corrupt record column is populated for type mismatches as well as syntax errors.
    is_well_formed = (
        "array_size(_parts) = 2 AND get(_parts, 1)._length = octet_length(data) AND if("
        r"_irregular IS NULL, true, data RLIKE r'\A\s*\{' AND try_parse_json(data) IS NOT NULL)"
    )
    return (
        df.selectExpr("*", f"inline(array({parsed}))")
        .selectExpr("*", f"if({is_well_formed}, get(_parts, 0), NULL) AS _payload")
        .selectExpr(
            "* EXCEPT (_parts, _irregular, _payload)",
            "_payload IS NULL AS is_damaged",
            *(f"{field.sql} AS {name}" for name, field in fields.items()),
        )
    )


def with_members(df: DataFrame) -> DataFrame:
    """Add ``members``, a map of top-level payload keys to VARIANT values; null if malformed."""
    wrapped = (
        "try_parse_json(concat('[', data, ',{\"_length\":', octet_length(data), '}]'))"
    )
    parts = f"try_variant_get({wrapped}, '$', 'array<map<string, variant>>')"
    length = "try_cast(get(_parts, 1)['_length'] AS int)"
    is_well_formed = f"array_size(_parts) = 2 AND {length} = octet_length(data)"
    return df.selectExpr("*", f"explode(array({parts})) AS _parts").selectExpr(
        "* EXCEPT (_parts)", f"if({is_well_formed}, _parts[0], NULL) AS members"
    )


def with_objects(df: DataFrame, array_sql: str) -> DataFrame:
    """Split the JSON array returned by the expression ``array_sql`` into an ``objects`` column.

    Objects become compact JSON with key order and number formatting preserved; other elements
    become null. The column is null unless the input is exactly one complete array.
    """
    length = f"string(octet_length({array_sql}))"
    marked = f"""regexp_replace({array_sql}, r'{NUMBER_PREFIX_PATTERN}{NUMBER_PATTERN}', '$1"{NUMBER_MARKER}$2"')"""
    wrapped = f"concat('[', {marked}, ',[', {length}, ']]')"
    parts = f"from_json({wrapped}, 'array<array<string>>', map({STRICT_JSON}))"
    is_well_formed = f"array_size(_parts) = 2 AND get(_parts, 1) = array({length})"
    # Distinguishing objects from stringified objects takes a second parse. Few inputs need it.
    needs_type_check = (
        rf"""contains({array_sql}, '"{{') OR contains({array_sql}, r'"\u007')"""
    )
    structs = f"try_variant_get(try_parse_json({array_sql}), '$', 'array<struct<>>')"
    objects_by_type = f"zip_with(_parts[0], {structs}, (item, shape) -> if(shape IS NULL, NULL, item))"
    objects_by_prefix = (
        "transform(_parts[0], item -> if(startswith(item, '{'), item, NULL))"
    )
    unmarked = f"""regexp_replace(object, '"{NUMBER_MARKER}([^"]*)"', '$1')"""
    objects = f"transform(if({needs_type_check}, {objects_by_type}, {objects_by_prefix}), object -> {unmarked})"
    return df.selectExpr("*", f"explode(array({parts})) AS _parts").selectExpr(
        "* EXCEPT (_parts)",
        f"explode(array(if({is_well_formed}, {objects}, NULL))) AS objects",
    )


def member_text_sql(variant: str, key: str) -> str:
    """Build SQL to extract the string, number or boolean under ``key`` in a VARIANT as text."""
    member = f"try_variant_get({variant}, '$.{key}')"
    return _scalar_sql(f"try_variant_get({variant}, '$.{key}', 'string')", member)


def unescape_unicode_sql(json_sql: str) -> str:
    """Build SQL to decode characters, such as emoji, that Spark escapes as surrogate pairs.

    Quotes and all other backslashes are escaped again, then the text is decoded as one JSON
    string, which reverses the extra escaping and resolves the surrogate pairs. Unpaired surrogates,
    as in text truncated mid-emoji, cannot be decoded and stay escaped.
    """
    surrogate_pattern = r"uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F]"
    escaped = rf"replace({json_sql}, r'\\', r'\u005c\u005c')"
    escaped = (
        rf"regexp_replace({escaped}, r'\\(?!u005c|{surrogate_pattern})', r'\\u005c')"
    )
    escaped = rf"""replace({escaped}, '"', r'\u0022')"""
    decoded = f"""get_json_object(concat('"', {escaped}, '"'), '$')"""
    return rf"if(contains({json_sql}, r'\uD'), coalesce({decoded}, {json_sql}), {json_sql})"


def _build_validated_field(path: str, pattern: str, sql_type: str) -> Field:
    value = f"_payload.{path}"
    cast = f"try_cast({value} AS {sql_type})"
    return Field(path, "string", f"if({value} RLIKE r'{pattern}', {cast}, NULL)")


def _scalar_sql(value: str, variant: str) -> str:
    """Build SQL that returns ``value``, or null if the parser produced it from an object or array.

    The expensive type check runs only on values starting with a brace or bracket, to distinguish
    nested JSON from a title like "[cli] crash".
    """
    looks_nested = f"startswith({value}, '{{') OR startswith({value}, '[')"
    return f"if({looks_nested}, if({_is_string_sql(variant)}, {value}, NULL), {value})"


def _is_string_sql(variant: str, provided: str = "true") -> str:
    return f"if({provided}, schema_of_variant({variant}) = 'STRING', false)"


def _variant_sql(path: str) -> str:
    return f"try_variant_get(try_parse_json(data), '$.{path}')"


def _struct_sql(types_by_path: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct type from dotted paths and their types."""
    fields: dict[str, dict[str, str]] = {}
    for path, sql_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = sql_type
    field_ddls = (
        f"{name}: {children.get('') or _struct_sql(children)}"
        for name, children in fields.items()
    )
    return f"struct<{', '.join(field_ddls)}>"
