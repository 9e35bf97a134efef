"""SQL macros for parsing the CSV feeds: fields, nulls, numbers and timestamps.

Spark's CSV reader applies one schema by position to all files in a scan and accepts padded or nonstandard values.
These feeds change column order between months and need strict validation, so lines are read as text and
parsed with the expressions below.
"""

from string import ascii_lowercase, ascii_uppercase

from farelake.functions.macros import literal

# Strings that represent a missing value.
NULL_TOKENS = ("", "NA", "N/A")

# Matches a comma and the next field, quoted or not. Possessive quantifiers prevent stack overflow on very long fields.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?![^,])|([^,]*+))'
# More than 308 integer digits would overflow a double.
_NUMBER_PATTERN = r"^-?(?:0*[0-9]{1,308}(?:\.[0-9]*)?|\.[0-9]+)\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_blank(line: str) -> str:
    return f"ltrim({line}) = ''"


def split_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    The expensive regex runs only on lines containing quotes. It replaces the delimiters with newlines, which
    cannot occur within a line.
    """
    newline_delimited = rf"substr(regexp_replace(concat(',', {line}), {literal(_FIELD_PATTERN)}, '\n$1$2'), 2)"
    split_quoted = rf"""split(replace({newline_delimited}, '""', '"'), '\n')"""
    return f"""if(contains({line}, '"'), {split_quoted}, split({line}, ','))"""


def lowercase_ascii(name: str) -> str:
    """Lowercase the ASCII letters in a column name. Avoids ``lower``, which adds seconds of startup per executor."""
    return f"translate({name}, '{ascii_uppercase}', '{ascii_lowercase}')"


def null_if_missing(field: str) -> str:
    return f"if({field} IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, {field})"


def is_number(text: str) -> str:
    """Match a plain decimal such as ``7``, ``-7.25`` or ``.50``, with no exponent, padding or special value."""
    return f"{text} RLIKE {literal(_NUMBER_PATTERN)}"


def parse_value(text: str, sql_type: str) -> str:
    """Parse ``text`` as ``sql_type``, yielding null if invalid. Integers are rounded half away from zero."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp_ntz":
        return f"if({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"
    if sql_type == "double":
        return f"if({is_number(text)}, CAST({text} AS double), NULL)"
    if sql_type == "bigint":
        return f"if({is_number(text)}, try_cast(try_cast({text} AS decimal(20,0)) AS bigint), NULL)"
    raise ValueError(f"CSV columns cannot have the type {sql_type}")
