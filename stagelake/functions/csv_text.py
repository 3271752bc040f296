"""SQL fragments that define the raw CSV dialect, so jobs and catalog views parse files consistently.

A leading byte order mark is dropped. Lines end with LF or CRLF, and lines of only spaces are skipped.
The first remaining line is the header; all later lines are data, even if they repeat it. Commas delimit
fields, except inside double-quoted fields, where a literal quote is escaped by doubling it.
Empty fields are null, and nothing is trimmed.

Each function takes and returns SQL expression strings.
"""

from __future__ import annotations

from stagelake.functions.quoting import sql_string_literal

_PREAMBLE = r"\A\x{FEFF}?+(?: *+\r?\n)*+"
_VISIBLE_CHARACTER = r"[^\x00-\x20]"
_FIELD_AFTER_COMMA = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def is_filled(line: str) -> str:
    """Return whether a line contains a non-space character."""
    return f"trim({line}) != ''"


def is_visible(line: str) -> str:
    """Return whether a line contains anything other than spaces and control characters, such as tabs."""
    return f"{line} RLIKE {sql_string_literal(_VISIBLE_CHARACTER)}"


def header_line(content: str) -> str:
    """Extract a file's header line. The result is blank or null if there is no header."""
    pattern = _PREAMBLE + r"([^\n]*?)\r?(?:\n|\z)"
    return f"regexp_extract({content}, {sql_string_literal(pattern)}, 1)"


def header_line_number(content: str) -> str:
    """Return the 1-based line number of the header."""
    return rf"regexp_count(regexp_extract({content}, {sql_string_literal(_PREAMBLE)}, 0), '\n') + 1"


def split_lines(text: str) -> str:
    """Split text into lines, removing line endings and keeping blank lines."""
    return rf"split(replace({text} || '\n', '\r\n', '\n'), '\n')"


def lines(content: str) -> str:
    """Apply ``split_lines`` to a file's content, starting at the header."""
    return split_lines(
        f"regexp_extract({content}, {sql_string_literal(_PREAMBLE + '(?s)(.*+)')}, 1)"
    )


def strip_carriage_return(line: str) -> str:
    """Strip the trailing CR left by splitting CRLF-terminated lines on LF."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def fields(line: str) -> str:
    """Split a line into fields, keeping empty fields as empty strings.

    If the line contains quotes, delimiters are first replaced with line feeds, which cannot occur in a line.
    """
    unquoted = rf"regexp_replace(',' || {line}, {sql_string_literal(_FIELD_AFTER_COMMA)}, '\n$1$2')"
    quoted_fields = rf"""split(replace(substr({unquoted}, 2), '""', '"'), '\n')"""
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def normalized_names(header: str) -> str:
    """Normalize header fields to column names by replacing spaces with ``_`` and lowercasing."""
    return f"transform({header}, raw_name -> lower(replace(raw_name, ' ', '_')))"


def header_error(column_names: str) -> str:
    """Return the header validation error, ``no_header`` or ``name_clash``, or null if the header is valid."""
    has_duplicates = f"size(array_distinct({column_names})) < size({column_names})"
    return f"CASE WHEN {column_names} IS NULL THEN 'no_header' WHEN {has_duplicates} THEN 'name_clash' END"


def column_index(column_names: str, column_name: str) -> str:
    """Return the 0-based index of a column in the header, or -1 if it is missing."""
    return f"CAST(array_position({column_names}, {sql_string_literal(column_name)}) - 1 AS int)"


def value(line_fields: str, index: str) -> str:
    """Return the field at ``index``, or null if the field is empty or the index is -1 or out of range."""
    return f"nullif(get({line_fields}, {index}), '')"
