"""Content ids, text normalization and canonical JSON as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"

# Python's str.isspace() set: Unicode White_Space plus the four separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
# Python's str.splitlines() breaks: CRLF, LF, CR, VT, FF, U+001C..U+001E, U+0085, U+2028, U+2029.
LINE_BREAK = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_hash(*parts: Column | str) -> Column:
    """SHA-1 hex over the UTF-8 parts, each followed by a NUL byte (the last one too).

    Parts must be non-null; a null part makes the id null rather than silently skipping it.
    """
    pieces: list[Column] = []
    for part in parts:
        pieces.append(_col(part))
        pieces.append(F.lit(NUL))
    return F.sha1(F.concat(*pieces))


def normalize_text(text: Column | str) -> Column:
    """Strip both ends, split into lines, right-strip each line, join with LF."""
    stripped = F.regexp_replace(
        _col(text), rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", ""
    )
    lines = F.split(stripped, LINE_BREAK, -1)
    trimmed = F.transform(lines, lambda ln: F.regexp_replace(ln, rf"{WHITESPACE_CLASS}+\z", ""))
    return F.array_join(trimmed, "\n")


def unify_line_ends(text: Column | str) -> Column:
    """CRLF and lone CR become LF; every other character stays."""
    return F.regexp_replace(_col(text), r"\r\n?", "\n")


def line_count(text: Column | str) -> Column:
    """Number of lines when split at line breaks (a final break adds no line), at least 1."""
    t = _col(text)
    parts = F.size(F.split(t, LINE_BREAK, -1))
    ends_with_break = t.rlike(rf"(?:{LINE_BREAK})\z")
    n = parts - F.when(ends_with_break, 1).otherwise(0)
    return F.greatest(F.when(F.length(t) == 0, F.lit(0)).otherwise(n), F.lit(1)).cast("bigint")


def content_hash(file_path: Column | str, text: Column | str) -> Column:
    """Hash of a path plus its normalized text: equal texts at different paths differ."""
    return stable_hash(file_path, normalize_text(text))


def json_escape_string(s: Column | str) -> Column:
    """JSON string literal (with quotes) as Python's json.dumps writes it with ASCII output.

    Characters outside printable ASCII become \\uXXXX escapes in lowercase hex (UTF-16 code
    units, so characters above U+FFFF become surrogate pairs). Plain printable ASCII takes a
    fast path with no per-character work.
    """
    c = _col(s)

    def one_char(ch: Column) -> Column:
        utf16_hex = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
        return (
            F.when(ch == '"', F.lit('\\"'))
            .when(ch == "\\", F.lit("\\\\"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\b", F.lit("\\b"))
            .when(ch == "\f", F.lit("\\f"))
            .when(ch.rlike(r"^[\x20-\x7e]$"), ch)
            .otherwise(F.regexp_replace(utf16_hex, "(.{4})", "\\\\u$1"))
        )

    chars = F.regexp_extract_all(c, F.lit(r"(?s)(.)"), 1)
    slow = F.array_join(F.transform(chars, one_char), "")
    body = F.when(c.rlike(r"^[\x20-\x21\x23-\x5b\x5d-\x7e]*$"), c).otherwise(slow)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def canonical_properties_json(props: Column | str) -> Column:
    """`json.dumps(props, sort_keys=True)` for a string map: keys in code-point order,
    ', ' between items and ': ' after keys; `{}` when empty or null."""
    m = _col(props)
    keys = F.array_sort(F.map_keys(m))
    items = F.transform(keys, lambda k: F.concat(json_escape_string(k), F.lit(": "), json_escape_string(m[k])))
    return F.when(m.isNull() | (F.size(m) == 0), F.lit("{}")).otherwise(
        F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
    )


def edge_id(repo, file_path, edge_type, source_id, target_id, props_json) -> Column:
    """Content id of an edge: hash of repo, path, type, both endpoints and canonical properties."""
    return stable_hash(repo, file_path, edge_type, source_id, target_id, props_json)


def module_name(rel_path: Column | str) -> Column:
    """Dotted module name: drop the final '.py' and join the '/'-separated components with '.'."""
    return F.array_join(F.split(F.regexp_replace(_col(rel_path), r"\.py\z", ""), "/", -1), ".")


def dotted_name(*parts: Column | str) -> Column:
    """Join the non-empty, non-null parts with dots."""
    return F.concat_ws(".", *[F.nullif(_col(p), F.lit("")) for p in parts])
