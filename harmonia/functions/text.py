"""Column expressions shared by the jobs: title folding, stable ids, property
names, IRIs and N-Triples term escaping. All but ``composed`` are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Separator between the artist id and the folded title in a grouping key.
KEY_SEPARATOR = "\u001f"


def fold_title(name: Column) -> Column:
    """Locale-free Unicode lower case; no trimming and no normalisation."""
    return F.lower(name)


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Unicode normal form NFC, for which Spark has no function."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def words(text: Column) -> Column:
    """The runs of letters, marks and numbers of a text, in lower case and NFC."""
    return F.regexp_extract_all(composed(F.lower(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def credit_group_key(artist: Column, folded_title: Column) -> Column:
    """Grouping key: decimal artist id, U+001F, folded title (id alone for a null title)."""
    return F.concat_ws(KEY_SEPARATOR, artist.cast("string"), folded_title)


def uuid_from_md5_hex(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    return F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
NOT_PACKED = " " * 17  # makes any other id longer than a packed one


def packed_id(gid: Column) -> Column:
    """An id as 16 bytes if it is written as 8-4-4-4-12 lower-case hex digits; any other id as its own bytes, marked."""
    return F.when(gid.rlike(UUID), F.unhex(F.replace(gid, F.lit("-")))).otherwise(F.concat(F.lit(NOT_PACKED), gid).cast("binary"))


def unpacked_id(packed: Column) -> Column:
    """The id that ``packed_id`` was given."""
    plain = F.substring(packed.cast("string"), len(NOT_PACKED) + 1, 2**31 - 1)
    return F.when(F.length(packed) == 16, uuid_from_md5_hex(F.lower(F.hex(packed)))).otherwise(plain)


def stable_group_id(key: Column) -> Column:
    """Deterministic id of a minted group: MD5 of the key as 8-4-4-4-12.

    Unlike ``uuid()`` it is the same on every run, task retry and recomputation.
    """
    return uuid_from_md5_hex(F.md5(key))


def forward_property(label: Column) -> Column:
    """Property name of a link label: every space and '/' becomes '_'."""
    return F.translate(label, " /", "__")


def inverse_property(reverse_phrase: Column) -> Column:
    """Property name of a reverse phrase: shortest '{...}' spans removed, then
    every space, '/' and '&' becomes '_' (no trimming)."""
    return F.translate(F.regexp_replace(reverse_phrase, r"\{.*?\}", ""), " /&", "___")


def escape_literal(text: Column) -> Column:
    """Escape backslash, double quote, LF, CR and TAB for an N-Triples literal."""
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', r'\\"')
    out = F.regexp_replace(out, "\n", r"\\n")
    out = F.regexp_replace(out, "\r", r"\\r")
    return F.regexp_replace(out, "\t", r"\\t")


def unescape_backslashes(text: Column, simple: dict[str, str]) -> Column:
    """Undo backslash escapes in one left-to-right pass.

    The text is split at escaped backslashes (``\\\\``); the pieces then hold
    only single-character escapes, which are undone one by one, and the pieces
    are joined again with a plain backslash. ``simple`` maps the escape letter
    (or character) to its replacement.
    """
    def piece(x: Column) -> Column:
        for code, repl in simple.items():
            x = F.replace(x, F.lit("\\" + code), F.lit(repl))
        return x

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), piece), "\\")


NTRIPLES_ESCAPES = {'"': '"', "n": "\n", "r": "\r", "t": "\t"}
