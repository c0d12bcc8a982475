"""Delimited record operators: parse, clean, validate, quarantine.

A raw line is stripped of trailing spaces, tabs and CRs; blank lines and
lines starting with ``|`` are not records. A record is cut at every ``", "``
with no quoting; its first pieces are named in order, missing ones NULL and
extra ones ignored. All of it is column expressions in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.functions.records import (MISSING, PLAIN_NUMBER, field, is_record_line,
                                       null_if_missing, plain_number, split_fields,
                                       strip_one_dot, strip_trailing)


def computed_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` plus ``columns``, the latter produced by a one-row generator.

    Later filters on these columns cannot be pushed below the generator, so
    Catalyst never substitutes their expressions back into a filter on the
    raw line: each line is split once, however many checks read its pieces.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))


def parse_records(lines: DataFrame, names: list[str], value: str = "value",
                  keys: list[str] | None = None, keep_pieces: bool = False) -> DataFrame:
    """Named string fields of every record line: ``keys..., names...``.

    With ``keep_pieces`` the trimmed line ``_t`` and all its pieces ``_p``
    are kept too, for checks that need more than the named fields.
    """
    keys = list(keys or [])
    trimmed = lines.select(*keys, strip_trailing(value).alias("_t")).where(is_record_line("_t"))
    pieces = computed_once(trimmed, keys + ["_t"], {"_p": split_fields("_t")})
    extra = ["_t", "_p"] if keep_pieces else []
    return pieces.select(*keys, *[field("_p", i).alias(n) for i, n in enumerate(names)], *extra)


def clean_records(parsed: DataFrame, fields: list[str], numeric: list[str],
                  label: str | None = None) -> DataFrame:
    """Typed records: ``?`` to NULL, numeric fields to DOUBLE, one trailing '.' off the label.

    Only ``fields`` are rewritten; other columns (keys, raw text) pass through.
    A numeric piece becomes DOUBLE only when it is a plain decimal number
    (optional '-', digits, optional '.' and digits); anything else is NULL,
    so the cast never fails under ANSI mode. Rows are never dropped.
    """
    out = []
    for name in parsed.columns:
        if name not in fields:
            out.append(F.col(name))
            continue
        c = null_if_missing(name)
        if name in numeric:
            c = plain_number(c)
        elif name == label:
            c = strip_one_dot(c)
        out.append(c.alias(name))
    return parsed.select(*out)


def with_line_status(df: DataFrame, numeric_positions: list[int], label_position: int,
                     labels: list[str], width: int, value: str = "value", name: str = "status") -> DataFrame:
    """Add the first defect of each raw line, or ``ok``, as column ``name``.

    In order: ``blank``, ``comment``, ``short`` (fewer than ``width`` pieces),
    ``long`` (more), ``bad_number`` (a numeric piece that is neither ``?`` nor
    a plain number), ``bad_label`` (the label piece, one trailing '.' off, is
    not a known class), else ``ok``. The trimmed line and its pieces are
    computed once as columns and the checks read those.
    """
    cols = df.columns
    trimmed = strip_trailing(value)
    pieces = computed_once(df, cols, {"_t": trimmed, "_p": split_fields(trimmed)})
    status = status_of_pieces(F.col("_t"), F.col("_p"), numeric_positions, label_position, labels, width)
    return pieces.select(*cols, status.alias(name))


def status_of_pieces(trimmed: Column, pieces: Column, numeric_positions: list[int], label_position: int,
                     labels: list[str] | None, width: int, allow_long: bool = False) -> Column:
    """The status of :func:`with_line_status` from an already trimmed and split line.

    With ``allow_long``, extra pieces are no defect and the other ones are
    looked for. Without ``labels``, the label may be anything.
    """
    bad_number = F.lit(False)
    for i in numeric_positions:
        piece = field(pieces, i)
        bad_number = bad_number | ~((piece == MISSING) | piece.rlike(PLAIN_NUMBER))
    label_piece = strip_one_dot(field(pieces, label_position))
    n = F.size(pieces)
    return (F.when(F.length(trimmed) == 0, "blank")
            .when(trimmed.startswith("|"), "comment")
            .when(n < width, "short")
            .when((n > width) & (not allow_long), "long")
            .when(bad_number, "bad_number")
            .when(F.lit(False) if labels is None else ~label_piece.isin(*labels), "bad_label")
            .otherwise("ok"))
