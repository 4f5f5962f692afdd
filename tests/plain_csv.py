"""Character-by-character reference implementation of malformed CSV recovery, used to verify the distributed reader."""

import csv
from collections.abc import Iterator

from recordlake.schema import TEXT_FIELDS


def scan_quotes(line: str, starts_in_quotes: bool) -> tuple[int | None, bool]:
    """Return the unclosed quote's position, if any, and whether text follows a continued field's closing quote."""
    open_quote_pos = -1 if starts_in_quotes else None
    pos = 0
    has_trailing_text = False
    while pos < len(line):
        if open_quote_pos is None:
            open_quote_pos = (
                pos if line[pos] == '"' and (pos == 0 or line[pos - 1] == ",") else None
            )
        elif line[pos : pos + 2] == '""':
            pos += 1
        elif line[pos] == '"':
            has_trailing_text |= (
                open_quote_pos == -1
                and line[pos + 1 :] not in ("", "\r")
                and line[pos + 1] != ","
            )
            open_quote_pos = None
        pos += 1
    return open_quote_pos, has_trailing_text


def split_records(lines: list[str]) -> Iterator[tuple[int, list[str], bool]]:
    """Yield each record's first line number, its lines, and whether it is malformed."""
    record_lines, is_malformed = [], False
    for line_no, line in enumerate(lines, 1):
        if record_lines or line not in ("", "\r"):
            open_quote_pos, has_trailing_text = scan_quotes(line, bool(record_lines))
            record_lines.append(line)
            is_malformed |= has_trailing_text
            if open_quote_pos is None or line_no == len(lines):
                yield line_no - len(
                    record_lines
                ) + 1, record_lines, is_malformed or open_quote_pos is not None
                record_lines, is_malformed = [], False


def reference_salvage(file_name: str, lines: list[str]) -> list[tuple]:
    """Return the file name, first line number, repair status, raw line and text fields of each record.

    Malformed records are recovered line by line. Assumes a well-formed header.
    """

    def parse_fields(text: str) -> list[str]:
        return next(csv.reader([text]), [""])

    def align_to_schema(fields: list[str]) -> list[str | None]:
        return list(
            map(dict(zip(header, fields + [""] * len(header))).get, TEXT_FIELDS)
        )

    rows, header = [], None
    for first_line_no, record_lines, is_malformed in split_records(
        [lines[0].removeprefix("\ufeff"), *lines[1:]]
    ):
        if header is None:
            header = parse_fields("\n".join(record_lines))
        elif not is_malformed:
            rows.append(
                (
                    file_name,
                    first_line_no,
                    "intact",
                    None,
                    *align_to_schema(parse_fields("\n".join(record_lines))),
                )
            )
        else:
            for line_no, line in enumerate(
                (line.removesuffix("\r") for line in record_lines), first_line_no
            ):
                open_quote_pos = scan_quotes(line, False)[0]
                repaired_line = (
                    line
                    if open_quote_pos is None
                    else line[:open_quote_pos] + line[open_quote_pos + 1 :]
                )
                if scan_quotes(repaired_line, False)[0] is None and len(
                    parse_fields(repaired_line)
                ) == len(header):
                    repair_status = "recovered" if repaired_line == line else "mended"
                    rows.append(
                        (
                            file_name,
                            line_no,
                            repair_status,
                            line,
                            *align_to_schema(parse_fields(repaired_line)),
                        )
                    )
                elif line:
                    rows.append(
                        (
                            file_name,
                            line_no,
                            "fragment",
                            line,
                            *[None] * len(TEXT_FIELDS),
                        )
                    )
    return rows
