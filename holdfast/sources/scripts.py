"""Split a SQL script into statements that Spark can run one at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

_QUOTED_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
_TOKEN_PATTERN = re.compile(
    rf"{_QUOTED_PATTERN}|--[^\n]*|/\*(?!\+)|\{{\w+\}}|\w+|.", re.DOTALL
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_PERMANENT_VIEW_PATTERN = re.compile(
    r"^(CREATE\s+(?:OR\s+REPLACE\s+)?)(?=VIEW\b)", re.IGNORECASE
)


def split_statements(script: str) -> list[str]:
    """Split ``script`` into statements and strip comments.

    Semicolons and braces have no special meaning inside quotes or comments. A ``{name}`` placeholder resolves to
    the table ``name``. Views are rewritten as temporary views because the tables they read are temporary.
    """
    statements = [""]
    for token in _tokenize(script):
        if token == ";":
            statements.append("")
        else:
            statements[-1] += (
                token[1:-1] if token[0] == "{" and token[-1] == "}" else token
            )
    return [
        _PERMANENT_VIEW_PATTERN.sub(r"\1TEMPORARY ", sql.strip())
        for sql in statements
        if sql.strip()
    ]


def _tokenize(script: str) -> Iterator[str]:
    position = 0
    while match := _TOKEN_PATTERN.match(script, position):
        position = match.end()
        comment_depth = int(match[0] == "/*")
        while comment_depth:
            if not (delimiter := _COMMENT_DELIMITER_PATTERN.search(script, position)):
                raise ValueError("The script has a comment that is never closed")
            position = delimiter.end()
            comment_depth = comment_depth + (1 if delimiter[0] == "/*" else -1)
        yield " " if match[0].startswith(("--", "/*")) else match[0]
