"""ChatML template that delimits turns with control tokens and can be parsed back losslessly."""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_CONTROL_PREFIX = re.compile(r"<\\(\\*\|)")


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Render each turn as its percent-encoded role, a newline and its escaped text, wrapped in delimiters."""
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}" for role, text in turns
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of ``render`` back into ``(role, text)`` turns."""
    bodies = (
        turn.removesuffix(TURN_END).partition("\n")
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unquote(role), unescape(text)) for role, _, text in bodies]


def escape(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` so that text cannot inject a control token.

    Other backslashes, such as those in source code, are left unchanged.
    """
    return _CONTROL_PREFIX.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL_PREFIX.sub(r"<\1", text)
