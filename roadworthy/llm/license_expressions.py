"""SPDX licence expressions, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenseTerm(NamedTuple):
    """A licence identifier with an optional ``WITH`` exception."""

    license: str
    exception: str | None = None


def parse(line: str) -> list[LicenseTerm | str] | None:
    """Parse the expression at the start of a line into postfix order (shunting-yard algorithm).

    Parsing is case-insensitive. Text after a complete expression, such as a comment terminator,
    is ignored. Return None if the expression is incomplete or malformed.
    """
    output: list[LicenseTerm | str] = []
    operator_stack: list[str] = []

    def pop_operators(min_precedence: int) -> bool:
        while (
            operator_stack and PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            operator = operator_stack.pop()
            if operator != "with":
                output.append(operator)
            elif all(
                isinstance(term, LicenseTerm) and not term.exception
                for term in output[-2:]
            ):
                output[-2:] = [LicenseTerm(output[-2].license, output[-1].license)]
            else:
                return False
        return True

    expects_operand = True
    for match in _TOKEN_PATTERN.finditer(line.lower()):
        token = match[0]
        if expects_operand:
            if token == "(":
                operator_stack.append(token)
            elif token.isascii() and token[0].isalnum() and token not in PRECEDENCE:
                output.append(LicenseTerm(token))
                expects_operand = False
            else:
                return None
        elif token in PRECEDENCE:
            if not pop_operators(PRECEDENCE[token]):
                return None
            operator_stack.append(token)
            expects_operand = True
        elif not pop_operators(1):
            return None
        elif token == ")" and operator_stack:
            operator_stack.pop()
        else:
            break
    return (
        output
        if not expects_operand and pop_operators(1) and not operator_stack
        else None
    )


def evaluate(
    postfix: list[LicenseTerm | str], is_allowed: Callable[[LicenseTerm], bool]
) -> bool:
    """Evaluate a postfix expression: ``or`` requires one allowed operand, ``and`` requires both."""
    stack = []
    for token in postfix:
        if isinstance(token, LicenseTerm):
            stack.append(is_allowed(token))
        else:
            stack[-2:] = [any(stack[-2:]) if token == "or" else all(stack[-2:])]
    return stack[0]
