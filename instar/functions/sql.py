"""Quoting and escaping for Spark SQL identifiers and string literals."""

import re


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping dollar signs to prevent Spark variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
