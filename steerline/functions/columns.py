"""Columns whose names come from a user's SQL or from the data, and so may hold any character."""


def quoted(name: str) -> str:
    """A name as SQL and the DataFrame API take it literally."""
    return "`" + name.replace("`", "``") + "`"
