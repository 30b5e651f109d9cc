"""Text rules shared by every layer: column-name normalization and value cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Silver naming rule: strip U+0020 at both ends, lower-case, each inner space to one '_'.

    Accents, dots and other punctuation stay. Applying it twice equals applying it once.
    """
    return name.strip(" ").lower().replace(" ", "_")


def clean_text(col: Column | str) -> Column:
    """Trim U+0020 at both ends and lower-case (Unicode); tabs and no-break spaces stay.

    Spark's ``trim`` removes only the space character, which is exactly the rule; ''
    stays '' and NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def quote(name: str) -> str:
    """Backquote a column name so dots and other punctuation are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that never parses dots as struct access."""
    return F.col(quote(name))
