"""Helpers for normalizing labels into warehouse column names."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_NAME = "[a-z_][a-z0-9_]*"
# Characters to replace with underscores, and characters to remove.
_SEPARATORS = " -"
_DROPPED_CHARS = "()"
_UNDERSCORES = "_" * len(_SEPARATORS)


def normalize_column_name(label: str) -> str:
    """Lowercase the label, replace spaces and hyphens with underscores, and remove parentheses."""
    return label.lower().translate(
        str.maketrans(_SEPARATORS, _UNDERSCORES, _DROPPED_CHARS)
    )


def normalize_column_name_expr(label: Column) -> Column:
    """Apply the same normalization as `normalize_column_name` to a column of labels."""
    return F.translate(F.lower(label), _SEPARATORS + _DROPPED_CHARS, _UNDERSCORES)


def is_valid_name(name: Column) -> Column:
    """Check whether the name is a portable unquoted SQL identifier."""
    return name.rlike(rf"\A{_VALID_NAME}\z")


def distinct_column_names(
    labels: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each label to a valid, unique column name that is not in `reserved`.

    Colliding names are suffixed with a hash of their label, so a name is never reassigned to another label.
    """
    names_by_label = {
        label: _sanitize_name(normalize_column_name(label)) for label in sorted(labels)
    }
    name_counts = Counter([*names_by_label.values(), *reserved])
    return {
        label: (
            name
            if name_counts[name] == 1
            else f"{name}_{hashlib.sha256(label.encode()).hexdigest()[:12]}"
        )
        for label, name in names_by_label.items()
    }


def _sanitize_name(name: str) -> str:
    sanitized = re.sub("[^a-z0-9_]", "_", name)
    return sanitized if re.fullmatch(_VALID_NAME, sanitized) else f"_{sanitized}"
