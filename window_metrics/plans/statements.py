"""DuckDB SQL that states what several queries return, kept beside the queries as ``.sql`` files.

The SQL reads the tables as views named after them and is used to check the
Spark plans on small data.  Window shapes are ``${size}``, ``${period}`` and
``${fanout}`` (windows per event, rounded up) placeholders.
"""

from __future__ import annotations

import math
import string
from importlib import resources


def statement_sql(name: str, size: int = 600, period: int = 60) -> str:
    """The SQL text of ``<name>.sql`` with the window shape filled in."""
    text = resources.files("window_metrics.plans").joinpath(f"{name}.sql").read_text()
    return string.Template(text).substitute(size=size, period=period, fanout=math.ceil(size / period))
